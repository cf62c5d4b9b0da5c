"""Compute a sale's expected amount from its shelf price and discount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tillwatch.functions.values import finite_or_null, parse_number


def sanitize_discount() -> Column:
    """Return the discount as a fraction in [0, 1), treating any other value as no discount."""
    return expr("if(discount > 0 AND discount < 1, discount, 0)")


def with_list_value(df: DataFrame) -> DataFrame:
    """Add ``paid_units`` (discount-adjusted units) and ``list_value`` (paid units at shelf price).

    The list value is null unless it is finite and positive.
    """
    paid_units = col("pos_unit_sales_qty").cast("double") * (1 - sanitize_discount())
    list_value = col("list_value")
    return (
        df.withColumn("paid_units", paid_units)
        .withColumn(
            "list_value", parse_number(col("shelf_price_amt")) * col("paid_units")
        )
        .withColumn("list_value", when(list_value > 0, finite_or_null(list_value)))
    )
