"""Detect rows with duplicate keys, using null-safe equality.

Counting shuffles only the keys, after map-side partial aggregation. The duplicate keys are then
joined back to the rows, so even a heavily skewed key never ends up in a single task. Full rows are
shuffled only if they are candidate duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from tillwatch.functions.amounts import subtract_amounts, or_zero, sum_or_zero
from tillwatch.functions.dates import truncate_to_month
from tillwatch.functions.logic import all_not_null
from tillwatch.operators.joins import lookup_join, sparse_join

# Columns that identify a sale within a market.
BUSINESS_KEY = ("prod_key", "store_key", "sales_date", "data_grain")

# The row that sorts last by these columns is a sale's latest version. All value columns are
# included as tie-breakers, so the result does not depend on arrival order.
VERSION_ORDER = (
    "bq_update_timestamp",
    "transaction_key",
    "pos_sales_amt",
    "pos_unit_sales_qty",
)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that occur more than once, with their number of ``copies``."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter("copies > 1")


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence."""
    return sparse_join(
        df, find_duplicate_keys(df, keys), keys, "left_semi", size="copies"
    )


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], flag_column: str = "duplicate"
) -> DataFrame:
    """Add a boolean column that is true for every row with a duplicate key."""
    with_counts = sparse_join(
        df, find_duplicate_keys(df, keys), keys, "left", size="copies"
    )
    return with_counts.withColumn(flag_column, isnotnull("copies")).drop("copies")


def exclude_duplicate_keys(
    candidates: DataFrame, all_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove the ``candidates`` whose key occurs more than once in ``all_rows``."""
    matching_keys = sparse_join(
        all_rows.select(*keys), candidates.select(*keys).distinct(), keys, "left_semi"
    )
    return lookup_join(
        candidates,
        find_duplicate_keys(matching_keys, keys),
        keys,
        "left_anti",
        size="copies",
    )


def summarize_duplicates_by_cause(df: DataFrame) -> DataFrame:
    """Summarize duplicated sales and their surplus rows and amount by market, month and ``cause``.

    The cause is "resend" if a sale has multiple transaction keys, "correction" if its amount or
    quantity changed under a single transaction key, and "copy" otherwise. Rows with an
    "incomplete key" may be distinct sales. Surplus rows are all versions except the latest.
    """

    def has_multiple_values(*columns: str) -> Column:
        return F.min(struct(*columns)) != F.max(struct(*columns))

    sale_key = ["market", *BUSINESS_KEY]
    cause = (
        when(~all_not_null(*sale_key), "incomplete key")
        .when(has_multiple_values("transaction_key"), "resend")
        .when(has_multiple_values("pos_sales_amt", "pos_unit_sales_qty"), "correction")
        .otherwise("copy")
    )
    latest_amount = F.max(struct(*VERSION_ORDER))["pos_sales_amt"]
    surplus_amount = subtract_amounts(
        sum_or_zero("pos_sales_amt"), or_zero(latest_amount)
    )
    return (
        duplicate_rows(df.select(*sale_key, *VERSION_ORDER), sale_key)
        .groupBy(*sale_key)
        .agg(
            cause.alias("cause"),
            count("*").alias("copies"),
            surplus_amount.alias("surplus"),
        )
        .groupBy("market", truncate_to_month().alias("month"), "cause")
        .agg(
            count("*").alias("repeated_sales"),
            F.sum(col("copies") - 1).alias("surplus_rows"),
            F.sum("surplus").alias("surplus_amount"),
        )
    )
