"""Standard data quality faults that invalidate a row for reporting, regardless of market rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tillwatch.functions.logic import all_not_null, any_of, get_matching_names
from tillwatch.operators import key_checks
from tillwatch.operators.duplicates import BUSINESS_KEY, flag_duplicates
from tillwatch.operators.findings import fails_any

FAULTS = ("missing", "negative", "mismatch", "country", "retailer", "duplicate")

_SALE_KEY = ("market", *BUSINESS_KEY)
_VALIDATED_COLUMNS = (
    *_SALE_KEY,
    "retailer_id",
    "retailer_name",
    "country_code",
    "pos_sales_amt",
    "pos_unit_sales_qty",
)


def row_level_faults() -> dict[str, Column]:
    """Return a non-nullable condition for each fault that can be detected from a single row."""
    return {
        "missing": ~all_not_null(
            "prod_key", "store_key", "sales_date", "pos_sales_amt"
        ),
        "negative": expr("(pos_sales_amt < 0 OR pos_unit_sales_qty < 0) IS TRUE"),
        "mismatch": expr("((pos_sales_amt = 0) <> (pos_unit_sales_qty = 0)) IS TRUE"),
        "country": expr("country_code IS DISTINCT FROM market"),
    }


def has_row_level_fault() -> Column:
    return any_of(row_level_faults().values())


def flag_faults(
    df: DataFrame, retailers: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return every row with ``keep_columns`` and a boolean column for each fault in ``FAULTS``."""
    required_columns = {*keep_columns, *_VALIDATED_COLUMNS}
    pruned = df.drop(*[name for name in df.columns if name not in required_columns])
    with_retailer = key_checks.with_listed_retailer(
        flag_duplicates(pruned, _SALE_KEY), retailers
    )
    flags = {**row_level_faults(), "retailer": fails_any([key_checks.retailer_name()])}
    return with_retailer.withColumns(flags).selectExpr(*keep_columns, *FAULTS)


def list_faults(
    df: DataFrame, retailers: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return every row with ``keep_columns`` and ``faults``, its fault names in ``FAULTS`` order."""
    fault_names = get_matching_names({name: col(name) for name in FAULTS})
    return (
        flag_faults(df, retailers, keep_columns)
        .withColumn("faults", fault_names)
        .drop(*FAULTS)
    )
