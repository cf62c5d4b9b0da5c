"""Data profiling jobs for the sales feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import defaults
from tillwatch.operators import profiling
from tillwatch.sources.schemas import COLUMN_FAMILIES, SOURCE_COLUMNS
from tillwatch.sources.warehouse import Warehouse


def empty_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = defaults.CONTENT_COLUMNS,
) -> DataFrame:
    """Count empty rows per market and feed.

    A row is empty if all of the given columns are null or NaN.
    """
    sales_df = Warehouse(spark, data_dir).sales()
    return profiling.count_empty_rows(sales_df, columns, ["market", "feed"])


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List expected columns that are missing, misnamed, or never populated by a retailer.

    Returns one row per market and column, split by retailer for columns that exist but are empty.
    A column is absent for a market if any of that market's feeds lacks it.
    """
    warehouse = Warehouse(spark, data_dir)
    delivered_columns = warehouse.delivered_names(in_all=True)
    return profiling.find_unpopulated_columns(
        warehouse.sales(), warehouse.profiles(), delivered_columns
    )


def column_profile(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Count each column's missing and distinct values per market to help choose validation rules.

    Counts are exact. String columns also report their minimum and maximum length.
    """
    sales_df = Warehouse(spark, data_dir).sales()
    return profiling.profile_columns(
        sales_df, columns, ["market"], list(COLUMN_FAMILIES.values())
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct store, product and transaction counts per market, monthly and overall.

    Estimates are accurate to about 1-2% and cheap enough to monitor on every run.
    """
    columns_by_metric = {
        "stores": "store_key",
        "products": "prod_key",
        "transactions": "transaction_key",
    }
    return profiling.estimate_distinct(
        Warehouse(spark, data_dir).sales(), columns_by_metric, ["market"]
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each retailer's sales amount quantiles as a basis for outlier thresholds.

    Returns five percentiles per retailer and grain. Each is an observed value, not interpolated.
    """
    quantiles = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    sales_df = Warehouse(spark, data_dir).sales()
    group_columns = ["market", "retailer_id", "data_grain"]
    return profiling.estimate_quantiles(
        sales_df, "pos_sales_amt", quantiles, group_columns
    )
