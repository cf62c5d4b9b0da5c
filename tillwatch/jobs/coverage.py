"""Jobs that report feed coverage, gaps and freshness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.jobs.defaults import TODAY
from tillwatch.operators import coverage, gaps, rule_sheets
from tillwatch.operators.gaps import Bounds
from tillwatch.runtime import union_all
from tillwatch.sources.feeds import Feed
from tillwatch.sources.markets import load_checkpoints, load_countries
from tillwatch.sources.warehouse import DAILY, MONTHLY, Warehouse


def missing_retailer_periods(
    spark: SparkSession, data_dir: str, *, bounds: Bounds = Bounds.LABEL
) -> DataFrame:
    """Find the half-weeks, weeks, months, quarters and years in which a retailer has no rows.

    Returns one row per empty period between each retailer name's first and last sale, over the full
    history. Any row counts as coverage, even one with zero sales. See ``gaps.Bounds`` for how the
    dates are reported.
    """
    return _find_missing_periods(Warehouse(spark, data_dir), gaps.RETAILER, bounds)


def missing_product_periods(
    spark: SparkSession, data_dir: str, *, bounds: Bounds = Bounds.LABEL
) -> DataFrame:
    """Find the half-weeks, weeks, months, quarters and years in which a product has no rows.

    Same as ``missing_retailer_periods``, but grouped by market and product key.
    """
    return _find_missing_periods(Warehouse(spark, data_dir), gaps.PRODUCT, bounds)


def period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each retailer's rows per period at all five grains, with zeros for empty periods.

    Periods include their start and end dates, and span each retailer name's first to last sale.
    """
    return gaps.count_rows_per_period(
        Warehouse(spark, data_dir).sales(), ["market", "retailer_name"]
    )


def product_outage_ranges(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Find ranges of consecutive weeks in which a product is missing from a retailer's daily feed.

    Returns one row per range, whereas the gap logs list each week separately. Only gaps between two
    sales count.
    """
    sales_df = (
        Warehouse(spark, data_dir).sales(DAILY).filter(col("sales_date") <= today)
    )
    return gaps.find_outage_ranges(sales_df, ["market", "retailer_id", "prod_key"])


def overdue_retailers(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Identify retailers that stopped delivering or never started, which gap detection misses.

    Returns every retailer in the lookup table with a status: "current", "overdue" once a full
    calendar month has passed without a sale, or "never delivered".
    """
    warehouse = Warehouse(spark, data_dir)
    return coverage.compute_delivery_status(
        warehouse.sales(), warehouse.retailers(), today
    )


def store_coverage_changes(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Count each retailer's active, new, returning and lost stores per month.

    A spike in ``lost_stores`` indicates a partial delivery that omitted some of the chain's stores.
    """
    return coverage.compute_store_churn(Warehouse(spark, data_dir).sales(), today)


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest sales date and last update time of each market's feeds.

    Returns one row per market and feed, plus a market rollup with the feed "all". Future dates are
    included.
    """
    return coverage.compute_freshness(Warehouse(spark, data_dir).sales())


def last_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest file modification time of each market's feeds.

    Unlike ``feed_freshness``, this does not rely on audit columns, but requires file-based feeds.
    """
    return union_all(
        feed.file_times(spark) for feed in Warehouse(spark, data_dir).feeds
    )


def named_table_refresh(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = ()
) -> DataFrame:
    """Report the last write time of the table named in each rule sheet that requests it.

    ``tables`` lists the known tables as paths or catalog names, and defaults to the feeds. Times
    come from storage metadata, not from an audit column. Unknown tables are marked "not found".
    """
    warehouse = Warehouse(spark, data_dir)
    write_times_df = union_all(
        table.last_written(spark).withColumn("table_id", lit(table.name))
        for table in [Feed.at(source) for source in tables] or warehouse.feeds
    )
    latest_df = write_times_df.groupBy("table_id").agg(
        F.max("written_at").alias("modified_at")
    )
    return rule_sheets.resolve_refresh_tables(warehouse.rule_matrix(), latest_df)


def load_delays(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Measure each retailer's load delay in days, to help choose the lookback window for a run.

    Returns the p50, p95, p99 and maximum delay per retailer and grain.
    """
    sales_df = Warehouse(spark, data_dir).sales().filter(col("sales_date") <= today)
    group_cols = ["market", "retailer_id", "data_grain"]
    return coverage.compute_delay_percentiles(sales_df, group_cols, [50, 95, 99, 100])


def unscanned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the late-arriving and undated rows that runs skip, and the lookback required.

    A row is late if it is dated before its market's checkpoint but was loaded after that day.
    Returns one row per retailer and reason.
    """
    warehouse = Warehouse(spark, data_dir)
    return coverage.summarize_outside_lookback(
        warehouse.sales(), load_checkpoints(warehouse.checkpoints())
    )


def feed_overlap(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Find retailer-months present in both feeds, where summing the feeds may double-count sales.

    Returns each feed's row count and sales, and the number of store-product pairs they share.
    """
    return coverage.find_overlapping_months(
        Warehouse(spark, data_dir).sales(), DAILY, MONTHLY, today
    )


def _find_missing_periods(
    warehouse: Warehouse, entity: gaps.GapEntity, bounds: Bounds
) -> DataFrame:
    countries = load_countries(warehouse.profiles())
    return gaps.build_gap_records(warehouse.sales(), entity, countries, bounds=bounds)
