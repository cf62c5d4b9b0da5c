"""Jobs that stage data and maintain stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, isnull, lit

from tillwatch.functions.dates import midnight
from tillwatch.functions.logic import all_not_null, is_true, get_matching_names
from tillwatch.functions.markets import in_markets, on_or_after_market_start
from tillwatch.jobs import defaults
from tillwatch.jobs.defaults import TODAY
from tillwatch.operators import gaps, row_checks
from tillwatch.operators.coverage import get_latest_sales_dates
from tillwatch.operators.findings import apply_checks, check_rows
from tillwatch.operators.flatten import flatten_values
from tillwatch.operators.gap_history import compact_ranges
from tillwatch.operators.merging import merge_keep_existing, combine_on_keys
from tillwatch.plans.checkpoints import CheckpointStore
from tillwatch.plans.deliveries import LatestSales, IncrementalTotals
from tillwatch.plans.intake import IncrementalFeedReader
from tillwatch.runtime import (
    checkpoint,
    create_local_dataframe,
    resolve_output_dir,
    session_settings,
    union_all,
)
from tillwatch.sources.markets import load_checkpoints, load_countries
from tillwatch.sources.schemas import CHECKPOINTS_SCHEMA, FEED_SCHEMA
from tillwatch.sources.warehouse import Warehouse
from tillwatch.storage.table import Table
from tillwatch.storage.updates import append_if_no_overlap, rebalance_for_write
from tillwatch.tuning import FEW_PARTITIONS_SETTINGS

_SALE = ("market", "transaction_key", "sales_date", "store_key", "prod_key")


def incremental_slice(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stage the rows each market's next run must check, with all columns, partitioned by market.

    Returns the main columns, read back from the staging table.
    """
    warehouse = Warehouse(spark, data_dir)
    sales = warehouse.sales().filter(
        on_or_after_market_start(load_checkpoints(warehouse.checkpoints()))
    )
    with session_settings(spark, FEW_PARTITIONS_SETTINGS):
        staged = _stored(sales, output, "staged_slice", partition_by=["market"])
    return staged.select(
        "market",
        "feed",
        "transaction_key",
        "sales_date",
        "data_grain",
        "retailer_id",
        "store_key",
        "prod_key",
        "pos_sales_amt",
        "pos_unit_sales_qty",
    )


def advance_checkpoint(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Advance each market's checkpoint to its latest sales date up to today, running no checks.

    Returns every checkpoint in the store with its previous and current date.
    """
    warehouse = Warehouse(spark, data_dir)
    store = CheckpointStore(warehouse, resolve_output_dir(spark, output))
    previous = store.read().withColumnRenamed("latest_date", "previous_date")
    store.advance(
        checkpoint(get_latest_sales_dates(warehouse.sales(), ["market"], today))
    )
    updated = store.read().join(previous, "market", "left")
    return updated.select("market", "previous_date", "latest_date")


def guarded_append(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Log each market's mismatches in two batches: up to its checkpoint, then from it onward.

    A batch is appended in full, or skipped if any of its rows already exists. Returns one row per
    market and batch with the offered, matched, appended and resulting stored row counts.
    """
    warehouse = Warehouse(spark, data_dir)
    checkpoints = load_checkpoints(warehouse.checkpoints())
    markets = create_local_dataframe(spark, checkpoints.items(), CHECKPOINTS_SCHEMA)
    sales = warehouse.sales().filter(in_markets(checkpoints))
    mismatches = apply_checks(
        sales, row_checks.zero_mismatch(FEED_SCHEMA, defaults.ZERO_MISMATCH_COLUMNS)
    )
    findings = checkpoint(
        mismatches.select(*_SALE, "pos_sales_amt", "pos_unit_sales_qty")
    )
    log_table = Table(
        spark, f"{resolve_output_dir(spark, output)}/mismatch_log", findings.schema
    )

    sales_date = col("sales_date")
    checkpoint_date = col("latest_date")
    reports = []
    for batch_id, batch_filter in enumerate(
        [sales_date <= checkpoint_date, sales_date >= checkpoint_date], start=1
    ):
        batch = (
            findings.join(broadcast(markets), "market")
            .filter(batch_filter)
            .drop("latest_date")
        )
        append_counts = append_if_no_overlap(log_table, batch)
        stored_counts = (
            log_table.read().groupBy("market").agg(count("*").alias("stored"))
        )
        batch_reports = [markets.select("market"), append_counts, stored_counts]
        reports += [df.withColumn("batch", lit(batch_id)) for df in batch_reports]
    return combine_on_keys(reports, ["market", "batch"]).fillna(0)


def merge_history(
    spark: SparkSession,
    data_dir: str,
    *,
    changed_on: date = date(2024, 7, 1),
    old_columns: Sequence[str] = ("mfgr_name", "pos_sales_amt"),
    new_columns: Sequence[str] = ("store_key", "prod_key", "pos_sales_amt"),
    output: str | None = None,
) -> DataFrame:
    """Write the null report from before a rule change, then merge in one built with the new rules.

    Findings are deduplicated, keeping the old report's version of any that appear in both.
    """
    sales = Warehouse(spark, data_dir).sales()

    def build_null_report(
        rows: DataFrame, checked_columns: Sequence[str], origin: str
    ) -> DataFrame:
        null_names = get_matching_names(
            {name: isnull(name) for name in checked_columns}
        ).alias("columns")
        return rows.filter(~all_not_null(*checked_columns)).select(
            *_SALE,
            "mfgr_name",
            "pos_sales_amt",
            null_names,
            lit(origin).alias("origin"),
        )

    old_report = build_null_report(
        sales.filter(_loaded_before(changed_on)), old_columns, "old"
    )
    table = Table(
        spark, f"{resolve_output_dir(spark, output)}/null_report", old_report.schema
    )
    if not table.exists():
        table.replace(rebalance_for_write(old_report))
    table.replace(
        merge_keep_existing(
            table.read(), build_null_report(sales, new_columns, "new"), ["origin"]
        )
    )
    return table.read()


def normalize_output(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("sales_date", "store_key", "prod_key", "pos_sales_amt"),
    output: str | None = None,
) -> DataFrame:
    """Write null findings as plain numbers and strings, for tools without decimal or date types.

    Nulls are preserved, and string IDs keep their leading zeros.
    """
    warehouse = Warehouse(spark, data_dir)
    countries = load_countries(warehouse.profiles())
    findings = check_rows(
        warehouse.sales(), row_checks.nulls(FEED_SCHEMA, columns), countries
    )
    return _stored(
        rebalance_for_write(flatten_values(findings)), output, "flat_findings"
    )


def compact_gap_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write both gap histories as deduplicated, non-overlapping date ranges.

    Overlapping ranges are merged, and ``source_rows`` counts the input rows of each merged range.
    """
    warehouse = Warehouse(spark, data_dir)
    histories = union_all(
        warehouse.gap_history(entity.kind)
        .withColumnRenamed(entity.label, "entity")
        .withColumn("entity_kind", lit(entity.kind))
        for entity in gaps.GAP_ENTITIES
    )
    ranges = compact_ranges(
        histories, ["entity_kind", "country", "entity", "missing_period"]
    )
    return _stored(ranges, output, "gap_ranges")


def newest_version_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 7, 1),
    output: str | None = None,
) -> DataFrame:
    """Upsert the rows loaded before a cutoff, then the rest, keeping each sale's latest version.

    Rows with an incomplete key go to a rejects table. Later calls with the same output load only
    new files. Returns the stored sales.
    """
    warehouse = Warehouse(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    latest_sales = LatestSales(spark, output_dir)
    reader = IncrementalFeedReader(warehouse, f"{output_dir}/loaded_files")
    sales = reader.new(warehouse.sales(with_files=True))
    latest_sales.load(sales.filter(_loaded_before(cutoff)))
    latest_sales.load(sales.filter(~is_true(_loaded_before(cutoff))))
    reader.done()
    return latest_sales.read()


def monthly_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 10, 1),
    today: date = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Write monthly totals for the rows loaded before a cutoff, then add later rows incrementally.

    Returns the refreshed totals and whether each month was inserted, updated or kept. Later calls
    with the same output read only new files, regardless of the cutoff.
    """
    totals_dir = f"{resolve_output_dir(spark, output)}/running_totals"
    return IncrementalTotals(Warehouse(spark, data_dir), totals_dir).refresh(
        cutoff, today
    )


def _loaded_before(day: date) -> Column:
    return col("bq_insert_timestamp") < midnight(day)


def _stored(
    rows: DataFrame, output: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table with the given rows and read it back."""
    spark = rows.sparkSession
    table = Table(
        spark, f"{resolve_output_dir(spark, output)}/{name}", rows.schema, partition_by
    )
    table.replace(rows)
    return table.read()
