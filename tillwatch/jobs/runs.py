"""End-to-end runs of the check suite, with persisted results and checkpoints."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillwatch.functions.amounts import or_zero
from tillwatch.functions.dates import date_literal
from tillwatch.functions.logic import lookup_literal_map
from tillwatch.functions.values import estimate_row_bytes
from tillwatch.jobs.defaults import TODAY
from tillwatch.operators.merging import combine_on_keys
from tillwatch.plans import results
from tillwatch.plans.results import ALL_RESULTS
from tillwatch.plans.run import QualityRun
from tillwatch.plans.suite import RunOptions, CheckSuite
from tillwatch.runtime import (
    cached,
    cached_if_small,
    checkpoint,
    run_concurrently,
    create_local_dataframe,
    resolve_output_dir,
    union_all,
)
from tillwatch.sources.markets import load_markets
from tillwatch.sources.schemas import BIGINT, DATE, TEXT, build_schema
from tillwatch.sources.warehouse import Warehouse

# Maps each result to its row count column in the all-markets overview.
_OVERVIEW_COLUMNS = {
    results.SUMMARY.name: "summary_rows",
    results.ROW_LOG.name: "row_findings",
    results.KEY_LOG.name: "key_findings",
    results.RETAILER_GAPS.name: "retailer_gaps",
    results.PRODUCT_GAPS.name: "product_gaps",
    results.TOTALS.name: "months",
    results.DORMANT_STORES.name: "dormant_stores",
    results.DORMANT_PRODUCTS.name: "dormant_products",
}


def market_quality_run(
    spark: SparkSession,
    data_dir: str,
    *,
    market: str = "XA",
    today: date = TODAY,
    lookback_days: int = 0,
    allow_store_suffixes: bool = False,
    output: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Validate one market's new sales, write the eight results and advance its checkpoint.

    Returns one row per result with the market's stored row count and the new checkpoint. A market
    without a profile or a checkpoint is skipped and returns no rows. If ``report`` is set, the
    market's stored results are also merged into a text file report in that directory.
    """
    options = RunOptions(
        lookback_days=lookback_days, allow_store_suffixes=allow_store_suffixes
    )
    output_dir = resolve_output_dir(spark, output)
    run = QualityRun(
        Warehouse(spark, data_dir), output_dir, today, [market], options=options
    )
    run.execute()
    if report:
        run.export(report)
    return run.status()


def all_markets_quality_run(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    lookback_days: int = 0,
    allow_store_suffixes: bool = False,
    output: str | None = None,
    compact: bool = False,
    publish: bool = False,
) -> DataFrame:
    """Validate all markets in one run, using each market's own rules and checkpoint.

    Returns one row per profiled market with its incremental row count, its stored row count for
    each result and its new checkpoint. A market without a checkpoint is listed as skipped. With
    ``compact``, each table's small writes are compacted into one after the run. With ``publish``,
    each result is also published as plain Parquet in ``<output>/published/<result>``.
    """
    warehouse = Warehouse(spark, data_dir)
    options = RunOptions(
        lookback_days=lookback_days, allow_store_suffixes=allow_store_suffixes
    )
    run = QualityRun(
        warehouse, resolve_output_dir(spark, output), today, options=options
    )
    slice_counts = run.execute()
    if compact:
        run.compact()
    if publish:
        run.publish()
    count_exprs = [
        F.max(when(col("result") == result, col("row_count"))).alias(column)
        for result, column in _OVERVIEW_COLUMNS.items()
    ]
    completed_df = (
        run.status()
        .groupBy("market", "checkpoint")
        .agg(lit("done").alias("status"), *count_exprs)
        .join(slice_counts, "market", "left")
        .fillna(0, ["slice_rows"])
    )
    return (
        warehouse.profiles()
        .join(completed_df, "market", "left")
        .fillna("skipped", ["status"])
        .select(
            "market", "status", "slice_rows", *_OVERVIEW_COLUMNS.values(), "checkpoint"
        )
    )


def quality_run_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    market: str = "XC",
    today: date = TODAY,
    stop_after: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: interrupt a market's run after some writes, then restart it.

    The two runs share only the output location. Returns one row per result with the stored row
    count and checkpoint, both at the interruption and after the restart.
    """
    output_dir = resolve_output_dir(spark, output)

    def get_status(run: QualityRun, phase: str) -> DataFrame:
        renames = {
            "row_count": f"rows_at_{phase}",
            "checkpoint": f"checkpoint_at_{phase}",
        }
        return run.status().drop("market").withColumnsRenamed(renames)

    interrupted_run = QualityRun(
        Warehouse(spark, data_dir), output_dir, today, [market]
    )
    if interrupted_run.suite.markets:
        interrupted_run.seed()
        interrupted_run.store(ALL_RESULTS[:stop_after])
    status_at_stop = get_status(interrupted_run, "stop")

    restarted_run = QualityRun(Warehouse(spark, data_dir), output_dir, today, [market])
    restarted_run.execute()
    return status_at_stop.join(get_status(restarted_run, "end"), "result").select(
        "result",
        "rows_at_stop",
        "rows_at_end",
        "checkpoint_at_stop",
        "checkpoint_at_end",
    )


def consecutive_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier_day: date = date(2024, 11, 1),
    today: date = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Run the key checks as of ``earlier_day`` and then ``today``, sharing a log and checkpoints.

    The first run reads only rows loaded before ``earlier_day``. Returns one row per market and run
    with the start date, input row count, total and newly appended finding counts, and checkpoint.
    """
    warehouse = Warehouse(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    schedule = [
        (earlier_day, RunOptions(loaded_before=earlier_day)),
        (today, RunOptions()),
    ]
    # Materialize each run's findings once, since they are both logged and counted.
    get_findings = cache(lambda suite: checkpoint(suite.key_findings()))
    key_log = replace(results.KEY_LOG, compute=get_findings)

    run_metrics = []
    for run_number, (run_date, options) in enumerate(schedule, start=1):
        run = QualityRun(
            warehouse, output_dir, run_date, results=[key_log], options=options
        )
        status_before = (
            run.status().drop("result").toDF("market", "earlier", "start_date")
        )
        slice_counts = run.execute()
        market_codes = {
            country: code for code, country in run.suite.countries().items()
        }
        by_market = get_findings(run.suite).groupBy(
            lookup_literal_map("country", market_codes).alias("market")
        )
        metric_dfs = [
            status_before,
            slice_counts,
            by_market.agg(count("*").alias("findings")),
            run.status(),
        ]
        run_metrics += [
            df.withColumn("run_number", lit(run_number)) for df in metric_dfs
        ]
    return combine_on_keys(run_metrics, ["market", "run_number"]).select(
        "market",
        "run_number",
        "start_date",
        or_zero("slice_rows").alias("slice_rows"),
        or_zero("findings").alias("findings"),
        (col("row_count") - col("earlier")).alias("appended"),
        "checkpoint",
    )


def lookback_quality_run(
    spark: SparkSession,
    data_dir: str,
    *,
    market: str = "XA",
    earlier_day: date = date(2024, 11, 1),
    today: date = TODAY,
    lookback_days: int = 92,
    output: str | None = None,
) -> DataFrame:
    """Run a market as of ``earlier_day``, then ``today`` with a lookback for late-arriving data.

    The first run reads only rows loaded before ``earlier_day``. The second starts ``lookback_days``
    before the stored checkpoint and logs only new findings. Returns one row per result with its row
    counts before and after that run, and the ``late_findings`` a run without lookback would miss.
    """
    warehouse = Warehouse(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    initial_options = RunOptions(loaded_before=earlier_day)
    QualityRun(
        warehouse, output_dir, earlier_day, [market], options=initial_options
    ).execute()
    lookback_options = RunOptions(lookback_days=lookback_days)
    run = QualityRun(warehouse, output_dir, today, [market], options=lookback_options)
    count_fields = dict.fromkeys(("rows_before", "rows_after", "late_findings"), BIGINT)
    schema = build_schema(
        market=TEXT, result=TEXT, start_date=DATE, **count_fields, checkpoint=DATE
    )
    if not run.suite.markets:
        return create_local_dataframe(spark, [], schema)
    is_late = col("day") < date_literal(run.suite.markets[0].checkpoint)

    def count_stored_rows(phase: str) -> DataFrame:
        stored_df = union_all(
            df.select(
                lit(name).alias("result"),
                _first_available_date(df, "sales_date").alias("day"),
            )
            for name, df in run.stored_results().items()
        )
        counts = stored_df.groupBy("result").agg(count("*"), count_if(is_late))
        return counts.toDF("result", f"rows_{phase}", f"late_{phase}")

    counts_before = count_stored_rows("before")
    run.execute()
    return (
        combine_on_keys(
            [run.status(), counts_before, count_stored_rows("after")], ["result"]
        )
        .fillna(0)
        .withColumn("start_date", date_literal(run.suite.starts[market]))
        .withColumn("late_findings", col("late_after") - col("late_before"))
        .select(*schema.names)
    )


def published_results(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier_day: date = date(2024, 11, 1),
    today: date = TODAY,
    output: str | None = None,
    retire: bool = False,
) -> DataFrame:
    """Run all markets as of ``earlier_day`` and then ``today``, publishing results after each run.

    Each result is published as plain Parquet in ``<output>/published/<result>``. Returns the row
    count and latest date per result and country, read back after each run. With ``retire``, writes
    that were both created and superseded by this call are deleted at the end.
    """
    warehouse = Warehouse(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    schedule = [
        (earlier_day, RunOptions(loaded_before=earlier_day)),
        (today, RunOptions()),
    ]

    def select_result_dates(name: str, df: DataFrame) -> DataFrame:
        date_col = _first_available_date(df, "sales_date", "period_end_date", "month")
        return df.select(lit(name).alias("result"), "country", date_col.alias("day"))

    summaries = []
    for run_number, (run_date, options) in enumerate(schedule, start=1):
        run = QualityRun(warehouse, output_dir, run_date, options=options)
        run.execute()
        run.publish()
        published_dfs = run_concurrently(
            spark, [partial(run.publications.read, name) for name in run.tables]
        )
        summary_df = (
            union_all(map(select_result_dates, run.tables, published_dfs))
            .groupBy(lit(run_number).alias("run_number"), "result", "country")
            .agg(count("*").alias("row_count"), F.max("day").alias("last_date"))
        )
        summaries.append(checkpoint(summary_df))
    if retire:
        run.retire()
    return union_all(summaries)


def report_folder_export(
    spark: SparkSession,
    data_dir: str,
    *,
    market: str = "XB",
    today: date = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Export a market's eight results as text files, then merge a second export into that report.

    Checkpoints are not advanced. Returns one row per result with the row count read back after
    each export.
    """
    warehouse = Warehouse(spark, data_dir)
    markets = load_markets(
        warehouse.profiles(), warehouse.checkpoints(), warehouse.rule_matrix(), [market]
    )
    suite = CheckSuite(warehouse, markets, today)
    report = results.open_report(spark, resolve_output_dir(spark, output))
    count_columns = ("first_rows", "merged_rows")
    if not markets:
        schema = build_schema(result=TEXT, **dict.fromkeys(count_columns, BIGINT))
        return create_local_dataframe(spark, [], schema)

    count_dfs = []
    estimated_bytes = (
        suite.slice.select(F.sum(estimate_row_bytes(suite.slice.schema))).first()[0]
        or 0
    )
    with cached_if_small(suite.slice, estimated_bytes):
        result_dfs = run_concurrently(
            spark, [partial(result.rows, suite) for result in ALL_RESULTS]
        )
        with cached(*result_dfs):
            for column in count_columns:
                report.export(dict(zip(report.schemas, result_dfs, strict=True)))
                count_dfs.append(report.row_counts().toDF("result", column))
    return combine_on_keys(count_dfs, ["result"])


def _first_available_date(rows: DataFrame, *column_names: str) -> Column:
    """Return the first of ``column_names`` present in ``rows``, or a null date if none exists."""
    return next(
        (col(name) for name in column_names if name in rows.columns),
        lit(None).cast(DATE),
    )
