"""Jobs that update individual result tables of the check suite.

Each job updates a stored table for all markets with a profile and a checkpoint, applying their
rule sheets, and returns results from the full table. None of them advances a checkpoint.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.defaults import TODAY
from tillwatch.operators import calendar_gaps, findings
from tillwatch.plans import results
from tillwatch.plans.late_rows import log_late_violations
from tillwatch.plans.run import QualityRun, update_result
from tillwatch.plans.suite import RunOptions
from tillwatch.runtime import resolve_output_dir, union_all
from tillwatch.sources.markets import load_countries
from tillwatch.sources.warehouse import Warehouse


def table_summary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Log each market's missing columns, last refresh, and the size and totals of its new sales.

    Disabled metrics are null. A summary that is already stored is not appended again.
    """
    return _update_log(spark, data_dir, results.SUMMARY, output)


def row_violation_log(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    log_missing_columns: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Log violations of the ten row checks in new sales, using each market's configured columns.

    One sale can produce multiple records. Duplicates and dominant types are determined within the
    new sales. Rules apply to the columns present in a market's feeds, declared or not. With
    ``log_missing_columns``, each expected column missing from the feeds is also logged.
    """
    options = RunOptions(log_missing_columns=log_missing_columns)
    return _update_log(spark, data_dir, results.ROW_LOG, output, today, options)


def key_violation_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Log invalid retailer names, store keys and product keys in each market's new sales.

    The three checks are enabled independently, so a sale produces up to three records.
    """
    return _update_log(spark, data_dir, results.KEY_LOG, output)


def missing_retailer_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge each retailer's missing periods since the checkpoint into the gap history.

    A gap that continues a stored gap extends its end date. Already recorded gaps are skipped.
    """
    return _update_log(spark, data_dir, results.RETAILER_GAPS, output)


def missing_product_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge each product's missing periods since the checkpoint into the gap history.

    Gaps are merged as in ``missing_retailer_log``.
    """
    return _update_log(spark, data_dir, results.PRODUCT_GAPS, output)


def calendar_gap_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain a combined retailer and product gap log with the exact dates of the empty periods.

    The log is seeded from both gap histories. A gap starting the day after a stored gap ends
    extends it, and ``days_missing`` always equals the gap length. Other gap logs are not modified.
    """
    return _update_log(spark, data_dir, results.CALENDAR_GAPS, output)


def gap_history_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored gaps have been backfilled and which remain open.

    Returns one row per distinct gap, dated as in ``calendar_gap_log``, with its total and filled
    period counts and the backfilled sales totals. Nothing is written.
    """
    warehouse = Warehouse(spark, data_dir)
    gaps_df = results.CALENDAR_GAPS.history(warehouse)
    countries = load_countries(warehouse.profiles())
    return calendar_gaps.recheck_gaps(gaps_df, warehouse.sales(), countries)


def monthly_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Overwrite each market's monthly amounts and quantities from January 2022 to ``today``.

    Totals are recomputed from all rows, so late-arriving data corrects earlier months.
    """
    return _update_log(spark, data_dir, results.TOTALS, output, today)


def dormant_stores(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Log each store's first new sale with a sharp drop followed by a zero sale of that product.

    The sale must be over 90 percent below the store's previous monthly mean, and the zero sale must
    occur in the next calendar month at any store in the market. This requires the new sales to span
    three months.
    """
    return _update_log(spark, data_dir, results.DORMANT_STORES, output)


def dormant_products(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Log each product's first new sale with a sharp drop followed by a zero sale.

    Like ``dormant_stores``, but with the product's previous monthly mean as the baseline.
    """
    return _update_log(spark, data_dir, results.DORMANT_PRODUCTS, output)


def late_violation_log(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Log each market's violations in late-arriving and undated rows that incremental runs skip.

    Only single-row checks apply, including the three key checks. Violations already logged by a
    run are not logged again, and subsequent calls read only new files.
    """
    return log_late_violations(
        Warehouse(spark, data_dir), resolve_output_dir(spark, output), today
    )


def findings_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Update the row and key logs and aggregate them into issues to raise with each retailer.

    Returns one row per retailer, error type and failing columns, with the affected amount and
    date range.
    """
    logs = [results.ROW_LOG, results.KEY_LOG]
    run = QualityRun(
        Warehouse(spark, data_dir),
        resolve_output_dir(spark, output),
        today,
        results=logs,
    )
    run.store(logs)
    return findings.digest(union_all(table.read() for table in run.tables.values()))


def _update_log(
    spark: SparkSession,
    data_dir: str,
    result: results.ResultTable,
    output: str | None,
    today: date = TODAY,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    output_dir = resolve_output_dir(spark, output)
    return update_result(Warehouse(spark, data_dir), result, output_dir, today, options)
