"""Jobs built on the standard faults, which apply regardless of a market's rule sheet.

Four are single-row faults: "missing" (no product, store, date or amount), "negative" (amount or
units), "mismatch" (exactly one of those is zero) and "country" (code does not match the market).
The other two are "retailer" (name does not match the lookup table) and "duplicate" (another row has
the same business key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from tillwatch.operators import duplicates, fault_reports
from tillwatch.plans.backfill import ROWS_PER_STEP, FaultArchive
from tillwatch.plans.quarantine import CLEAN, QUARANTINE, ValidatedSales
from tillwatch.runtime import resolve_output_dir, union_all
from tillwatch.sources.schemas import FEED_SCHEMA, TEXT_ARRAY
from tillwatch.sources.warehouse import Warehouse
from tillwatch.storage.table import Table


def clean_and_quarantine(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split the feeds into a clean table and a quarantine table that lists each row's faults.

    Returns the identifying columns of every row, read back from its destination table.
    """
    warehouse = Warehouse(spark, data_dir)
    tables = ValidatedSales(spark, f"{resolve_output_dir(spark, output)}/sorted_sales")
    tables.rebuild(warehouse.sales(), warehouse.retailer_lookup())
    no_faults = array().cast(TEXT_ARRAY)
    clean_df = tables.clean().withColumns(
        {"destination": lit(CLEAN), "faults": no_faults}
    )
    quarantine_df = tables.quarantine().withColumn("destination", lit(QUARANTINE))
    output_cols = [
        "market",
        "transaction_key",
        "sales_date",
        "store_key",
        "prod_key",
        "pos_sales_amt",
    ]
    return union_all([clean_df, quarantine_df]).select(
        *output_cols, "destination", "faults"
    )


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    revision: str = "initial",
    rows_per_step: int = ROWS_PER_STEP,
    output: str | None = None,
) -> DataFrame:
    """Revalidate all history and overwrite stored findings by month, without advancing checkpoints.

    Reusing a ``revision`` resumes an interrupted backfill; a new one reprocesses every month.
    Returns the count of stored findings and the affected amount per market, month and fault.
    """
    warehouse = Warehouse(spark, data_dir)
    archive = FaultArchive(spark, f"{resolve_output_dir(spark, output)}/fault_archive")
    archive.backfill(
        warehouse.sales(), warehouse.retailer_lookup(), revision, rows_per_step
    )
    return archive.counts()


def retailer_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fault counts and pass rates per retailer and month, with retailer and market rollups.

    ``level`` identifies the aggregation level. A row with several faults counts as one failing row.
    """
    warehouse = Warehouse(spark, data_dir)
    return fault_reports.build_scorecard(warehouse.sales(), warehouse.retailer_lookup())


def worst_stores(spark: SparkSession, data_dir: str, *, top: int = 20) -> DataFrame:
    """Rank the stores with the most failing rows in each market.

    Only single-row faults count. Ties are broken by ascending store key.
    """
    return fault_reports.rank_stores_by_faults(Warehouse(spark, data_dir).sales(), top)


def error_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the months in which a retailer's error rate spikes above its trailing baseline.

    Returns every month. A spike has at least three failing rows and more than three times the error
    rate of the previous three calendar months.
    """
    sales_df = Warehouse(spark, data_dir).sales()
    return fault_reports.detect_error_rate_spikes(sales_df, ["market", "retailer_id"])


def findings_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fault as still open, resolved by a correction or introduced by one.

    Returns one row per transaction and fault, comparing the transaction's first and latest loads.
    """
    return fault_reports.classify_fault_resolutions(Warehouse(spark, data_dir).sales())


def duplicate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicates as copies, corrections or resends, and measure the monthly overstatement.

    Each cause needs a different remediation. Returns one row per market, month and cause.
    """
    return duplicates.summarize_duplicates_by_cause(Warehouse(spark, data_dir).sales())


def sampled_error_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    seed: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Write a random audit sample of the feeds and estimate each market's error rate from it.

    Rows are sampled uniformly, so the sample is suitable for manual review.
    """
    sales_df = Warehouse(spark, data_dir).sales()
    sample_table = Table(
        spark, f"{resolve_output_dir(spark, output)}/audit_sample", FEED_SCHEMA
    )
    sample_table.replace(sales_df.sample(fraction, seed))
    return fault_reports.estimate_error_rates(sales_df, sample_table.read())
