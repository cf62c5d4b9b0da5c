"""Backfill historical findings after a rule change, in batches of one or more months."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day
from pyspark.sql.types import StructType

from tillwatch.functions.amounts import sum_or_zero
from tillwatch.functions.dates import date_literal, truncate_to_month
from tillwatch.functions.logic import any_of
from tillwatch.operators.faults import FAULTS, flag_faults
from tillwatch.operators.findings import RECORD_SOURCES
from tillwatch.runtime import collect_small, session_settings
from tillwatch.sources.schemas import DATE, FEED_SCHEMA, TEXT
from tillwatch.storage.table import Table
from tillwatch.tuning import MANY_SMALL_PARTITIONS_SETTINGS

# The first day of a month, or None for rows with a null date.
Month = date | None

# Approximate row limit per batch of whole months. Bounds the work lost if a run is interrupted.
ROWS_PER_STEP = 1_000_000_000


class FaultArchive:
    """Stores one finding per sales row and standard fault, partitioned by market and month.

    Duplicates always share a sales date, so each month can be processed independently.
    """

    def __init__(self, spark: SparkSession, path: str):
        context_schema = StructType([FEED_SCHEMA[name] for name in RECORD_SOURCES])
        schema = context_schema.add("fault", TEXT).add("month", DATE)
        self.table = Table(spark, path, schema, ["market", "month"])

    def backfill(
        self,
        sales: DataFrame,
        retailers: DataFrame,
        revision: str,
        rows_per_step: int = ROWS_PER_STEP,
    ) -> None:
        """Reprocess every month not yet completed for this rule revision, oldest first.

        Each batch is committed separately, so calling this again resumes an interrupted backfill.
        """
        months_df = sales.select(truncate_to_month().alias("month")).union(
            self.table.read().select("month")
        )
        row_counts = dict(collect_small(months_df.groupBy("month").count(), "months"))
        committed = self.table.labels()
        pending = {
            month: n
            for month, n in row_counts.items()
            if _format_step_label(revision, month) not in committed
        }
        for months in _batch_months(pending, rows_per_step):
            self.redo(sales, retailers, months, revision)

    def redo(
        self,
        sales: DataFrame,
        retailers: DataFrame,
        months: Collection[Month],
        revision: str,
    ) -> None:
        """Recompute and overwrite findings for the given months only, across all markets."""
        flagged_df = flag_faults(
            sales.filter(_build_month_filter(months)), retailers, RECORD_SOURCES
        )
        findings = (
            flagged_df.unpivot(list(RECORD_SOURCES), list(FAULTS), "fault", "found")
            .filter("found")
            .withColumn("month", truncate_to_month())
            .hint("rebalance", "market", "month")
        )
        with session_settings(sales.sparkSession, MANY_SMALL_PARTITIONS_SETTINGS):
            labels = [_format_step_label(revision, month) for month in months]
            self.table.replace(findings, {"month": months}, labels)

    def counts(self) -> DataFrame:
        """Return the stored finding count and affected sales amount per market, month and fault."""
        return (
            self.table.read()
            .groupBy("market", "month", "fault")
            .agg(
                count("*").alias("findings"),
                sum_or_zero(F.abs("pos_sales_amt")).alias("amount_affected"),
            )
        )


def _format_step_label(revision: str, month: Month) -> str:
    return f"{revision}/{month or 'undated'}"


def _batch_months(
    row_counts: Mapping[Month, int], rows_per_step: int
) -> Iterator[list[Month]]:
    batch, batch_row_count = [], 0
    for month in sorted(row_counts, key=str):
        if batch and batch_row_count + row_counts[month] > rows_per_step:
            yield batch
            batch, batch_row_count = [], 0
        batch.append(month)
        batch_row_count += row_counts[month]
    if batch:
        yield batch


def _build_month_filter(months: Collection[Month]) -> Column:
    sales_date = col("sales_date")
    month_starts = [
        date_literal(month) for month in sorted(month for month in months if month)
    ]
    conditions = [sales_date.isNull()] if None in months else []
    if month_starts:
        # The range predicate is logically redundant, but enables data skipping in the file scan.
        conditions.append(
            sales_date.between(month_starts[0], last_day(month_starts[-1]))
            & truncate_to_month().isin(month_starts)
        )
    return any_of(conditions)
