"""The check suite's eight result tables and how each is persisted across runs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, lit
from pyspark.sql.types import StructType

from tillwatch.functions.dates import date_literal
from tillwatch.functions.logic import any_of
from tillwatch.operators import calendar_gaps
from tillwatch.operators.findings import RECORD_SCHEMA
from tillwatch.operators.gap_history import END_COLUMN, extend_history
from tillwatch.operators.gaps import PRODUCT, RETAILER, GAP_ENTITIES, Bounds, GapEntity
from tillwatch.plans.suite import CheckSuite
from tillwatch.runtime import union_all
from tillwatch.sources.schemas import (
    AMOUNT,
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tillwatch.sources.warehouse import Warehouse
from tillwatch.storage.report import Report
from tillwatch.storage.table import Table
from tillwatch.storage.updates import append_new_rows

LATE_LOG = "late_violation_log"


@dataclass(frozen=True)
class ResultTable(ABC):
    """One result table, shared by all markets and partitioned by country."""

    name: str
    schema: StructType

    def table(self, spark: SparkSession, output: str) -> Table:
        return Table(spark, f"{output}/{self.name}", self.schema, ["country"])

    def seed(self, warehouse: Warehouse, table: Table) -> None:
        """Write the initial state of a new table. This is a no-op for most results."""

    @abstractmethod
    def rows(self, suite: CheckSuite) -> DataFrame:
        """Return the rows the table would hold for the suite's markets after an initial run."""

    @abstractmethod
    def store(self, suite: CheckSuite, table: Table) -> None:
        """Update the table in a single idempotent write."""


@dataclass(frozen=True)
class AppendOnlyLog(ResultTable):
    """A log that appends rows not stored by an earlier run and never deletes any.

    Deduplication ignores means and percentages because they depend on the slice's start date.
    """

    compute: Callable[[CheckSuite], DataFrame]
    # Other logs in the output location to deduplicate against.
    siblings: tuple[str, ...] = ()

    def rows(self, suite: CheckSuite) -> DataFrame:
        return self.compute(suite)

    def store(self, suite: CheckSuite, table: Table) -> None:
        if suite.markets:
            append_new_rows(
                table,
                self.rows(suite),
                self._within_reach(suite),
                scope={"country": suite.countries().values()},
                elsewhere=[table.sibling(name) for name in self.siblings],
                ignore_floats=True,
            )

    def _within_reach(self, suite: CheckSuite) -> Column:
        """Build a filter, by market and start date, for stored rows this run could duplicate."""
        sales_date = (
            col("sales_date") if "sales_date" in self.schema.names else lit(None)
        )
        return any_of(
            (col("country") == name)
            & (sales_date.isNull() | (sales_date >= date_literal(suite.starts[code])))
            for code, name in suite.countries().items()
        )


@dataclass(frozen=True)
class SnapshotTable(ResultTable):
    """A table that is overwritten for each market with the check enabled."""

    compute: Callable[[CheckSuite], DataFrame]
    switch: str

    def rows(self, suite: CheckSuite) -> DataFrame:
        return self.compute(suite)

    def store(self, suite: CheckSuite, table: Table) -> None:
        if countries := suite.countries(self.switch):
            table.replace(self.rows(suite), {"country": countries.values()})


class MergedGapLog(ResultTable):
    """A log seeded from the warehouse's gap history and merged with each run's gaps."""

    def seed(self, warehouse: Warehouse, table: Table) -> None:
        if not table.exists():
            table.replace(self.history(warehouse).distinct())

    def rows(self, suite: CheckSuite) -> DataFrame:
        country_filter = col("country").isin(*suite.countries().values())
        return self._merged(suite, self.history(suite.warehouse).filter(country_filter))

    def store(self, suite: CheckSuite, table: Table) -> None:
        if not table.exists():
            table.replace(self._merged(suite, self.history(suite.warehouse)))
        elif countries := self._countries(suite):
            existing_df = table.read({"country": countries})
            # Gaps ending well before the slice cannot overlap or adjoin new ones, so skip the merge.
            ends_before_slice = col(END_COLUMN) < date_sub(
                date_literal(min(suite.starts.values())), 1
            )
            merged_df = self._merged(suite, existing_df.filter(~ends_before_slice))
            table.replace(
                existing_df.filter(ends_before_slice).unionByName(merged_df),
                {"country": countries},
            )

    @abstractmethod
    def history(self, warehouse: Warehouse) -> DataFrame:
        """Return the rows used to seed the log, including duplicates."""

    @abstractmethod
    def _countries(self, suite: CheckSuite) -> list[str]:
        """Return the countries with gap detection enabled."""

    @abstractmethod
    def _merged(self, suite: CheckSuite, history_df: DataFrame) -> DataFrame:
        """Merge the gaps detected by the suite into ``history_df``."""


@dataclass(frozen=True)
class GapLog(MergedGapLog):
    """The gap log for one entity type: retailers or products."""

    subject: GapEntity

    def history(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.gap_history(self.subject.kind)

    def _countries(self, suite: CheckSuite) -> list[str]:
        return list(suite.countries(self.subject.switch).values())

    def _merged(self, suite: CheckSuite, history_df: DataFrame) -> DataFrame:
        series_keys = ["country", self.subject.label, "missing_period"]
        bounds = suite.options.gap_bounds
        return extend_history(
            history_df, suite.gaps(self.subject, bounds), series_keys, bounds
        )


class CalendarGapLog(MergedGapLog):
    """The combined retailer and product gap log, using the missing periods' calendar bounds."""

    def history(self, warehouse: Warehouse) -> DataFrame:
        history_dfs = [
            calendar_gaps.normalize_gap_log(warehouse.gap_history(e.kind), e)
            for e in GAP_ENTITIES
        ]
        return calendar_gaps.to_calendar_bounds(union_all(history_dfs))

    def _countries(self, suite: CheckSuite) -> list[str]:
        return [
            name
            for entity in GAP_ENTITIES
            for name in suite.countries(entity.switch).values()
        ]

    def _merged(self, suite: CheckSuite, history_df: DataFrame) -> DataFrame:
        gap_dfs = [
            calendar_gaps.normalize_gap_log(suite.gaps(e, Bounds.CALENDAR), e)
            for e in GAP_ENTITIES
        ]
        return extend_history(
            history_df, union_all(gap_dfs), calendar_gaps.SERIES_KEYS, Bounds.CALENDAR
        )


_SUMMARY_SCHEMA = build_schema(
    country=TEXT,
    missing_columns=TEXT,
    number_of_rows=BIGINT,
    number_of_columns=INT,
    total_sales_amount=AMOUNT,
    total_unit_sales_quantity=AMOUNT,
    check_last_refresh=TIMESTAMP,
)
_TOTALS_SCHEMA = build_schema(
    month=DATE, total_sales=AMOUNT, total_quantity=AMOUNT, country=TEXT
)


def _dormant(entity_column: str) -> StructType:
    return build_schema(
        country=TEXT,
        **{entity_column: TEXT},
        sales_date=DATE,
        year_month=TEXT,
        sales_amount=AMOUNT,
        previous_average_sale=DOUBLE,
        drop_percentage=DOUBLE,
    )


SUMMARY = AppendOnlyLog("table_summary", _SUMMARY_SCHEMA, CheckSuite.summary)
ROW_LOG = AppendOnlyLog(
    "row_violation_log", RECORD_SCHEMA, CheckSuite.row_findings, siblings=(LATE_LOG,)
)
KEY_LOG = AppendOnlyLog(
    "key_violation_log", RECORD_SCHEMA, CheckSuite.key_findings, siblings=(LATE_LOG,)
)
RETAILER_GAPS = GapLog("missing_retailer_log", RETAILER.log_schema, RETAILER)
PRODUCT_GAPS = GapLog("missing_product_log", PRODUCT.log_schema, PRODUCT)
TOTALS = SnapshotTable(
    "monthly_totals",
    _TOTALS_SCHEMA,
    CheckSuite.monthly_totals,
    "check_month_on_month_growth",
)
DORMANT_STORES = AppendOnlyLog(
    "dormant_stores", _dormant("retailer_store_id"), CheckSuite.dormant_stores
)
DORMANT_PRODUCTS = AppendOnlyLog(
    "dormant_products", _dormant("product_key"), CheckSuite.dormant_products
)

ALL_RESULTS = (
    SUMMARY,
    ROW_LOG,
    KEY_LOG,
    RETAILER_GAPS,
    PRODUCT_GAPS,
    TOTALS,
    DORMANT_STORES,
    DORMANT_PRODUCTS,
)

# Maintained by a separate job, not by regular runs.
CALENDAR_GAPS = CalendarGapLog("calendar_gap_log", calendar_gaps.SCHEMA)


def read_results(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Return an output location's stored results by name, as a dashboard would read them."""
    return {result.name: result.table(spark, output).read() for result in ALL_RESULTS}


def open_report(spark: SparkSession, report_dir: str) -> Report:
    """Open a text-file report with one section per result, for exporting ``read_results``."""
    return Report(
        spark, report_dir, {result.name: result.schema for result in ALL_RESULTS}
    )
