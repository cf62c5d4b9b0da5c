"""Run the check suite: store the results, then advance the checkpoints."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillwatch.functions.values import estimate_row_bytes
from tillwatch.plans.checkpoints import CheckpointStore
from tillwatch.plans.results import ALL_RESULTS, ResultTable, open_report
from tillwatch.plans.suite import RunOptions, CheckSuite
from tillwatch.runtime import (
    cached_if_small,
    collect_small,
    run_concurrently,
    create_local_dataframe,
    union_all,
)
from tillwatch.sources.markets import load_markets
from tillwatch.sources.schemas import BIGINT, DATE, TEXT, build_schema
from tillwatch.sources.warehouse import Warehouse
from tillwatch.storage import updates
from tillwatch.storage.publication import PublicationStore

logger = logging.getLogger(__name__)

_SLICE_STATS_SCHEMA = build_schema(
    market=TEXT, slice_rows=BIGINT, latest_date=DATE, size=BIGINT
)


class QualityRun:
    """Checks the selected markets (all by default) and writes the results to one output location.

    Markets without a profile or a checkpoint are skipped. Each result is stored in a single
    idempotent write, and checkpoints advance last. A run that fails at any point can therefore be
    retried without any recovery state.

    Runs for different markets may write to the same location concurrently once it has been seeded.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        output: str,
        today: date,
        markets: Collection[str] | None = None,
        results: Sequence[ResultTable] = ALL_RESULTS,
        options: RunOptions = RunOptions(),
    ):
        self.spark = warehouse.spark
        self.results = list(results)
        self.tables = {
            result.name: result.table(self.spark, output) for result in results
        }
        self.checkpoints = CheckpointStore(warehouse, output)
        self.publications = PublicationStore(self.spark, f"{output}/published")
        eligible_markets = load_markets(
            warehouse.profiles(),
            self.checkpoints.read(),
            warehouse.rule_matrix(),
            markets,
        )
        self.suite = CheckSuite(warehouse, eligible_markets, today, options)
        for code in sorted(set(markets or ()) - set(self.suite.starts)):
            logger.warning(
                "market %s is not checked: it lacks a profile or a checkpoint", code
            )

    def execute(self) -> DataFrame:
        """Execute the run and return ``slice_rows`` for each market with a non-empty slice."""
        slice_stats = self._measure_slices()
        stats_df = create_local_dataframe(
            self.spark, slice_stats, _SLICE_STATS_SCHEMA
        ).drop("size")
        if self.suite.markets:
            cache_context = cached_if_small(
                self.suite.slice, sum(row.size for row in slice_stats)
            )
            with cache_context if len(self.results) > 1 else nullcontext():
                self.store(self.results)
            self.checkpoints.advance(stats_df.drop("slice_rows"))
        return stats_df.drop("latest_date")

    def seed(self) -> None:
        """Seed a new location with the warehouse's checkpoints and gap histories. Runs no checks."""
        warehouse = self.suite.warehouse
        seed_tasks = [
            partial(r.seed, warehouse, self.tables[r.name]) for r in self.results
        ]
        run_concurrently(self.spark, [self.checkpoints.seed, *seed_tasks])

    def store(self, results: Sequence[ResultTable]) -> None:
        """Store the given results concurrently without advancing any checkpoint."""

        def store_result(result: ResultTable) -> None:
            result.store(self.suite, self.tables[result.name])
            logger.info("stored %s for %s", result.name, ", ".join(self.suite.starts))

        run_concurrently(
            self.spark, [partial(store_result, result) for result in results]
        )

    def stored_results(self) -> dict[str, DataFrame]:
        """Return the current rows of each result table for this run's markets."""
        partition_filter = {"country": self.suite.countries().values()}
        return {
            name: table.read(partition_filter) for name, table in self.tables.items()
        }

    def export(self, report_dir: str) -> None:
        """Merge the ``stored_results`` into a text-file report."""
        if self.suite.markets:
            open_report(self.spark, report_dir).export(self.stored_results())

    def publish(self) -> None:
        """Publish each result, for all markets, as plain Parquet under ``published/<name>``."""
        self.publications.publish(self.tables)

    def retire(self) -> None:
        """Delete superseded result writes and publications created by this process."""
        self.publications.retire()
        for table in self.tables.values():
            table.retire()

    def status(self) -> DataFrame:
        """Return the current ``row_count`` and ``checkpoint`` for each market and result."""
        countries = self.suite.countries()
        stored_df = union_all(
            df.select("country", lit(name).alias("result"))
            for name, df in self.stored_results().items()
        )
        counts_df = stored_df.groupBy("country", "result").agg(
            count("*").alias("row_count")
        )
        expected_keys = [
            (*market, name) for market in countries.items() for name in self.tables
        ]
        return (
            create_local_dataframe(
                self.spark,
                expected_keys,
                build_schema(market=TEXT, country=TEXT, result=TEXT),
            )
            .join(counts_df, ["country", "result"], "left")
            .join(self.checkpoints.read(), "market")
            .select(
                "market", "result", "row_count", col("latest_date").alias("checkpoint")
            )
            .fillna(0, ["row_count"])
        )

    def compact(self) -> None:
        """Compact each table's small writes into one. No other run may be in progress."""
        tables = [*self.tables.values(), self.checkpoints.table]
        run_concurrently(
            self.spark, [partial(updates.compact, table) for table in tables]
        )

    def _measure_slices(self) -> list[Row]:
        """Collect each slice's size and latest date up to today, before any result is stored."""
        sales_date = col("sales_date")
        stats_df = self.suite.slice.groupBy("market").agg(
            count("*").alias("slice_rows"),
            F.max(when(sales_date <= self.suite.today, sales_date)).alias(
                "latest_date"
            ),
            F.sum(estimate_row_bytes(self.suite.slice.schema)).alias("size"),
        )
        return collect_small(stats_df, "markets")


def update_result(
    warehouse: Warehouse,
    result: ResultTable,
    output: str,
    today: date,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Update one result for all markets and return the full table. Checkpoints do not advance."""
    run = QualityRun(warehouse, output, today, results=[result], options=options)
    run.store([result])
    return run.tables[result.name].read()
