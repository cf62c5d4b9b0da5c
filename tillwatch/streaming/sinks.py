"""Streaming sinks that keep a table up to date and resume from checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.runtime import cached, run_concurrently, session_settings
from tillwatch.storage.table import Table
from tillwatch.storage.updates import bring_to, compact, upsert

# For state that grows with sales volume: keep it on disk and checkpoint only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_calendar_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings for state with one row per date for each market or retailer.

    Tasks pre-aggregate before the shuffle, so with one state partition per core, each would commit
    very little data per batch. Use one partition per 16 cores instead, with a minimum of two.
    """
    num_partitions = max(2, spark.sparkContext.defaultParallelism // 16)
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


@dataclass(frozen=True)
class StreamingTable:
    """A streaming query and a function that reads its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for an ``availableNow`` query (no interval) to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Destination:
    """A stream's output and checkpoint location, and its trigger interval.

    Without an ``interval`` such as "1 minute", the stream processes the available files and stops.
    Restarting it with the same folder processes the files that have arrived since.

    With ``retire``, each compaction deletes the superseded writes that the stream has made since it
    started. This may invalidate DataFrames read before the compaction.
    """

    folder: str
    interval: str | None = None
    batches_per_compaction: int = 50
    retire: bool = False

    def compacts_after(self, batch_id: int) -> bool:
        """Return whether compaction is due after this batch."""
        return (batch_id + 1) % self.batches_per_compaction == 0

    def tidy_after(self, batch_id: int, *tables: Table) -> None:
        """When due, compact partitioned tables and, if ``retire`` is set, delete stale writes."""
        for table in tables if self.compacts_after(batch_id) else ():
            if table.partition_by:
                compact(table)
            if self.retire:
                table.retire()

    def table(
        self,
        spark: SparkSession,
        schema: StructType,
        partition_by: Sequence[str] = (),
        name: str = "table",
    ) -> Table:
        """Return a table under this sink's folder. The stream must be its only writer."""
        return Table(
            spark, f"{self.folder}/{name}", schema, partition_by, sole_writer=True
        )

    def log(self, stream_df: DataFrame) -> StreamingTable:
        """Append a stream to Parquet files. Spark's file sink guarantees exactly-once output."""
        path = f"{self.folder}/log"
        query = self._start(
            stream_df.writeStream.format("parquet").option("path", path)
        )
        return StreamingTable(
            query,
            lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
        )

    def upsert(
        self,
        aggregate_df: DataFrame,
        keys: Sequence[str],
        settings: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ) -> StreamingTable:
        """Upsert the groups that each batch changed. Replaying a batch is idempotent."""
        table = self.table(aggregate_df.sparkSession, aggregate_df.schema, partition_by)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                upsert(table, batch_df, keys)
            self.tidy_after(batch_id, table)

        return StreamingTable(
            self.for_each_batch(aggregate_df, process_batch, "update", settings),
            table.read,
        )

    def derive(
        self,
        aggregate_df: DataFrame,
        table: Table,
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> StreamingTable:
        """Keep a table in sync with ``transform_fn`` applied to a small, date-keyed aggregate.

        The transform may depend on the current date, so the aggregate is also stored. A restarted
        stream uses it to refresh the table even if no new files have arrived.
        """
        spark = aggregate_df.sparkSession
        aggregate_table = self.table(spark, aggregate_df.schema, name="calendar")
        if aggregate_table.exists():
            bring_to(table, transform_fn(aggregate_table.read()))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                writes = [
                    partial(aggregate_table.replace, batch_df),
                    partial(bring_to, table, transform_fn(batch_df)),
                ]
                run_concurrently(spark, writes)
            self.tidy_after(batch_id, aggregate_table, table)

        query = self.for_each_batch(
            aggregate_df, process_batch, "complete", get_calendar_state_settings(spark)
        )
        return StreamingTable(query, table.read)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each micro-batch.

        The function must be idempotent, because the last batch may be replayed.
        """
        with session_settings(stream_df.sparkSession, settings or {}):
            return self._start(
                stream_df.writeStream.outputMode(output_mode).foreachBatch(
                    process_batch
                )
            )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/progress"
        )
