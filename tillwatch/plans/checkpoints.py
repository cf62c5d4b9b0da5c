"""Persist the checkpoint date from which each market's next run starts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull

from tillwatch.functions.markets import in_markets
from tillwatch.operators.merging import combine_on_keys
from tillwatch.runtime import create_local_dataframe
from tillwatch.sources.schemas import CHECKPOINTS_SCHEMA
from tillwatch.sources.warehouse import Warehouse
from tillwatch.storage.table import Table
from tillwatch.storage.updates import get_partition_scope


class CheckpointStore:
    """Per-market checkpoints for one output location, defaulting to the warehouse checkpoints.

    The table is partitioned by market, so runs for different markets can commit concurrently.
    """

    def __init__(self, warehouse: Warehouse, output: str):
        self._warehouse = warehouse
        self.table = Table(
            warehouse.spark, f"{output}/run_checkpoints", CHECKPOINTS_SCHEMA, ["market"]
        )

    def seed(self) -> None:
        """Initialize the table from the warehouse checkpoints if it does not exist."""
        if not self.table.exists():
            self.table.replace(self._warehouse.checkpoints())

    def read(self) -> DataFrame:
        """Return the current checkpoints. An unreadable store raises instead of appearing empty."""
        initial_df = self._warehouse.checkpoints()
        if not self.table.exists():
            return initial_df
        combined_df = combine_on_keys(
            [self.table.read(), initial_df.toDF("market", "initial")], ["market"]
        )
        return combined_df.select(
            "market", coalesce("latest_date", "initial").alias("latest_date")
        )

    def advance(self, latest_dates: DataFrame) -> None:
        """Advance checkpoints to ``latest_date``, never backward. Other markets are unchanged."""
        updates_df = latest_dates.filter(isnotnull("latest_date"))
        union_df = self.read().unionByName(updates_df)
        latest_df = union_df.groupBy("market").agg(
            F.max("latest_date").alias("latest_date")
        )
        if self.table.exists():
            partition_scope = get_partition_scope(updates_df, self.table)
            self.table.replace(
                latest_df.filter(in_markets(partition_scope["market"])), partition_scope
            )
        else:
            self.table.replace(latest_df)

    def reset(self, market: str, start_date: date) -> None:
        """Set a market's checkpoint to ``start_date``, even if that moves it backward."""
        self.seed()
        checkpoint_df = create_local_dataframe(
            self._warehouse.spark, [(market, start_date)], CHECKPOINTS_SCHEMA
        )
        self.table.replace(checkpoint_df, {"market": [market]})
