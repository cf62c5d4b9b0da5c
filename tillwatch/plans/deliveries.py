"""Tables updated incrementally from each batch. Reprocessing a batch is idempotent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when
from pyspark.sql.types import StructType

from tillwatch.functions.dates import truncate_to_month, to_utc_date
from tillwatch.functions.logic import all_not_null
from tillwatch.operators.duplicates import VERSION_ORDER
from tillwatch.operators.joins import sparse_join
from tillwatch.operators.merging import get_max_row_per_key
from tillwatch.operators.trends import roll_up_daily_totals, compute_daily_totals
from tillwatch.plans.intake import IncrementalFeedReader
from tillwatch.runtime import checkpoint, run_concurrently, session_settings
from tillwatch.sources.feeds import FILE_VERSION_SCHEMA
from tillwatch.sources.schemas import DATE, FEED_SCHEMA, MONTHLY_TOTALS_SCHEMA
from tillwatch.sources.warehouse import Warehouse
from tillwatch.storage.table import Table
from tillwatch.storage.updates import (
    append_new_rows,
    bring_to,
    rebalance_for_write,
    merge_into,
)
from tillwatch.tuning import FEW_PARTITIONS_SETTINGS, MANY_SMALL_PARTITIONS_SETTINGS

SALE_KEY = ("market", "data_grain", "sales_date", "store_key", "prod_key")
SALE_VALUE_COLUMNS = (
    "transaction_key",
    "pos_sales_amt",
    "pos_unit_sales_qty",
    "bq_update_timestamp",
)


class LatestSales:
    """The latest version of each sale, partitioned by market and month, plus null-key rejects."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType(
            [FEED_SCHEMA[name] for name in SALE_KEY + SALE_VALUE_COLUMNS]
        ).add("month", DATE)
        self.table = Table(spark, f"{path}/current_sales", schema, ["market", "month"])
        self.rejects = Table(spark, f"{path}/rejected_sales", FEED_SCHEMA)

    def load(self, batch_df: DataFrame) -> None:
        """Upsert a batch, rewriting only the affected market and month partitions."""
        has_key = all_not_null(*SALE_KEY)
        sales_df = batch_df.filter(has_key).select(
            *SALE_KEY, *SALE_VALUE_COLUMNS, truncate_to_month().alias("month")
        )
        tasks = [
            lambda: merge_into(self.table, sales_df, self._merged),
            lambda: append_new_rows(
                self.rejects, batch_df.filter(~has_key).select(*FEED_SCHEMA.names)
            ),
        ]
        with session_settings(
            batch_df.sparkSession,
            FEW_PARTITIONS_SETTINGS | MANY_SMALL_PARTITIONS_SETTINGS,
        ):
            run_concurrently(batch_df.sparkSession, tasks)

    def read(self) -> DataFrame:
        return self.table.read().drop("month")

    def _merged(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Keep the latest version of each sale. Existing rows with no update skip the shuffle."""
        unmatched_df = existing_df
        if self.table.exists():
            keys_df = checkpoint(
                updates_df.select(*SALE_KEY).distinct().withColumn("rows", lit(1))
            )
            unmatched_df = sparse_join(
                existing_df, keys_df, SALE_KEY, "left_anti", size="rows"
            )
            matched_df = sparse_join(
                existing_df, keys_df, SALE_KEY, "left_semi", size="rows"
            )
            updates_df = updates_df.unionByName(matched_df)
        latest_df = get_max_row_per_key(updates_df, [*SALE_KEY, "month"], VERSION_ORDER)
        return unmatched_df.unionByName(
            rebalance_for_write(latest_df, self.table.partition_by)
        )


class IncrementalTotals:
    """Row count, amount and quantity per market and month, aggregated without rereading old files.

    A ledger table stores daily totals per feed file. Each file is therefore counted exactly once,
    and its previous contribution is dropped if the file is rewritten or removed.
    """

    def __init__(self, warehouse: Warehouse, path: str):
        self._warehouse, self._path = warehouse, path
        self.table = Table(
            warehouse.spark, f"{path}/totals", MONTHLY_TOTALS_SCHEMA, ["market"]
        )

    def refresh(self, cutoff: date, today: date) -> DataFrame:
        """Update the totals and return a comparison with the baseline for ``cutoff``.

        The baseline covers rows loaded before the cutoff and is saved on that cutoff's first use.
        """
        daily_df = self._updated_ledger()
        baseline = Table(
            self.table.spark, f"{self._path}/before-{cutoff}", MONTHLY_TOTALS_SCHEMA
        )
        if not baseline.exists():
            baseline.replace(
                roll_up_daily_totals(
                    daily_df.filter(col("loaded_on") < cutoff), ["market"], today
                )
            )
        bring_to(self.table, roll_up_daily_totals(daily_df, ["market"], today))
        return self._changes_since(baseline.read())

    def _updated_ledger(self) -> DataFrame:
        reader = IncrementalFeedReader(self._warehouse, f"{self._path}/files")
        new_sales_df = reader.new(self._warehouse.sales(with_files=True))
        new_sales_df = new_sales_df.withColumn(
            "loaded_on", to_utc_date("bq_insert_timestamp")
        )
        new_totals_df = compute_daily_totals(
            new_sales_df, [*FILE_VERSION_SCHEMA.names, "loaded_on", "market"]
        )
        ledger = Table(self.table.spark, f"{self._path}/ledger", new_totals_df.schema)
        ledger.replace(reader.unchanged(ledger.read()).unionByName(new_totals_df))
        reader.done()
        return ledger.read()

    def _changes_since(self, baseline_df: DataFrame) -> DataFrame:
        previous_df = baseline_df.select(
            "market",
            "month",
            col("row_count").alias("previous_rows"),
            col("total_sales").alias("previous_sales"),
        )
        is_unchanged = expr(
            "previous_rows = row_count AND previous_sales <=> total_sales"
        )
        action = when(isnull("previous_rows"), "inserted").when(is_unchanged, "kept")
        return (
            self.table.read()
            .join(previous_df, ["market", "month"], "left")
            .withColumn("action", action.otherwise("updated"))
            .select(
                "market",
                "month",
                "total_sales",
                "total_quantity",
                "previous_sales",
                "action",
            )
        )
