"""Dormant product alerts that are inserted, updated and retracted as sales arrive.

A late row can change a month's mean, and therefore whether any sale in the following month counts
as a drop, so sales history must be retained. It is pre-aggregated into a digest table with about
one row per product and day, partitioned by month. Each product's monthly measures and each month's
confirmed drop are also stored, so a batch reads only the digest partitions in which it can change
a drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from tillwatch.functions.dates import truncate_to_month
from tillwatch.functions.logic import all_not_null
from tillwatch.operators import dormancy
from tillwatch.operators.dormancy import AMOUNT_COLUMN, sales_measures
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.runtime import checkpoint
from tillwatch.sources import schemas
from tillwatch.storage.table import Table
from tillwatch.storage.updates import rebalance_for_write, get_partition_scope
from tillwatch.streaming.sinks import Destination, StreamingTable
from tillwatch.tuning import FEW_PARTITIONS_SETTINGS, MANY_SMALL_PARTITIONS_SETTINGS

PRODUCT_KEY_COLUMNS = ["market", "prod_key"]
PRODUCT_MONTH_KEY_COLUMNS = [*PRODUCT_KEY_COLUMNS, "month"]

ALERTS_SCHEMA = schemas.build_schema(
    market=schemas.TEXT,
    prod_key=schemas.TEXT,
    sales_date=schemas.DATE,
    sales_amount=schemas.AMOUNT,
    previous_average_sale=schemas.DOUBLE,
    drop_percentage=schemas.DOUBLE,
)


def track_dormant_products(sales: DataFrame, to: Destination) -> StreamingTable:
    """Track each product's first sharp sales drop that was followed by a month with a zero sale."""
    sales = sales.filter(all_not_null("prod_key", "sales_date"))
    sales = sales.select(*PRODUCT_KEY_COLUMNS, "sales_date", AMOUNT_COLUMN)
    spark = sales.sparkSession
    digest_table = to.table(
        spark, _reduce_to_drop_candidates(sales).schema, ["month"], name="digest"
    )
    monthly_table = to.table(
        spark,
        _aggregate_by_month(_reduce_to_drop_candidates(sales)).schema,
        ["market"],
        name="months",
    )
    drops_table = to.table(spark, ALERTS_SCHEMA, ["market"], name="drops")
    alerts_table = to.table(spark, ALERTS_SCHEMA, ["market"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_candidates_df = checkpoint(_reduce_to_drop_candidates(batch_df))
        label = f"batch {batch_id}"
        for table, aggregate_fn in (digest_table, _merge_drop_candidates), (
            monthly_table,
            _aggregate_by_month,
        ):
            if label in table.labels():
                continue
            if to.compacts_after(batch_id):
                combined_df = table.read().unionByName(aggregate_fn(new_candidates_df))
                table.replace(
                    rebalance_for_write(aggregate_fn(combined_df), table.partition_by),
                    labels=[label],
                )
                if to.retire:
                    table.retire()
            else:
                table.append(
                    rebalance_for_write(
                        aggregate_fn(new_candidates_df), table.partition_by
                    ),
                    [label],
                )
        market_scope = get_partition_scope(new_candidates_df, alerts_table)
        updated_drops_df = _recompute_drops(
            drops_table.read(market_scope),
            monthly_table.read(market_scope),
            digest_table,
            new_candidates_df,
        )
        drops_table.replace(updated_drops_df, market_scope)
        alerts_table.replace(
            dormancy.get_first_drops(
                drops_table.read(market_scope), PRODUCT_KEY_COLUMNS
            ),
            market_scope,
        )
        to.tidy_after(batch_id, drops_table, alerts_table)

    query = to.for_each_batch(
        sales,
        process_batch,
        settings=FEW_PARTITIONS_SETTINGS | MANY_SMALL_PARTITIONS_SETTINGS,
    )
    return StreamingTable(query, alerts_table.read)


def _recompute_drops(
    drops_df: DataFrame,
    monthly_df: DataFrame,
    digest_table: Table,
    new_candidates_df: DataFrame,
) -> DataFrame:
    """Return each month's confirmed drop, recomputing those the new rows may have affected."""
    changed_months_df = new_candidates_df.select(
        *PRODUCT_MONTH_KEY_COLUMNS, lit(True).alias("changed")
    ).distinct()
    changed_products_df, _ = broadcast_if_small(
        changed_months_df.select(*PRODUCT_KEY_COLUMNS).distinct()
    )
    product_months_df = _aggregate_by_month(
        monthly_df.join(changed_products_df, PRODUCT_KEY_COLUMNS, "left_semi")
    ).join(changed_months_df, PRODUCT_MONTH_KEY_COLUMNS, "left")
    recheck_df = checkpoint(
        dormancy.find_months_to_recheck(
            product_months_df, PRODUCT_KEY_COLUMNS, col("changed")
        )
    )
    sales = digest_table.read(get_partition_scope(recheck_df, digest_table)).select(
        *PRODUCT_KEY_COLUMNS, "sales_date", AMOUNT_COLUMN
    )
    unchanged_df = drops_df.withColumn("month", truncate_to_month()).join(
        recheck_df, PRODUCT_MONTH_KEY_COLUMNS, "left_anti"
    )
    return unchanged_df.unionByName(
        dormancy.find_first_drop_per_month(sales, recheck_df, PRODUCT_KEY_COLUMNS)
    )


def _reduce_to_drop_candidates(sales: DataFrame) -> DataFrame:
    """Reduce each product's daily sales to those that could be reported as a drop.

    Among non-negative amounts, only the minimum is a candidate. Which negative amount qualifies
    depends on the sign and magnitude of the mean, so each negative amount keeps its own row.
    """
    measures = [measure.alias(name) for name, measure in sales_measures().items()]
    return _aggregate_by_candidate(sales, measures)


def _merge_drop_candidates(digest: DataFrame) -> DataFrame:
    return _aggregate_by_candidate(
        digest, [F.sum(name).alias(name) for name in sales_measures()]
    )


def _aggregate_by_candidate(df: DataFrame, measures: list[Column]) -> DataFrame:
    grouped = df.groupBy(
        *PRODUCT_KEY_COLUMNS,
        "sales_date",
        least(AMOUNT_COLUMN, lit(0)).alias("_up_to_zero"),
    )
    digest = grouped.agg(F.min(AMOUNT_COLUMN).alias(AMOUNT_COLUMN), *measures).drop(
        "_up_to_zero"
    )
    return digest.withColumn("month", truncate_to_month())


def _aggregate_by_month(parts: DataFrame) -> DataFrame:
    grouped = parts.groupBy(*PRODUCT_MONTH_KEY_COLUMNS)
    return grouped.agg(*[F.sum(name).alias(name) for name in sales_measures()])
