"""Idempotent operations for writing a batch to a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from tillwatch.functions.markets import in_markets
from tillwatch.functions.values import is_floating
from tillwatch.operators.joins import join_null_safe, lookup_join
from tillwatch.runtime import (
    checkpoint,
    collect_small,
    create_local_dataframe,
    union_all,
)
from tillwatch.storage.table import PartitionScope, Table


def append_new_rows(
    table: Table,
    batch_df: DataFrame,
    predicate: Column | None = None,
    *,
    scope: PartitionScope | None = None,
    elsewhere: Sequence[Table] = (),
    ignore_floats: bool = False,
) -> None:
    """Append rows not already in ``table`` or the ``elsewhere`` tables, using null-safe equality.

    Duplicates within the batch are kept. Every batch row must satisfy ``predicate`` and fall within
    ``scope``; both filter the existing rows to avoid comparing against all of a large log.
    """
    if existing_dfs := [
        source.read(scope) for source in (table, *elsewhere) if source.exists()
    ]:
        join_keys = [
            field.name
            for field in table.schema
            if not (ignore_floats and is_floating(field))
        ]
        existing_df = union_all(existing_dfs).filter(
            lit(True) if predicate is None else predicate
        )
        batch_df = lookup_join(
            batch_df, existing_df.select(*join_keys).distinct(), join_keys, "left_anti"
        )
    table.append(rebalance_for_write(batch_df))


def append_if_no_overlap(table: Table, batch_df: DataFrame) -> DataFrame:
    """Append each market's rows only if none of them already exist in the table.

    Returns one row per market in the batch, with counts of input rows (``offered``), rows already
    in the table (``matched``) and rows written (``appended``). The batch is read twice.
    """
    if table.exists():
        existing_df = table.read().distinct().withColumn("_stored", lit(True))
        flagged_df = lookup_join(batch_df, existing_df, table.schema.names, "left")
    else:
        flagged_df = batch_df.withColumn("_stored", lit(False))
    counts_df = (
        flagged_df.groupBy("market")
        .agg(count("*").alias("offered"), count_if("_stored").alias("matched"))
        .withColumn("appended", expr("if(matched = 0, offered, 0)"))
    )
    market_counts = collect_small(counts_df, "markets")
    accepted_df = batch_df.filter(
        in_markets(row.market for row in market_counts if row.appended)
    )
    table.append(rebalance_for_write(accepted_df))
    return create_local_dataframe(
        batch_df.sparkSession, market_counts, counts_df.schema
    )


def merge_into(
    table: Table,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

    Other partitions are neither read nor written.
    """
    scope = (
        get_partition_scope(changes_df, table)
        if table.partition_by and table.exists()
        else None
    )
    table.replace(merge_fn(table.read(scope), changes_df), scope)


def bring_to(table: Table, wanted: DataFrame) -> None:
    """Sync a table of distinct rows to ``wanted``, rewriting only the partitions that differ."""
    if not table.exists():
        table.replace(wanted)
        return
    wanted = checkpoint(wanted.select(*table.schema.names))
    existing_df = table.read()
    scope = get_partition_scope(
        wanted.subtract(existing_df).union(existing_df.subtract(wanted)), table
    )
    for column, values in scope.items():
        wanted = wanted.filter(col(column).isin(*values))
    if all(scope.values()):
        table.replace(wanted, scope)


def get_partition_scope(df: DataFrame, table: Table) -> PartitionScope:
    """Return a scope covering the table partitions that the rows of ``df`` belong to."""
    partitions = collect_small(df.select(*table.partition_by).distinct(), "partitions")
    return {
        column: {row[column] for row in partitions} for column in table.partition_by
    }


def upsert(table: Table, changes_df: DataFrame, keys: Sequence[str]) -> None:
    """Insert the changes, replacing existing rows that match on ``keys`` (null-safe)."""

    def merge_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = join_null_safe(
            existing_df, updates_df.select(*keys), keys, "left_anti"
        )
        return rebalance_for_write(
            unchanged_df.unionByName(updates_df), table.partition_by
        )

    merge_into(table, changes_df, merge_by_key)


def rebalance_for_write(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Rebalance partitions to avoid writing many small files.

    Rows with the same values in ``columns`` are colocated, unless there are too many for one task.
    """
    return df.hint("rebalance", *columns)


def compact(table: Table) -> None:
    """Compact the small files left by repeated appends without changing the table's rows."""
    if table.exists():
        table.replace(rebalance_for_write(table.read(), table.partition_by))
