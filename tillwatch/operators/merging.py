"""Merge DataFrames and deduplicate by row or key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct, xxhash64

from tillwatch.functions.values import is_nested
from tillwatch.runtime import union_all


def merge_keep_existing(
    existing_df: DataFrame, new_df: DataFrame, ignore_cols: Sequence[str] = ()
) -> DataFrame:
    """Union two DataFrames and deduplicate on their scalar columns, treating nulls as equal.

    Arrays, maps, structs and ``ignore_cols`` are not compared. Their values come from the existing
    row when there is one.
    """
    keys = [
        field.name
        for field in existing_df.schema
        if not (is_nested(field) or field.name in ignore_cols)
    ]
    if len(keys) == len(existing_df.columns):
        return existing_df.unionByName(new_df).distinct()
    value_cols = [name for name in existing_df.columns if name not in keys]
    union_df = existing_df.withColumn("_old", lit(True)).unionByName(
        new_df.withColumn("_old", lit(False))
    )
    return _deduplicate_by_key(
        union_df, keys, max_by(struct(*value_cols), "_old")
    ).select(*existing_df.columns)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, ordered by ``order_cols`` with nulls lowest.

    Ties are broken by the remaining columns, so the result is independent of input order.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    return _deduplicate_by_key(
        df, keys, F.max(struct(*order_cols, *tiebreak_cols))
    ).select(*df.columns)


def combine_on_keys(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine DataFrames that together have at most one non-null value per key and column.

    Equivalent to a chain of full outer joins, but needs only one shuffle.
    """
    union_df = union_all(dfs)
    value_cols = [name for name in union_df.columns if name not in keys]
    return union_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in value_cols]
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Deduplicate with an aggregation instead of a window, so each task emits one row per key."""
    # Spark uses sort aggregation for structs. A leading hash lets it compare numbers, not strings.
    deduplicated_df = df.groupBy(xxhash64(*keys), *keys).agg(agg_expr.alias("_winner"))
    return deduplicated_df.select(*keys, "_winner.*")
