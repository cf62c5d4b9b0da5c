"""Null-safe joins with size-based broadcasting and salting for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tillwatch import tuning
from tillwatch.functions.dates import date_literal
from tillwatch.functions.values import is_nested, estimate_row_bytes
from tillwatch.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    collect_small,
    union_all,
)

# Approximate cap on salt buckets across all hot keys; bucket size grows to fit it. This bounds the
# number of hot keys, and so the size of their broadcast table, without leaving any unsalted.
_PIECES_IN_ALL = 100_000

# Expected number of sampled rows for a key at the hot threshold when group sizes are estimated.
_SAMPLED_PER_HOT_GROUP = 100

# The Bloom filter sets four bits of one 64-bit word per key, giving 3% false positives at capacity.
_KEYS_PER_FILTER_WORD = 8
_FILTER_BITS = " | ".join(
    f"shiftleft(1L, int((_hash >> {6 * n}) & 63))" for n in range(4)
)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    large: bool = False,
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left side's key columns.

    Set ``large`` when both sides are large. This adds a hash as the leading join key, so Spark
    sorts by a number instead of by strings.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    if large:
        condition = (
            _hash_join_keys(keys, left) == _hash_join_keys(keys, left, prefix="_right_")
        ) & condition
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint ``rows`` and return the result and whether it is small enough to broadcast.

    If it is, the returned DataFrame has a broadcast hint.
    """
    checkpointed, metrics = checkpoint_with_metrics(
        rows, size=F.sum(estimate_row_bytes(rows.schema))
    )
    is_small = (metrics["size"] or 0) <= tuning.MAX_BROADCAST_BYTES.of(rows)
    return (broadcast(checkpointed) if is_small else checkpointed), is_small


def lookup_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    size: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size, handling key skew.

    ``groups`` must have one row per key, and the join is null-safe. If ``groups`` is small, it is
    broadcast to avoid shuffling ``rows``. Otherwise both sides are shuffled, with hot keys salted.
    ``how`` may be any join type that does not emit unmatched rows from ``groups``.

    ``size`` names a column of ``groups`` with each key's approximate row count in ``rows``. If it
    is omitted, ``rows`` is checkpointed and sampled to estimate the counts.
    """
    groups, is_small = broadcast_if_small(groups)
    if is_small:
        return join_null_safe(rows, groups, keys, how)
    return _salted_join(
        rows, groups, keys, how, _select_group_sizes(groups, keys, size)
    )


def sparse_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    size: str | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` for low match rates, keeping unmatched rows out of the shuffle.

    If ``groups`` is too large to broadcast, its keys are added to a Bloom filter of bounded size,
    and only rows that pass the filter are joined. If the keys exceed one filter's capacity and
    ``sales_date`` is a join key, the join runs one date range at a time.

    ``only`` filters the groups to join. The ``size`` of excluded groups is still used to detect
    hot keys.
    """
    group_filter = lit(True) if only is None else only
    is_hot = col(size) > tuning.HOT_GROUP_ROWS.of(rows) if size else lit(False)
    selected_or_hot, is_small = broadcast_if_small(
        groups.filter(group_filter | is_hot).withColumn("_wanted", group_filter)
    )
    groups = selected_or_hot.filter("_wanted").drop("_wanted")
    if is_small:
        return join_null_safe(rows, groups, keys, how)

    def join_date_range(date_filter: Column, key_count: int) -> DataFrame:
        range_groups = groups.filter(date_filter)
        candidates, unmatched = _prefilter_rows(
            rows.filter(date_filter), range_groups, keys, key_count
        )
        joined = _salted_join(
            candidates,
            range_groups,
            keys,
            how,
            _select_group_sizes(selected_or_hot.filter(date_filter), keys, size),
        )
        return (
            joined if how in ("inner", "left_semi") else union_all([joined, unmatched])
        )

    date_ranges = (
        _split_date_ranges(groups)
        if "sales_date" in keys
        else [(lit(True), groups.count())]
    )
    if len(date_ranges) == 1:
        return join_date_range(*date_ranges[0])
    # Checkpoint each range in turn so executors hold only one Bloom filter in memory at a time.
    return union_all(
        checkpoint(join_date_range(*date_range)) for date_range in date_ranges
    )


def _split_date_ranges(groups: DataFrame) -> list[tuple[Column, int]]:
    """Split ``groups`` into date ranges of roughly one Bloom filter's capacity each.

    Returns (predicate, key count) pairs. The predicates are disjoint and cover all dates and null.
    """
    sales_date = col("sales_date")
    capacity = tuning.MAX_FILTER_KEYS.of(groups)
    counts_by_date = dict(collect_small(groups.groupBy(sales_date).count(), "dates"))
    boundaries = []
    key_counts = [counts_by_date.pop(None, 0)]
    for day, count in sorted(counts_by_date.items()):
        if key_counts[-1] and key_counts[-1] + count > capacity:
            boundaries.append(date_literal(day))
            key_counts.append(0)
        key_counts[-1] += count
    if not boundaries:
        return [(lit(True), key_counts[0])]
    inner_ranges = [
        (sales_date >= start) & (sales_date < end)
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return list(
        zip(
            [
                sales_date.isNull() | (sales_date < boundaries[0]),
                *inner_ranges,
                sales_date >= boundaries[-1],
            ],
            key_counts,
        )
    )


def _prefilter_rows(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches using a Bloom filter."""
    num_words = (
        min(2 * key_count, tuning.MAX_FILTER_KEYS.of(rows)) // _KEYS_PER_FILTER_WORD + 1
    )
    bloom_columns = {
        "_word": expr(f"pmod(_hash >> 24, {num_words})"),
        "_bits": expr(_FILTER_BITS),
    }

    def add_bloom_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", _hash_join_keys(keys, rows)).withColumns(
            bloom_columns
        )

    bloom_filter = (
        add_bloom_columns(groups).groupBy("_word").agg(bit_or("_bits").alias("_set"))
    )
    probed = add_bloom_columns(rows).join(broadcast(bloom_filter), "_word", "left")
    might_match = expr("nvl(_set, 0) & _bits = _bits")
    return probed.filter(might_match).select(rows.columns), probed.filter(
        ~might_match
    ).select(rows.columns)


def _select_group_sizes(
    groups: DataFrame, keys: Sequence[str], size: str | None
) -> DataFrame | None:
    return groups.select(*keys, col(size).alias("_size")) if size else None


def _salted_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str,
    group_sizes: DataFrame | None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows to each salt bucket."""
    hot_threshold = tuning.HOT_GROUP_ROWS.of(rows)
    key_hash = _hash_join_keys(keys, rows).alias("_hash")
    if group_sizes is None:
        rows, sample_fraction = checkpoint(rows), min(
            1.0, _SAMPLED_PER_HOT_GROUP / hot_threshold
        )
        group_sizes = (
            rows.sample(sample_fraction, seed=0)
            .groupBy(*keys)
            .agg((F.count("*") / sample_fraction).alias("_size"))
        )
    size = col("_size")
    large_groups, metrics = checkpoint_with_metrics(
        group_sizes.filter(size > hot_threshold)
        .groupBy(key_hash)
        .agg(F.sum(size).alias("_size")),
        total=F.sum(size),
    )
    if not metrics["total"]:
        return join_null_safe(rows, groups, keys, how, large=True)
    rows_per_bucket = max(hot_threshold, math.ceil(metrics["total"] / _PIECES_IN_ALL))
    hot_keys = large_groups.filter(size > rows_per_bucket).select(
        "_hash", ceil(size / rows_per_bucket).alias("_pieces")
    )
    # The limit removes no rows. It bounds Spark's size estimates, which explode in repeated joins.
    hot_keys = checkpoint(hot_keys.limit(_PIECES_IN_ALL))

    def add_bucket_count(df: DataFrame) -> DataFrame:
        joined = df.select("*", key_hash).join(broadcast(hot_keys), "_hash", "left")
        return joined.drop("_hash").fillna(1, ["_pieces"])

    # Use a deterministic salt so that task retries produce the same values. Including the input
    # partition ID also spreads exact duplicates across buckets.
    scalar_columns = [field.name for field in rows.schema if not is_nested(field)]
    salt = pmod(xxhash64(spark_partition_id(), *scalar_columns), "_pieces")
    salted_rows = add_bucket_count(rows).withColumn(
        "_piece", when(col("_pieces") > 1, salt).otherwise(0)
    )
    replicated_groups = add_bucket_count(groups).withColumn(
        "_piece", expr("explode(sequence(0, _pieces - 1))")
    )
    join_inputs = salted_rows.drop("_pieces"), replicated_groups.drop("_pieces")
    return join_null_safe(*join_inputs, [*keys, "_piece"], how, large=True).drop(
        "_piece"
    )


def _hash_join_keys(
    keys: Sequence[str], schema_source: DataFrame, prefix: str = ""
) -> Column:
    """Hash the join keys after casting them to their types in ``schema_source``.

    Without the cast, equal numbers of different types would produce different hashes.
    """
    dtypes = dict(schema_source.dtypes)
    cast_exprs = ", ".join(
        f"try_cast(`{prefix}{key}` AS {dtypes[key]})" for key in dict.fromkeys(keys)
    )
    return expr(f"xxhash64({cast_exprs})")
