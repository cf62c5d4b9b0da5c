"""Per-group mean and standard deviation, made robust to mistyped amounts by sigma clipping.

Each pass removes amounts too many standard deviations from the mean of the remaining values.
Amounts are counted per distinct value and packed into chunks of bounded size. A group that fits in
one chunk runs all passes within that row. The chunks of a larger group stay distributed across the
cluster and exchange only their moments between passes.

Moments are structs of a count ``n``, a ``mean`` and the sum of squared deviations ``squares``. A
counted amount has the same schema, so one formula pools amounts into chunks and chunks into groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillwatch import tuning
from tillwatch.functions.logic import all_not_null
from tillwatch.operators.joins import lookup_join
from tillwatch.runtime import checkpoint, checkpoint_with_metrics

# A few ULPs of a double, so that an amount exactly on the threshold is not removed because of
# floating-point rounding in the mean.
_ROUNDING_TOLERANCE = 2e-15


def compute_trimmed_baselines(
    df: DataFrame,
    group_keys: Sequence[str],
    num_stddevs: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Sigma-clip each group's positive amounts and return removal counts and trimmed statistics."""
    if num_stddevs < 1 or max_passes < 1:
        raise ValueError(
            "trimming needs at least one pass, and a limit of at least one deviation"
        )
    group_keys = list(group_keys)
    amounts_df = checkpoint(
        df.filter(all_not_null(*group_keys) & (col("pos_sales_amt") > 0))
        .groupBy(*group_keys, col("pos_sales_amt").cast("double").alias("amount"))
        .agg(count("*").alias("copies"))
    )
    group_sizes_df = amounts_df.groupBy(*group_keys).agg(count("*").alias("size"))
    large_groups_df = group_sizes_df.filter(col("size") > _get_chunk_size(df))
    sized_df = lookup_join(amounts_df, large_groups_df, group_keys, "left", size="size")
    single_chunk_df = _trim_single_chunk_groups(
        _collect_chunks(sized_df.filter("size IS NULL"), group_keys),
        num_stddevs,
        max_passes,
    )
    multi_chunk_df = _trim_multi_chunk_groups(
        _collect_chunks(sized_df.filter("size > 0"), group_keys),
        group_keys,
        num_stddevs,
        max_passes,
    )

    moments = col("moments")
    return _aggregate_chunks(
        single_chunk_df.unionByName(multi_chunk_df), group_keys
    ).select(
        *group_keys,
        "row_count",
        (col("row_count") - moments["n"].cast("bigint")).alias("removed_rows"),
        col("passes").alias("rounds"),
        moments["mean"].alias("mean_amount"),
        _sample_stddev(moments).alias("stddev_amount"),
    )


def _trim_single_chunk_groups(
    chunks_df: DataFrame, num_stddevs: float, max_passes: int
) -> DataFrame:
    """Run all passes within each chunk's row, skipping the rest once a pass removes nothing."""

    def apply_pass(chunk: Column, pass_number: Column) -> Column:
        trimmed = _evaluate_once(
            _pool_moments(chunk["left"]),
            lambda moments: _trim_chunk(chunk, moments, pass_number, num_stddevs),
        )
        return when(chunk["passes"] == pass_number - 1, trimmed).otherwise(chunk)

    pass_numbers = sequence(lit(1), lit(max_passes))
    return chunks_df.withColumn("piece", aggregate(pass_numbers, "piece", apply_pass))


def _trim_multi_chunk_groups(
    chunks_df: DataFrame, group_keys: list[str], num_stddevs: float, max_passes: int
) -> DataFrame:
    """Run one pass at a time across all chunks, stopping early once a pass removes nothing."""
    chunk = col("piece")
    for completed_passes in range(max_passes):
        chunks_df, metrics = checkpoint_with_metrics(
            chunks_df, removal=F.max(chunk["passes"])
        )
        if metrics["removal"] != completed_passes:
            break
        group_moments_df = _aggregate_chunks(chunks_df, group_keys).select(
            *group_keys, "moments", "pieces"
        )
        chunks_df = (
            lookup_join(chunks_df, group_moments_df, group_keys, size="pieces")
            .withColumn(
                "piece",
                _trim_chunk(
                    chunk, col("moments"), lit(completed_passes + 1), num_stddevs
                ),
            )
            .drop("moments", "pieces")
        )
    return chunks_df


def _get_chunk_size(df: DataFrame) -> int:
    return tuning.HOT_GROUP_ROWS.of(df)


def _collect_chunks(amounts_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Build one row per chunk: remaining amounts (``left``) and last trimming pass (``passes``)."""
    chunk_id = pmod(xxhash64("amount"), ceil(col("size") / _get_chunk_size(amounts_df)))
    moments = expr("named_struct('mean', amount, 'n', double(copies), 'squares', 0D)")
    chunk = struct(
        sort_array(collect_list(moments)).alias("left"), lit(0).alias("passes")
    )
    return amounts_df.groupBy(*group_keys, chunk_id.alias("number")).agg(
        F.sum("copies").alias("row_count"), chunk.alias("piece")
    )


def _aggregate_chunks(chunks_df: DataFrame, group_keys: list[str]) -> DataFrame:
    chunk_moments = _pool_moments(col("piece.left")).alias("own")
    summaries_df = chunks_df.select(
        *group_keys, "row_count", "piece.passes", chunk_moments
    )
    return summaries_df.groupBy(*group_keys).agg(
        count("*").alias("pieces"),
        F.sum("row_count").alias("row_count"),
        F.max("passes").alias("passes"),
        _pool_moments(sort_array(collect_list("own"))).alias("moments"),
    )


def _trim_chunk(
    chunk: Column, moments: Column, pass_number: Column, num_stddevs: float
) -> Column:
    """Apply one trimming pass to a chunk, using the moments of its whole group."""
    threshold = coalesce(num_stddevs * _sample_stddev(moments), lit(0.0))
    max_distance = threshold + (moments["mean"] + threshold) * _ROUNDING_TOLERANCE

    def remove_outliers(bound: Column) -> Column:
        return F.filter(
            chunk["left"], lambda x: F.abs(x["mean"] - moments["mean"]) <= bound
        )

    def build_chunk(remaining: Column) -> Column:
        passes = when(size(remaining) < size(chunk["left"]), pass_number).otherwise(
            chunk["passes"]
        )
        return struct(remaining.alias("left"), passes.alias("passes"))

    return _evaluate_once(_evaluate_once(max_distance, remove_outliers), build_chunk)


def _pool_moments(partial_moments: Column) -> Column:
    """Pool an array of moments. Squares are centred on the mean for numerical stability."""

    def sum_terms(
        term: Callable[[Column], Column], finish: Callable[[Column], Column]
    ) -> Column:
        return aggregate(
            partial_moments, lit(0.0), lambda acc, part: acc + term(part), finish
        )

    def build_moments(n: Column, mean: Column) -> Column:
        return sum_terms(
            lambda part: part["squares"] + part["n"] * F.pow(part["mean"] - mean, 2),
            lambda squares: struct(
                mean.alias("mean"), n.alias("n"), squares.alias("squares")
            ),
        )

    def pool_with_count(n: Column) -> Column:
        return sum_terms(
            lambda part: part["mean"] * (part["n"] / n), partial(build_moments, n)
        )

    return sum_terms(lambda part: part["n"], pool_with_count)


def _sample_stddev(moments: Column) -> Column:
    return sqrt(try_divide(moments["squares"], moments["n"] - 1))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating the value once however often it is referenced."""
    return transform(array(value), func)[0]
