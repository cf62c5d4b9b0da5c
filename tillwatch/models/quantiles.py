"""Histogram-based medians and other quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, rint


def compute_binned_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    step: float,
) -> DataFrame:
    """Return each group's ``row_count`` and named quantiles of ``value``, to the nearest ``step``.

    Values are binned first, so only each group's histogram is held in memory. Pass log-scaled
    values to keep it small. Unlike a sketch, the result does not depend on partitioning.
    """
    histogram_df = df.groupBy(*group_keys, rint(value / step).alias("_bin")).count()
    quantile_bins = percentile("_bin", list(quantiles.values()), col("count"))
    return histogram_df.groupBy(*group_keys).agg(
        F.sum("count").alias("row_count"),
        *[(quantile_bins[i] * step).alias(name) for i, name in enumerate(quantiles)],
    )
