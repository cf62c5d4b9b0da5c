"""Running totals and ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.operators.joins import join_null_safe


def with_running_total(
    df: DataFrame,
    value: Column,
    output_col: str,
    group_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[Column | str],
) -> DataFrame:
    """Add a running total per group, excluding the current row.

    Rows are ordered by ``bucket_col``, then ``order_cols``. Buckets avoid shuffling a whole group
    into one partition. One task sums each bucket and another sums a group's bucket totals, so keep
    both bucket size and bucket count moderate. The input is scanned twice.
    """
    keys = [*group_cols, bucket_col]
    bucket_window = Window.partitionBy(*group_cols).orderBy(bucket_col)
    offsets = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    offsets = offsets.select(
        *keys, (F.sum("_total").over(bucket_window) - col("_total")).alias(output_col)
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = join_null_safe(df, offsets, keys, "inner")
    return joined_df.withColumn(
        output_col, col(output_col) + F.sum(value).over(running_window) - value
    )
