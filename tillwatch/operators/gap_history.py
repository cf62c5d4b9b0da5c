"""Maintain the gap history by merging in new gaps and compacting overlapping ranges.

Both operations scan each series' date ranges in order with window functions, which avoids a range
self-join. Rows are deduplicated first, so the size of each window partition is bounded by the
series' date span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, equal_null, lit, when

from tillwatch.functions.logic import is_true
from tillwatch.operators.gaps import Bounds, count_days_inclusive

START_COLUMN = "period_start_date"
END_COLUMN = "period_end_date"


def extend_history(
    history: DataFrame,
    new_gaps: DataFrame,
    series: Sequence[str],
    bounds: Bounds = Bounds.LABEL,
) -> DataFrame:
    """Merge new gaps into a history with the same columns and deduplicate the result.

    A gap contained in a stored range is skipped. A gap contiguous with the end of stored ranges
    extends them, as do any further contiguous gaps. All other gaps are inserted unchanged. The
    merge is idempotent. With label bounds, ``days_missing`` keeps its original stored value; with
    calendar bounds, it is recomputed from the new end date.
    """
    stored = history.distinct().withColumn("_stored", lit(True))
    ranges = _drop_known_gaps(
        stored.unionByName(new_gaps.withColumn("_stored", lit(False))), series
    )
    is_stored = col("_stored")

    # The start date a gap needs to be contiguous with this range. Label bounds overlap by one day.
    next_start = date_add(END_COLUMN, 0 if bounds is Bounds.LABEL else 1)
    ranges = ranges.withColumn(
        "_joint", when(is_stored, next_start).otherwise(col(START_COLUMN))
    )

    # Ordering by ``_joint`` places a stored row directly after the gap that extends it, so the row
    # is assigned to that gap's chain (a run of contiguous gaps).
    running_window = _cumulative_window(series, "_joint", "_stored")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    last_gap_start = F.max(when(~is_stored, col(START_COLUMN))).over(preceding_window)
    expected_gap_start = F.max(when(~is_stored, next_start)).over(preceding_window)
    chained = ranges.withColumns(
        {
            "_extended": is_stored & equal_null("_joint", last_gap_start),
            "_opens_chain": ~is_stored & ~equal_null("_joint", expected_gap_start),
        }
    ).withColumn("_chain", count_if("_opens_chain").over(running_window))

    chain_window = Window.partitionBy(*series, "_chain")
    merged = (
        chained.withColumns(
            {
                "_chain_end": F.max(when(~is_stored, col(END_COLUMN))).over(
                    chain_window
                ),
                "_absorbed_from": F.min(when(col("_extended"), col("_joint"))).over(
                    chain_window
                ),
            }
        )
        .filter(is_stored | ~is_true(col("_joint") >= col("_absorbed_from")))
        .withColumn(
            END_COLUMN,
            when(col("_extended"), col("_chain_end")).otherwise(col(END_COLUMN)),
        )
    )
    if bounds is Bounds.CALENDAR:
        merged = merged.withColumn(
            "days_missing", count_days_inclusive(START_COLUMN, END_COLUMN)
        )
    return merged.select(*history.columns).distinct()


def _drop_known_gaps(ranges: DataFrame, series: Sequence[str]) -> DataFrame:
    """Drop new gaps that are fully contained in a stored range."""
    stored_end = when(col("_stored"), col(END_COLUMN))
    max_stored_end = F.max(stored_end).over(
        Window.partitionBy(*series).orderBy(START_COLUMN)
    )
    is_contained = ~col("_stored") & is_true(col("_reach") >= col(END_COLUMN))
    return (
        ranges.withColumn("_reach", max_stored_end).filter(~is_contained).drop("_reach")
    )


def compact_ranges(history: DataFrame, series: Sequence[str]) -> DataFrame:
    """Merge each series' date ranges that overlap by at least a day, directly or transitively.

    ``source_rows`` counts the input rows in each merged range. Ranges that end before they start
    are ignored.
    """
    running_window = _cumulative_window(series, START_COLUMN)
    max_previous_end = F.max(END_COLUMN).over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        history.filter(col(END_COLUMN) >= col(START_COLUMN))
        .groupBy(*series, START_COLUMN)
        .agg(F.max(END_COLUMN).alias(END_COLUMN), count("*").alias("source_rows"))
        .withColumn("_apart", is_true(col(START_COLUMN) > max_previous_end))
        .withColumn("_range", count_if("_apart").over(running_window))
        .groupBy(*series, "_range")
        .agg(
            F.min(START_COLUMN).alias(START_COLUMN),
            F.max(END_COLUMN).alias(END_COLUMN),
            count_days_inclusive(F.min(START_COLUMN), F.max(END_COLUMN)).alias(
                "days_missing"
            ),
            F.sum("source_rows").alias("source_rows"),
        )
        .drop("_range")
    )


def _cumulative_window(series: Sequence[str], *order_columns: str) -> WindowSpec:
    window = Window.partitionBy(*series).orderBy(*order_columns)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
