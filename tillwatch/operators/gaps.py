"""Detect gaps: periods in which a series has no rows.

A series is a group of rows with the same key, such as market and product. Each series is first
reduced to its distinct days or weeks, so window partition size is bounded by the date span rather
than the number of sales.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    lag,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from tillwatch.functions.dates import truncate_to_week
from tillwatch.functions.grains import (
    ALL_GRAINS,
    HALF_WEEK,
    Grain,
    bin_end,
    bin_number,
    bin_start,
    explode_grains,
)
from tillwatch.functions.logic import all_not_null, lookup_literal_map
from tillwatch.functions.markets import in_markets
from tillwatch.sources import schemas


class Bounds(Enum):
    """How the start and end dates of an empty bin are reported.

    ``LABEL`` is the convention of the stored gap logs: from the bin's last day (its first, for a
    half-week) to the end of the following bin. ``CALENDAR`` is the bin's own first and last day.
    """

    LABEL = "label"
    CALENDAR = "calendar"


@dataclass(frozen=True)
class GapEntity:
    """An entity checked for gaps, with its identifying feed column and logged error type."""

    kind: str
    column: str
    error_type: str

    @property
    def label(self) -> str:
        """The name of the identifying column in the log."""
        return f"{self.kind}_name"

    @property
    def switch(self) -> str:
        return f"check_missing_{self.kind}"

    @property
    def log_schema(self) -> StructType:
        return schemas.gap_history(self.label, columns="columns")


RETAILER = GapEntity("retailer", "retailer_name", "Missing Retailer Error")
PRODUCT = GapEntity("product", "prod_key", "Missing Product Error")
GAP_ENTITIES = (RETAILER, PRODUCT)


def count_days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return (datediff(end, start) + 1).cast("bigint")


def find_missing_periods(
    df: DataFrame,
    series: Sequence[str],
    grains: Sequence[Grain] = ALL_GRAINS,
    bounds: Bounds = Bounds.LABEL,
) -> DataFrame:
    """Return one row per series, grain and empty bin between the series' first and last bins."""
    grain = col("_grain")
    empty_bin = col("_empty")
    skipped_bins = sequence(col("_previous_bin") + 1, col("_bin") - 1)
    # Most intervals between sales dates are too short to skip a bin, so filter them out early.
    interval_days = datediff("sales_date", "_previous_day")
    gap_candidates = _days(df, series).filter(
        interval_days > min(g.min_days for g in grains)
    )
    empty_bins = (
        _with_bins(gap_candidates, grains)
        .filter(
            (interval_days > grain["min_days"])
            & (col("_bin") - col("_previous_bin") > 1)
        )
        .select(*series, "_grain", explode(skipped_bins).alias("_empty"))
    )
    start = bin_start(grain, empty_bin)
    end = bin_end(grain, empty_bin)
    if bounds is Bounds.LABEL:
        start = when(grain["name"] == HALF_WEEK.name, start).otherwise(end)
        end = bin_end(grain, empty_bin + 1)
    return empty_bins.select(
        *series,
        grain["name"].alias("missing_period"),
        start.alias("period_start_date"),
        end.alias("period_end_date"),
    ).withColumn(
        "days_missing", count_days_inclusive("period_start_date", "period_end_date")
    )


def build_gap_records(
    df: DataFrame,
    entity: GapEntity,
    countries: Mapping[str, str],
    grains: Sequence[Grain] = ALL_GRAINS,
    bounds: Bounds = Bounds.LABEL,
) -> DataFrame:
    """Build log records for the missing periods of each retailer or product in the given markets."""
    market_rows = df.filter(in_markets(countries))
    gaps = find_missing_periods(market_rows, ["market", entity.column], grains, bounds)
    log_columns = {
        "country": lookup_literal_map("market", countries),
        entity.label: col(entity.column),
        "error_type": lit(entity.error_type),
        "columns": lit(entity.label),
    }
    return gaps.withColumns(log_columns).select(*entity.log_schema.names)


def count_rows_per_period(
    df: DataFrame, series: Sequence[str], grains: Sequence[Grain] = ALL_GRAINS
) -> DataFrame:
    """Count rows per series, grain and bin, zero-filling empty bins between the first and last."""
    grain = col("_grain")
    current_bin = col("_bin")
    output_bin = col("_each")
    # Expand each day to its own bin plus any empty bins since the previous sales date.
    covered_bins = sequence(least(col("_previous_bin") + 1, current_bin), current_bin)
    return (
        _with_bins(_days(df, series), grains)
        .withColumn("_each", explode(covered_bins))
        .groupBy(
            *series,
            grain["name"].alias("grain"),
            bin_start(grain, output_bin).alias("bin_start"),
            bin_end(grain, output_bin).alias("bin_end"),
        )
        .agg(
            F.sum(when(output_bin == current_bin, col("_rows")).otherwise(0)).alias(
                "row_count"
            )
        )
    )


def _days(df: DataFrame, series: Sequence[str]) -> DataFrame:
    """Count rows per series and sales date, adding the series' first and previous sales dates."""
    date_window = Window.partitionBy(*series).orderBy("sales_date")
    return (
        df.filter(all_not_null(*series, "sales_date"))
        .groupBy(*series, "sales_date")
        .agg(count("*").alias("_rows"))
        .withColumns(
            {
                "_first_day": first("sales_date").over(date_window),
                "_previous_day": lag("sales_date").over(date_window),
            }
        )
    )


def _with_bins(daily_counts: DataFrame, grains: Sequence[Grain]) -> DataFrame:
    """Explode each day by grain and add the bin numbers of the current and previous sales dates."""
    grain = col("_grain")
    return daily_counts.withColumn(
        "_grain", explode_grains(grains, col("_first_day"))
    ).withColumns(
        {
            "_bin": bin_number(grain, col("sales_date")),
            "_previous_bin": bin_number(grain, col("_previous_day")),
        }
    )


def find_outage_ranges(df: DataFrame, series: Sequence[str]) -> DataFrame:
    """Return one Monday-to-Sunday date range per series and run of consecutive empty weeks."""
    previous_week = lag("_week").over(Window.partitionBy(*series).orderBy("_week"))
    return (
        df.filter(all_not_null(*series, "sales_date"))
        .select(*series, truncate_to_week().alias("_week"))
        .distinct()
        .select(
            *series,
            date_add(previous_week, 7).alias("outage_start"),
            date_sub("_week", 1).alias("outage_end"),
            (datediff("_week", previous_week) / 7 - 1)
            .cast("int")
            .alias("weeks_missing"),
        )
        .filter(col("weeks_missing") > 0)
        .withColumn("days_missing", col("weeks_missing") * 7)
    )
