"""Time grains for binning a time series: half-weeks, weeks, months, quarters and years.

Every grain has a fixed bin width, measured in either days or months, so a single formula computes
the bin index for all of them. Consecutive bins have consecutive indexes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    struct,
    when,
)

from tillwatch.functions.dates import month_from_number, month_number


@dataclass(frozen=True)
class Grain:
    """A time grain with bins of ``width`` months, or of ``width`` days counted from ``origin``.

    Without an origin, days are counted from the first date of each series.
    """

    name: str
    width: int
    in_months: bool = False
    origin: date | None = None

    @property
    def min_days(self) -> int:
        """Lower bound on the length of a bin, in days."""
        return self.width * (28 if self.in_months else 1)


_WEEK_ORIGIN = date(1970, 1, 5)

HALF_WEEK = Grain("Half-Week", 2)
WEEK = Grain("Week", 7, origin=_WEEK_ORIGIN)
MONTH = Grain("Month", 1, in_months=True)
QUARTER = Grain("Quarter", 3, in_months=True)
YEAR = Grain("Year", 12, in_months=True)
ALL_GRAINS = (HALF_WEEK, WEEK, MONTH, QUARTER, YEAR)


def explode_grains(grains: Sequence[Grain], series_start: Column) -> Column:
    """Explode into one struct per grain, for use as the ``grain`` argument of the bin functions."""
    return explode(array(*[_as_struct(grain, series_start) for grain in grains]))


def get_grain_by_name(name: Column, series_start: Column) -> Column:
    """Return the struct for the named grain, or null if the name is unknown."""
    return coalesce(
        *[when(name == g.name, _as_struct(g, series_start)) for g in ALL_GRAINS]
    )


def bin_number(grain: Column, date_col: Column) -> Column:
    days_since_origin = datediff(date_col, grain["origin"])
    offset = when(grain["in_months"], month_number(date_col)).otherwise(
        days_since_origin
    )
    return floor(offset / grain["width"]).cast("int")


def bin_start(grain: Column, bin_index: Column) -> Column:
    offset = bin_index * grain["width"]
    day_based_start = date_add(grain["origin"], offset)
    return when(grain["in_months"], month_from_number(offset)).otherwise(
        day_based_start
    )


def bin_end(grain: Column, bin_index: Column) -> Column:
    return date_sub(bin_start(grain, bin_index + 1), 1)


def _as_struct(grain: Grain, series_start: Column) -> Column:
    return struct(
        lit(grain.name).alias("name"),
        lit(grain.width).alias("width"),
        lit(grain.min_days).alias("min_days"),
        lit(grain.in_months).alias("in_months"),
        (lit(grain.origin) if grain.origin else series_start).alias("origin"),
    )
