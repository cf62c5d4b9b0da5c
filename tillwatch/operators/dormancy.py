"""Detect sharp sales drops against the previous month, and stores and products that go dormant.

A series is a group of rows with the same key, such as market and store. Window functions run only
on monthly aggregates. Individual sales are joined to those aggregates, and each series' first drop
is selected by aggregation, so a series of any size is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    expr,
    lag,
    last_day,
    lead,
    lit,
    struct,
    when,
)

from tillwatch.functions.amounts import falls_below_mean, safe_divide
from tillwatch.functions.dates import truncate_to_month, year_month
from tillwatch.functions.logic import all_not_null
from tillwatch.operators.joins import lookup_join, sparse_join

AMOUNT_COLUMN = "pos_sales_amt"

# A sale counts as a drop if it is more than this percentage below the previous monthly mean.
DROP_PERCENT = 90

# Output columns for a drop. Their order is also the sort order used to select the first drop.
DROP_COLUMNS = (
    "sales_date",
    "sales_amount",
    "previous_average_sale",
    "drop_percentage",
)


def sales_measures() -> dict[str, Column]:
    """Return the monthly aggregate expressions. All are additive across partial aggregates."""
    return {
        "row_count": F.count("*"),
        "amount_count": F.count(AMOUNT_COLUMN),
        "amount_total": F.sum(AMOUNT_COLUMN),
        "zero_count": count_if(col(AMOUNT_COLUMN) == 0),
    }


def compute_monthly_measures(rows: DataFrame, series: Sequence[str]) -> DataFrame:
    """Aggregate ``sales_measures`` by series and ``month``, omitting months with no rows."""
    return (
        rows.filter(all_not_null(*series, "sales_date"))
        .groupBy(*series, truncate_to_month().alias("month"))
        .agg(*[measure.alias(name) for name, measure in sales_measures().items()])
    )


def compute_monthly_averages(rows: DataFrame, series: Sequence[str]) -> DataFrame:
    """Return the mean sale per series and month, along with the previous non-empty month's mean."""
    return _with_adjacent_months(compute_monthly_measures(rows, series), series).select(
        *series,
        year_month("month").alias("year_month"),
        safe_divide(col("amount_total"), col("amount_count")).alias("average_sale"),
        year_month("previous_month").alias("previous_month"),
        "previous_average_sale",
    )


def sales_drops(
    rows: DataFrame, series: Sequence[str], percent: float = DROP_PERCENT
) -> DataFrame:
    """Return the rows that are more than ``percent`` below their series' previous monthly mean."""
    months = _with_adjacent_months(compute_monthly_measures(rows, series), series)
    passthrough_columns = [
        name for name in rows.columns if name not in ("sales_date", AMOUNT_COLUMN)
    ]
    return _find_drops(rows, months, series, percent).select(
        *passthrough_columns, *DROP_COLUMNS
    )


def dormant_series(
    rows: DataFrame,
    series: Sequence[str],
    confirm_by: Sequence[str] | None = None,
    percent: float = DROP_PERCENT,
    months: DataFrame | None = None,
) -> DataFrame:
    """Return each series' first drop that is followed by a zero-amount sale in the next month.

    By default the zero sale must be in the same series. If ``confirm_by`` is given, it must instead
    match the drop on those columns (null-safe). Pass ``months`` to reuse the output of
    ``compute_monthly_measures``.
    """
    confirm_by = list(confirm_by or series)
    rows = rows.select(
        *dict.fromkeys([*series, *confirm_by]), "sales_date", AMOUNT_COLUMN
    )
    months = _with_adjacent_months(
        compute_monthly_measures(rows, series) if months is None else months, series
    )
    if set(confirm_by) == set(series):
        confirmed_drops = _find_drops(
            rows, months, series, percent, only=col("next_month_zeros") > 0
        )
    else:
        months_before_zero_sale = (
            rows.filter(col(AMOUNT_COLUMN) == 0)
            .select(*confirm_by, add_months(truncate_to_month(), -1).alias("month"))
            .distinct()
        )
        drops = _find_drops(rows, months, series, percent)
        confirmed_drops = lookup_join(
            drops, months_before_zero_sale, [*confirm_by, "month"], "left_semi"
        )
    return get_first_drops(confirmed_drops, series)


def find_inactive_series(
    rows: DataFrame, series: Sequence[str], today: date, percent: float = DROP_PERCENT
) -> DataFrame:
    """Return each series' first drop that is followed by a completed month with no non-zero sales.

    Unlike in ``dormant_series``, a month with no rows qualifies, and a month with any non-zero sale
    does not.
    """
    rows = rows.select(*series, "sales_date", AMOUNT_COLUMN)
    next_month_is_complete = last_day(add_months("month", 1)) < today
    months = _with_adjacent_months(compute_monthly_measures(rows, series), series)
    is_inactive = next_month_is_complete & (col("next_month_sales") == 0)
    drops = _find_drops(rows, months, series, percent, only=is_inactive)
    return get_first_drops(drops, series, "next_month_rows")


def find_months_to_recheck(
    months: DataFrame, series: Sequence[str], is_changed: Column
) -> DataFrame:
    """Filter ``compute_monthly_measures`` output to months whose confirmed drops may have changed.

    A month matching ``is_changed`` also affects its neighbors: it is the baseline for the next
    month and may confirm a drop in the previous one.
    """
    neighbor_window = Window.partitionBy(*series).orderBy("month").rowsBetween(-1, 1)
    flagged = _with_adjacent_months(months, series).withColumn(
        "_moved", F.max(is_changed).over(neighbor_window)
    )
    return flagged.filter("_moved AND next_month_zeros > 0").drop("_moved")


def find_first_drop_per_month(
    rows: DataFrame, months: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Return the first drop, if any, for each series and month from ``find_months_to_recheck``."""
    return get_first_drops(
        _find_drops(rows, months, series, DROP_PERCENT), [*series, "month"]
    )


def get_first_drops(
    drops: DataFrame, series: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return each series' earliest drop, breaking ties by lowest amount."""
    first_drop = F.min(struct(*DROP_COLUMNS, *extra_columns)).alias("_first")
    return drops.groupBy(*series).agg(first_drop).select(*series, "_first.*")


def _with_adjacent_months(months: DataFrame, series: Sequence[str]) -> DataFrame:
    """Add the previous non-empty month's mean and the next calendar month's counts."""
    month_window = Window.partitionBy(*series).orderBy("month")
    next_month_has_rows = lead("month").over(month_window) == add_months("month", 1)

    def get_next_month_count(count: Column) -> Column:
        return when(next_month_has_rows, lead(count).over(month_window)).otherwise(0)

    return months.withColumns(
        {
            "previous_month": lag("month").over(month_window),
            "previous_total": lag("amount_total").over(month_window),
            "previous_count": lag("amount_count").over(month_window),
            "next_month_rows": get_next_month_count(col("row_count")),
            "next_month_zeros": get_next_month_count(col("zero_count")),
            "next_month_sales": get_next_month_count(
                col("amount_count") - col("zero_count")
            ),
        }
    ).withColumn(
        "previous_average_sale",
        safe_divide(col("previous_total"), col("previous_count")),
    )


def _find_drops(
    rows: DataFrame,
    months: DataFrame,
    series: Sequence[str],
    percent: float,
    only: Column | None = None,
) -> DataFrame:
    """Return rows more than ``percent`` below the previous mean. ``only`` filters the months."""
    sales = rows.filter(all_not_null(*series, "sales_date", AMOUNT_COLUMN)).withColumn(
        "month", truncate_to_month()
    )
    unused_columns = ("row_count", "amount_total", "zero_count", "previous_month")
    month_filter = (col("previous_total") != 0) & (lit(True) if only is None else only)
    baselines = months.drop(*unused_columns)
    drop_percentage = expr(
        f"try_divide(previous_average_sale - {AMOUNT_COLUMN}, previous_average_sale) * 100"
    )
    # Prefilter cheaply with doubles, then check the few remaining rows with exact arithmetic.
    total = col("previous_total")
    count = col("previous_count")
    is_below_threshold = falls_below_mean(col(AMOUNT_COLUMN), total, count, percent)
    return (
        sparse_join(
            sales, baselines, [*series, "month"], size="amount_count", only=month_filter
        )
        .withColumns(
            {"sales_amount": col(AMOUNT_COLUMN), "drop_percentage": drop_percentage}
        )
        .filter((col("drop_percentage") > percent - 1) & is_below_threshold)
    )
