"""Monthly sales totals and growth. Window functions run on aggregates, never on raw sales rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, format_number, lag

from tillwatch.functions.amounts import percent_change, sum_or_zero
from tillwatch.functions.dates import month_number, truncate_to_month, year_month
from tillwatch.functions.logic import all_not_null

# Start date of the trend report (inclusive).
TREND_START = date(2022, 1, 1)


def compute_monthly_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    today: date,
    start_date: date = TREND_START,
) -> DataFrame:
    """Aggregate row count, sales and quantity per group and month from ``start_date`` to today."""
    return _aggregate_by_month(
        df.filter(col("sales_date") >= start_date),
        group_cols,
        today,
        _total_aggregates(),
    )


def compute_daily_totals(
    df: DataFrame, group_cols: Sequence[str], start_date: date = TREND_START
) -> DataFrame:
    """Aggregate totals per group and ``sales_date``, retaining future dates for later rollups."""
    grouped = df.filter(col("sales_date") >= start_date).groupBy(
        *group_cols, "sales_date"
    )
    return grouped.agg(
        *[expr.alias(name) for name, expr in _total_aggregates().items()]
    )


def roll_up_daily_totals(
    daily_df: DataFrame, group_cols: Sequence[str], today: date
) -> DataFrame:
    """Roll up ``compute_daily_totals`` output to match ``compute_monthly_totals``."""
    return _aggregate_by_month(
        daily_df, group_cols, today, {name: F.sum(name) for name in _total_aggregates()}
    )


def _total_aggregates() -> dict[str, Column]:
    return {
        "row_count": count("*"),
        "total_sales": F.sum("pos_sales_amt"),
        "total_quantity": F.sum("pos_unit_sales_qty"),
    }


def _aggregate_by_month(
    df: DataFrame, group_cols: Sequence[str], today: date, agg_exprs: dict[str, Column]
) -> DataFrame:
    grouped = df.filter(col("sales_date") <= today).groupBy(
        *group_cols, truncate_to_month().alias("month")
    )
    return grouped.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])


def compute_mom_growth(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return formatted monthly sales and the percent change from the previous month with data."""
    total = col("_total")
    previous_total = lag(total).over(Window.partitionBy(*group_cols).orderBy("_month"))
    return (
        df.filter(all_not_null("sales_date"))
        .groupBy(*group_cols, truncate_to_month().alias("_month"))
        .agg(sum_or_zero("pos_sales_amt").alias("_total"))
        .select(
            *group_cols,
            year_month("_month").alias("month"),
            format_number(total, 2).alias("month_sales"),
            percent_change(total, previous_total).alias("growth_percentage"),
            date_format("_month", "MMMM, yyyy").alias("month_name"),
        )
    )


def compute_yoy_growth(
    df: DataFrame,
    group_cols: Sequence[str],
    today: date,
    start_date: date = TREND_START,
) -> DataFrame:
    """Return monthly sales, sales for the same month of the prior year, and the percent change."""
    prior_year_window = (
        Window.partitionBy(*group_cols)
        .orderBy(month_number("month"))
        .rangeBetween(-12, -12)
    )
    growth = percent_change(col("total_sales"), col("prior_year_sales"))
    return (
        compute_monthly_totals(df, group_cols, today, start_date)
        .select(*group_cols, "month", "total_sales")
        .withColumn("prior_year_sales", F.max("total_sales").over(prior_year_window))
        .withColumn("growth_percentage", growth)
    )
