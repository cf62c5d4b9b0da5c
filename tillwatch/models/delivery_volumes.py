"""Forecast the number of rows each retailer delivers per week.

A weekly count is modelled as a per-retailer level times a shared trend and yearly seasonality
factor. The factor is fitted by weighted regression on log counts. The level is a median of recent
weeks, so it is robust to past outages.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    cos,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    lit,
    log,
    map_from_entries,
    median,
    sequence,
    sin,
    struct,
    try_element_at,
    when,
)

from tillwatch.runtime import checkpoint

RETAILER_KEYS = ["market", "retailer_id"]

# A week is flagged as low volume if it has less than this fraction of the expected rows.
LOW_VOLUME_RATIO = 0.5

LEVEL_WEEKS = 26
_WEEKS_PER_YEAR = 365.25 / 7

# Ridge penalty with the weight of this many rows, so it only matters when data is sparse.
_TREND_SEASONALITY_PENALTY = 200.0


def forecast_weekly_rows(
    df: DataFrame,
    retailers_df: DataFrame,
    train_start: date,
    forecast_start: date,
    weeks: int,
) -> DataFrame:
    """Return expected and actual weekly row counts per listed retailer from ``forecast_start``.

    Both dates must be Mondays, and only rows between them are used for training. Retailers with no
    training rows are excluded.
    """
    if train_start.weekday() or forecast_start.weekday():
        raise ValueError("learning and forecasting must start on a Monday")
    counts_df = checkpoint(
        _count_weekly_rows(df, retailers_df, train_start, forecast_start, weeks)
    )
    week, actual = col("week"), col("actual_rows")
    trend_seasonality = _fit_trend_seasonality(counts_df.filter(week < 0))
    recent_level = when(week.between(-LEVEL_WEEKS, -1), actual / col("shape"))
    level = median(recent_level).over(Window.partitionBy(*RETAILER_KEYS))
    return (
        counts_df.withColumn("shape", trend_seasonality)
        .withColumn("expected_rows", level * col("shape"))
        .filter(week >= 0)
        .select(
            *RETAILER_KEYS,
            date_add(lit(forecast_start), week * 7).alias("week_start"),
            "actual_rows",
            "expected_rows",
            (actual < col("expected_rows") * LOW_VOLUME_RATIO).alias("is_short"),
        )
    )


def _count_weekly_rows(
    df: DataFrame,
    retailers_df: DataFrame,
    train_start: date,
    forecast_start: date,
    weeks: int,
) -> DataFrame:
    """Count weekly rows from each retailer's first week, zero-filled. Forecasts start at week 0."""
    last_day = forecast_start + timedelta(weeks=weeks, days=-1)
    week = floor(datediff("sales_date", lit(forecast_start)) / 7).cast("int")
    return (
        df.filter(col("sales_date").between(train_start, last_day))
        .join(retailers_df, RETAILER_KEYS, "left_semi")
        .groupBy(*RETAILER_KEYS, week.alias("week"))
        .count()
        .groupBy(*RETAILER_KEYS)
        .agg(
            F.min("week").alias("first_week"),
            map_from_entries(collect_list(struct("week", "count"))).alias("by_week"),
        )
        .filter(col("first_week") < 0)
        .withColumn("week", explode(sequence("first_week", lit(weeks - 1))))
        .select(
            *RETAILER_KEYS,
            "week",
            try_element_at("by_week", "week").alias("actual_rows"),
        )
        .fillna(0, ["actual_rows"])
    )


def _trend_seasonality_terms() -> list[Column]:
    years = col("week") / _WEEKS_PER_YEAR
    return [years, sin(years * math.tau), cos(years * math.tau)]


def _fit_trend_seasonality(history_df: DataFrame) -> Column:
    """Fit the shared trend and seasonality, excluding low-volume weeks, and return its expression.

    Centring each term on its retailer's mean removes the effect of retailer size from the fit.
    Spark aggregates the normal equations; only that small matrix is solved on the driver.
    """
    retailer_window = Window.partitionBy(*RETAILER_KEYS)
    actual = col("actual_rows")
    normal_weeks_df = (
        history_df.filter(actual > 0)
        .withColumn("typical", median(actual).over(retailer_window))
        .filter(actual >= col("typical") * LOW_VOLUME_RATIO)
    )
    terms = _trend_seasonality_terms()
    centred = array(
        *[value - avg(value).over(retailer_window) for value in [*terms, log(actual)]]
    )
    x, num_terms = col("centred"), len(terms)
    sums = [
        F.sum(col("typical") * x[i] * x[j])
        for i in range(num_terms)
        for j in range(num_terms + 1)
    ]
    totals = normal_weeks_df.withColumn("centred", centred).agg(*sums).first()

    equations = np.array([total or 0.0 for total in totals]).reshape(
        num_terms, num_terms + 1
    )
    ridge_matrix = equations[:, :num_terms] + _TREND_SEASONALITY_PENALTY * np.eye(
        num_terms
    )
    coefs = np.linalg.solve(ridge_matrix, equations[:, num_terms])
    return exp(sum(term * float(coef) for term, coef in zip(terms, coefs, strict=True)))
