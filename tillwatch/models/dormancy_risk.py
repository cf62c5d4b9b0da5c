"""Predict the risk that a store has no sales next month.

A logistic regression uses leading indicators of dormancy: low row counts, shrinking baskets,
clearance prices, zero-amount rows, month-end inactivity and previous inactive months.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    equal_null,
    exp,
    first,
    last_day,
    lead,
    lit,
    log,
    log1p,
    row_number,
    when,
)

from tillwatch.functions.amounts import or_zero
from tillwatch.functions.dates import month_number, truncate_to_month
from tillwatch.functions.logic import all_not_null
from tillwatch.models.prices import sanitize_discount
from tillwatch.runtime import checkpoint

STORE_KEYS = ["market", "store_key"]

# Discounts at or above this threshold are treated as stock clearance.
CLEARANCE_DISCOUNT = 0.5

# Each month is compared with this many of the store's previous active months.
RECENT_MONTHS = 6


def score_dormancy_risk(
    df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return the ``risk`` score and ``went_silent`` label for each store and active month.

    Months are identified by their first day. The model trains only on rows before ``first_month``,
    and a month's score uses no rows dated after that month.
    """
    month = col("month")
    in_label_horizon = col("sales_date") < add_months(lit(last_month), 2)
    examples_df = checkpoint(_build_examples(df.filter(in_label_horizon)))
    # Exclude the month just before first_month: its label would leak from the scoring period.
    risk = _fit_risk_model(examples_df.filter(add_months(month, 1) < first_month))
    scoring_df = examples_df.filter(month.between(first_month, last_month))
    return scoring_df.select(*STORE_KEYS, "month", "went_silent", risk.alias("risk"))


def _build_examples(df: DataFrame) -> DataFrame:
    """Build ``signs`` features and a ``went_silent`` label per store-month with a positive sale."""
    is_sale = col("pos_sales_amt") > 0
    sale_day = when(is_sale & (col("data_grain") != "MONTH"), col("sales_date"))
    active_months_df = (
        df.filter(all_not_null("store_key"))
        .groupBy(*STORE_KEYS, truncate_to_month().alias("month"))
        .agg(
            count_if(is_sale).alias("sales"),
            avg(when(is_sale, log1p(F.abs("pos_unit_sales_qty")))).alias("basket"),
            avg((sanitize_discount() >= CLEARANCE_DISCOUNT).cast("int")).alias(
                "clearance_share"
            ),
            avg((col("pos_sales_amt") == 0).cast("int")).alias("zero_share"),
            F.max(sale_day).alias("last"),
        )
        .filter(col("sales") > 0)
    )

    store_window = Window.partitionBy(*STORE_KEYS).orderBy("month")
    trailing_window = store_window.rowsBetween(-RECENT_MONTHS, -1)
    sales, basket = col("sales"), col("basket")
    months_open = (
        month_number("month") - month_number(first("month").over(store_window)) + 1
    )
    inactive_share = or_zero(datediff(last_day("month"), "last") / 30)
    # Poisson probability of a month with no sales, given the recent sales rate.
    baseline_risk = exp(-avg(sales).over(store_window.rowsBetween(-RECENT_MONTHS, 0)))
    features = [
        baseline_risk,
        log(sales),
        log(sales / avg(sales).over(trailing_window)),
        basket - avg(basket).over(trailing_window),
        col("clearance_share"),
        col("zero_share"),
        inactive_share,
        log1p(inactive_share * sales),
        1 - row_number().over(store_window) / months_open,
    ]
    is_active_next_month = equal_null(
        lead("month").over(store_window), add_months("month", 1)
    )
    return active_months_df.select(
        *STORE_KEYS,
        "month",
        baseline_risk.alias("by_chance"),
        array(*map(or_zero, features)).alias("signs"),
        (~is_active_next_month).alias("went_silent"),
    )


def _fit_risk_model(examples_df: DataFrame) -> Column:
    """Return the fitted risk expression, or the Poisson baseline if either class is missing."""
    total_count, dormant_count = examples_df.agg(
        count("*"), count_if("went_silent")
    ).first()
    if dormant_count in (0, total_count):
        return col("by_chance")
    training_df = examples_df.select(
        array_to_vector("signs").alias("features"),
        col("went_silent").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_df)
    weighted_features = [
        col("signs")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + exp(-sum(weighted_features, lit(model.intercept))))
