"""Jobs that fit baselines and predictive models on the sales data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwatch.functions.logic import all_not_null, is_true
from tillwatch.jobs import defaults
from tillwatch.models.amount_estimates import AmountModel
from tillwatch.models.delivery_volumes import forecast_weekly_rows
from tillwatch.models.dormancy_risk import score_dormancy_risk
from tillwatch.models.trimmed_baseline import compute_trimmed_baselines
from tillwatch.models.unusual_rows import (
    FEATURE_SOURCE_COLUMNS,
    fit_feature_baselines,
    detect_anomalies,
    rank_by_score,
)
from tillwatch.operators import key_checks
from tillwatch.operators.duplicates import BUSINESS_KEY, exclude_duplicate_keys
from tillwatch.operators.findings import Check, fails_any
from tillwatch.operators.key_checks import KEY_COLUMNS
from tillwatch.operators.row_checks import type_mismatch_checks
from tillwatch.runtime import checkpoint, run_concurrently
from tillwatch.sources.warehouse import DAILY, Warehouse


def trimmed_sales_baseline(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute the trimmed mean and standard deviation of sales amounts per product and grain.

    Outliers are removed iteratively, since a single amount inflated 100x would distort both
    statistics. Only positive amounts are used, and the result reports how many were removed.
    """
    sales_df = Warehouse(spark, data_dir).sales()
    return compute_trimmed_baselines(
        sales_df, ["market", "prod_key", "data_grain"], deviations, max_passes
    )


def delivery_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_from: date = date(2021, 10, 4),
    forecast_from: date = date(2024, 7, 1),
    weeks: int = 26,
) -> DataFrame:
    """Forecast weekly row counts per retailer and flag low-volume weeks that gap detection misses.

    Trains only on the daily feed before ``forecast_from``. Returns one row per week for each
    retailer in the lookup table; a week is flagged as short if it has fewer than half the expected
    rows.
    """
    warehouse = Warehouse(spark, data_dir)
    sales_df = warehouse.sales(DAILY)
    retailers = warehouse.retailer_lookup()
    return forecast_weekly_rows(sales_df, retailers, learn_from, forecast_from, weeks)


def missing_amount_estimates(
    spark: SparkSession, data_dir: str, *, test_from: date = date(2024, 7, 1)
) -> DataFrame:
    """Impute null or zero amounts on rows with units sold, to quantify the impact of the findings.

    The model is trained on sales before ``test_from``. Later sales with a known amount are also
    scored, with the role "test", as a holdout set for evaluating the estimates.
    """
    sales_df = Warehouse(spark, data_dir).sales()
    eligible_df = sales_df.filter(
        all_not_null("sales_date") & (col("pos_unit_sales_qty") > 0)
    )
    amount = col("pos_sales_amt")
    in_test_period = col("sales_date") >= test_from
    is_amount_missing = amount.isNull() | (amount == 0)
    is_holdout = in_test_period & (amount > 0)
    scoring_df = eligible_df.filter(is_amount_missing | is_holdout).withColumn(
        "role", when(is_amount_missing, "estimate").otherwise("test")
    )
    output_cols = [
        "market",
        "transaction_key",
        "sales_date",
        "pos_unit_sales_qty",
        "pos_sales_amt",
    ]
    return AmountModel.fit(eligible_df.filter(~in_test_period)).estimate(
        scoring_df, [*output_cols, "role"]
    )


def store_dormancy_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2024, 11, 1),
) -> DataFrame:
    """Predict each store's probability of no sales next month, before dormancy checks trigger.

    The model is trained on rows before ``first_month``. Returns a ``risk`` from 0 to 1 per store
    and month with sales, along with the observed outcome in ``went_silent``.
    """
    return score_dormancy_risk(
        Warehouse(spark, data_dir).sales(), first_month, last_month
    )


def unusual_row_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 3.0,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Rank each retailer's anomalous rows among those that pass all feed-only checks.

    Each row is scored on quantity, unit price and amount relative to shelf price. A row is
    anomalous if its robust z-score is at least ``min_score``, and all such rows are returned.
    """
    sales_df = Warehouse(spark, data_dir).sales()
    output_cols = [
        "market",
        "retailer_id",
        "transaction_key",
        *BUSINESS_KEY,
        *FEATURE_SOURCE_COLUMNS,
    ]
    scoring_df = sales_df.select(
        *dict.fromkeys([*output_cols, *defaults.CHECKED_COLUMNS, *KEY_COLUMNS])
    )

    def build_checks() -> list[Check]:
        key_column_checks = [key_checks.store_key(), key_checks.product_key()]
        return (
            defaults.build_single_row_checks(today)
            + key_column_checks
            + type_mismatch_checks(sales_df, defaults.TYPE_CHECK_COLUMNS)
        )

    # Scoring is cheaper than the checks and filters out most rows, so only anomalies are validated.
    checks, anomalies_df = run_concurrently(
        spark,
        [
            build_checks,
            lambda: checkpoint(
                detect_anomalies(scoring_df, fit_feature_baselines(sales_df), min_score)
            ),
        ],
    )
    valid_df = anomalies_df.filter(~is_true(fails_any(checks))).select(
        *output_cols, "score", "oddest_trait"
    )
    return rank_by_score(
        exclude_duplicate_keys(valid_df, sales_df, ["market", *BUSINESS_KEY])
    )
