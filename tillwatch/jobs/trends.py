"""Jobs that analyze monthly sales trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.defaults import TODAY
from tillwatch.operators import dormancy, trends
from tillwatch.operators.dormancy import DROP_PERCENT
from tillwatch.sources.warehouse import Warehouse


def previous_month_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's average sale per month and for its previous month with sales.

    The previous average is the baseline for drop and dormancy detection.
    """
    return dormancy.compute_monthly_averages(
        Warehouse(spark, data_dir).sales(), ["market", "prod_key"]
    )


def significant_drops(
    spark: SparkSession, data_dir: str, *, percent: float = DROP_PERCENT
) -> DataFrame:
    """List sales significantly below their store's previous monthly average.

    The drop must be strictly greater than ``percent``, and zero baselines are skipped. Stores are
    keyed by market and ``retailer_store_id``, as in the dormant store log.
    """
    store_keys = ["market", "retailer_store_id"]
    sales = Warehouse(spark, data_dir).sales()
    store_sales = sales.select(
        *store_keys, "transaction_key", "prod_key", "sales_date", "pos_sales_amt"
    )
    return dormancy.sales_drops(store_sales, store_keys, percent)


def stores_gone_silent(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    percent: float = DROP_PERCENT,
) -> DataFrame:
    """Find stores with a significant sales drop followed by a month without sales.

    The dormant store log requires a zero sale of the product at any store. This job checks the
    store's own sales and also treats a month without rows as inactive. Returns each store's first
    qualifying drop.
    """
    sales = Warehouse(spark, data_dir).sales()
    return dormancy.find_inactive_series(sales, ["market", "store_key"], today, percent)


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each market's monthly sales and their change from the previous month with sales.

    Months and amounts are formatted as strings for reporting. Growth is null when the previous
    total is zero.
    """
    return trends.compute_mom_growth(Warehouse(spark, data_dir).sales(), ["market"])


def year_over_year_growth(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Compare each retailer's monthly sales with the same month a year earlier.

    The comparison controls for seasonality and covers January 2022 through ``today``.
    """
    sales = Warehouse(spark, data_dir).sales()
    return trends.compute_yoy_growth(sales, ["market", "retailer_id"], today)
