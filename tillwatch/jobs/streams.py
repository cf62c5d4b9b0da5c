"""Streaming jobs that process new feed files and return their output table.

Rerunning a job with the same ``output`` resumes from its checkpoint. For long-running streams,
use ``tillwatch.streaming`` with a ``Destination`` that has a trigger interval.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.defaults import TODAY, build_single_row_checks
from tillwatch.runtime import resolve_output_dir
from tillwatch.sources.markets import load_countries
from tillwatch.sources.warehouse import DAILY, Warehouse
from tillwatch.streaming import monitors
from tillwatch.streaming.dormant_products import track_dormant_products
from tillwatch.streaming.sinks import Destination


def stream_row_violations(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Run the seven row-level checks on incoming daily sales and log each finding exactly once."""
    warehouse = Warehouse(spark, data_dir)
    sales = warehouse.arriving_sales(DAILY)
    countries = load_countries(warehouse.profiles())
    sink = _get_destination(spark, output, "live_row_violations")
    return monitors.log_row_violations(
        sales, build_single_row_checks(today), countries, sink
    ).finish()


def stream_key_violations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the three key checks on incoming rows from both feeds and log each finding once."""
    warehouse = Warehouse(spark, data_dir)
    sales = warehouse.arriving_sales()
    retailers = warehouse.retailer_lookup()
    sink = _get_destination(spark, output, "live_key_violations")
    return monitors.log_key_violations(sales, retailers, sink).finish()


def stream_duplicate_groups(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Keep a list of the daily sales that were delivered more than once, however far apart."""
    sales = Warehouse(spark, data_dir).arriving_sales(DAILY)
    sink = _get_destination(spark, output, "live_duplicate_groups")
    return monitors.track_duplicate_groups(sales, sink).finish()


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update each market's monthly totals from both feeds."""
    sales = Warehouse(spark, data_dir).arriving_sales()
    sink = _get_destination(spark, output, "live_monthly_totals")
    return monitors.track_monthly_totals(sales, today, sink).finish()


def stream_retailer_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Track missing weeks per retailer, retracting gaps filled by late-arriving rows."""
    sales = Warehouse(spark, data_dir).arriving_sales(DAILY)
    sink = _get_destination(spark, output, "live_retailer_gaps")
    return monitors.track_retailer_gaps(sales, today, sink).finish()


def stream_dormant_products(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain dormant product alerts, updating them when late rows change a monthly average."""
    sales = Warehouse(spark, data_dir).arriving_sales(DAILY)
    sink = _get_destination(spark, output, "live_dormant_products")
    return track_dormant_products(sales, sink).finish()


def stream_load_summary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track row count, total sales, failing rows and sales date range per market and load date."""
    sales = Warehouse(spark, data_dir).arriving_sales(DAILY)
    return monitors.track_loads(
        sales, _get_destination(spark, output, "live_loads")
    ).finish()


def _get_destination(spark: SparkSession, output: str | None, name: str) -> Destination:
    return Destination(f"{resolve_output_dir(spark, output)}/{name}")
