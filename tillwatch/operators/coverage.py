"""Delivery checks for freshness, completeness, lookback coverage and overlap between feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tillwatch.functions.amounts import sum_or_zero
from tillwatch.functions.dates import (
    date_literal,
    end_of_day,
    month_from_number,
    month_number,
    truncate_to_month,
    to_utc_date,
)
from tillwatch.functions.logic import all_not_null, any_of, lookup_literal_map
from tillwatch.operators.joins import sparse_join

RETAILER_KEYS = ["market", "retailer_id"]


def get_latest_sales_dates(
    df: DataFrame, group_keys: Sequence[str], today: date | None = None
) -> DataFrame:
    """Return each group's max sales date as ``latest_date``, up to ``today`` if given."""
    dated_df = df.filter(
        col("sales_date") <= today if today else all_not_null("sales_date")
    )
    return dated_df.groupBy(*group_keys).agg(F.max("sales_date").alias("latest_date"))


def compute_freshness(df: DataFrame) -> DataFrame:
    """Return row count, latest sales date and last refresh per market, by feed and for ``all``."""
    feed_stats_df = df.groupBy("market", "feed").agg(
        F.count("*").alias("row_count"),
        F.max("sales_date").alias("latest_sales_date"),
        F.max("bq_update_timestamp").alias("last_refresh"),
    )
    return (
        feed_stats_df.withColumn("feed", explode(array("feed", lit("all"))))
        .groupBy("market", "feed")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.max("latest_sales_date").alias("latest_sales_date"),
            F.max("last_refresh").alias("last_refresh"),
        )
    )


def compute_delivery_status(
    df: DataFrame, retailers_df: DataFrame, today: date
) -> DataFrame:
    """Return the time since each listed retailer's last sale; a full missed month is overdue."""
    latest_date = col("latest_date")
    months_between = month_number(lit(today)) - month_number(latest_date) - 1
    status = when(latest_date.isNull(), "never delivered").when(
        months_between > 0, "overdue"
    )
    return retailers_df.join(
        get_latest_sales_dates(df, RETAILER_KEYS, today), RETAILER_KEYS, "left"
    ).select(
        *RETAILER_KEYS,
        "retailer_name",
        latest_date.alias("last_sales_date"),
        datediff(lit(today), latest_date).alias("days_silent"),
        when(months_between < 0, 0).otherwise(months_between).alias("missed_months"),
        status.otherwise("current").alias("status"),
    )


def compute_store_churn(df: DataFrame, today: date) -> DataFrame:
    """Count active, new, returned and lost stores per retailer and month, including empty months."""
    month = col("_month")
    last_seen = lag(month).over(
        Window.partitionBy(*RETAILER_KEYS, "store_key").orderBy(month)
    )
    counts = {
        "stores": F.count("*"),
        "new_stores": count_if(isnull("_last_seen")),
        "returned_stores": count_if(month - col("_last_seen") > 1),
    }
    reported_months_df = (
        df.filter(
            all_not_null("retailer_id", "store_key") & (col("sales_date") <= today)
        )
        .select(*RETAILER_KEYS, "store_key", month_number("sales_date").alias("_month"))
        .distinct()
        .withColumn("_last_seen", last_seen)
        .groupBy(*RETAILER_KEYS, month)
        .agg(*[count.alias(name) for name, count in counts.items()])
    )

    # Expand each reported month to cover the empty months that follow it, with zero counts.
    retailer_window = Window.partitionBy(*RETAILER_KEYS).orderBy(month)
    all_months_df = (
        reported_months_df.withColumn(
            "_until", coalesce(lead(month).over(retailer_window) - 1, month)
        )
        .withColumn("_each", explode(sequence(month, "_until")))
        .select(
            *RETAILER_KEYS,
            month_from_number(col("_each")).alias("month"),
            *[
                when(month == col("_each"), col(name)).otherwise(0).alias(name)
                for name in counts
            ],
        )
    )
    previous_stores = lag("stores", default=0).over(
        Window.partitionBy(*RETAILER_KEYS).orderBy("month")
    )
    retained_stores = col("stores") - col("new_stores") - col("returned_stores")
    return all_months_df.withColumn("lost_stores", previous_stores - retained_stores)


def is_outside_lookback(
    start_dates: Mapping[str, date], initial_start_dates: Mapping[str, date]
) -> Column:
    """Return a predicate for rows that the next run will skip and earlier runs may have missed.

    These rows have a null sales date or one before the market's start date. Rows dated before the
    initial start date match only if loaded after that day. The predicate compares columns with
    literals, so it can be pushed down to the file scan.
    """
    sales_date = col("sales_date")
    loaded_at = col("bq_insert_timestamp")

    def is_before_lookback(start: date, initial_start: date) -> Column:
        is_late = (sales_date < date_literal(initial_start)) & (
            loaded_at >= end_of_day(initial_start)
        )
        is_aged_out = (sales_date >= date_literal(initial_start)) & (
            sales_date < date_literal(start)
        )
        return is_late | is_aged_out if initial_start < start else is_late

    return any_of(
        (col("market") == market)
        & (
            sales_date.isNull()
            | is_before_lookback(
                start, min(start, initial_start_dates.get(market, start))
            )
        )
        for market, start in start_dates.items()
    )


def summarize_outside_lookback(
    df: DataFrame, checkpoints: Mapping[str, date]
) -> DataFrame:
    """Summarize ``is_outside_lookback`` rows and the lookback needed, per retailer and ``reason``.

    The reason is "no date", or "late" for rows loaded after the checkpoint date but dated before it.
    """
    sales_date = col("sales_date")
    start = lookup_literal_map(
        "market", {market: str(day) for market, day in checkpoints.items()}
    ).cast("date")
    return (
        df.filter(is_outside_lookback(checkpoints, checkpoints))
        .withColumn("reason", when(sales_date.isNull(), "no date").otherwise("late"))
        .groupBy(*RETAILER_KEYS, "reason")
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("pos_sales_amt").alias("total_sales"),
            F.max(datediff(start, sales_date)).alias("lookback_days"),
        )
    )


def compute_delay_percentiles(
    df: DataFrame, group_keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute per-group percentiles of the delay, in days, from sales date to load date.

    The percentiles are exact. Rows are counted per delay first, so the window runs on a histogram.
    """
    group_window = Window.partitionBy(*group_keys)
    delay = datediff(to_utc_date("bq_insert_timestamp"), "sales_date")

    def delay_at_percentile(percentile: int) -> Column:
        return F.min(
            when(col("_loaded") * 100 >= col("row_count") * percentile, col("_days"))
        )

    return (
        df.filter(all_not_null("sales_date", "bq_insert_timestamp"))
        .groupBy(*group_keys, delay.alias("_days"))
        .count()
        .withColumn("_loaded", F.sum("count").over(group_window.orderBy("_days")))
        .withColumn("row_count", F.sum("count").over(group_window))
        .groupBy(*group_keys, "row_count")
        .agg(
            *[
                delay_at_percentile(percentile).alias(f"p{percentile}_days")
                for percentile in percentiles
            ]
        )
    )


def find_overlapping_months(
    df: DataFrame, daily_feed: str, monthly_feed: str, today: date
) -> DataFrame:
    """Find retailer-months present in both feeds and count their shared store-product pairs.

    Overlaps are rare and there are nearly as many pairs as rows, so a cheap aggregation finds the
    overlapping months first and only their rows are shuffled.
    """
    group_keys = [*RETAILER_KEYS, "month"]
    feed_filters = {
        "daily": col("feed") == daily_feed,
        "monthly": col("feed") == monthly_feed,
    }
    counts = {
        f"{name}_rows": count_if(in_feed) for name, in_feed in feed_filters.items()
    }
    sales = {
        f"{name}_sales": F.sum(when(in_feed, col("pos_sales_amt")))
        for name, in_feed in feed_filters.items()
    }
    in_both_feeds = (col("daily_rows") > 0) & (col("monthly_rows") > 0)

    df = df.filter(all_not_null("retailer_id") & (col("sales_date") <= today))
    df = df.withColumn("month", truncate_to_month())
    df = df.select(*group_keys, "feed", "store_key", "prod_key", "pos_sales_amt")
    months_df = df.groupBy(*group_keys).agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    months_df = months_df.withColumn("size", expr("daily_rows + monthly_rows"))
    measures = {**counts, **sales}
    return (
        sparse_join(
            df, months_df, group_keys, "left_semi", size="size", only=in_both_feeds
        )
        .groupBy(*group_keys, "store_key", "prod_key")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .groupBy(*group_keys)
        .agg(
            *[sum_or_zero(name).alias(name) for name in measures],
            count_if(in_both_feeds & all_not_null("store_key", "prod_key")).alias(
                "shared_pairs"
            ),
        )
        .filter(in_both_feeds)
    )
