"""Data quality reports on faults by source, period and resolution status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping,
    isnull,
    row_number,
    when,
)

from tillwatch.functions.amounts import multiply_counts, safe_divide, sum_or_zero
from tillwatch.functions.dates import month_number, truncate_to_month, to_utc_date
from tillwatch.functions.logic import all_not_null, any_of, is_true
from tillwatch.operators.faults import (
    FAULTS,
    flag_faults,
    has_row_level_fault,
    row_level_faults,
)

LOADED_AT = "bq_insert_timestamp"


def build_scorecard(df: DataFrame, retailers: DataFrame) -> DataFrame:
    """Compute fault counts and pass rates at the retailer-month, retailer and market levels."""
    count_exprs = {
        "row_count": count("*"),
        **{f"{fault}_rows": count_if(fault) for fault in FAULTS},
        "failing_rows": count_if(any_of(map(col, FAULTS))),
    }
    rollup_columns = ["market", "retailer_id", "month"]
    monthly_counts = (
        flag_faults(df, retailers, ["market", "retailer_id", "sales_date"])
        .groupBy("market", "retailer_id", truncate_to_month().alias("month"))
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    level = (
        when(grouping("retailer_id") == 1, "market")
        .when(grouping("month") == 1, "retailer")
        .otherwise("month")
    )
    pass_rate = safe_divide(col("row_count") - col("failing_rows"), col("row_count"))
    # Roll up the monthly counts rather than the raw sales to avoid expanding every sale three times.
    return (
        monthly_counts.groupingSets(
            [rollup_columns, rollup_columns[:2], rollup_columns[:1]], *rollup_columns
        )
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in count_exprs])
        .select("level", *rollup_columns, *count_exprs, pass_rate.alias("pass_rate"))
    )


def rank_stores_by_faults(df: DataFrame, top: int) -> DataFrame:
    """Return each market's ``top`` stores by failing row count.

    Spark applies the rank limit before the window shuffle.
    """
    has_fault = has_row_level_fault()
    rank_window = Window.partitionBy("market").orderBy(
        desc("failing_rows"), "store_key"
    )
    return (
        df.filter(all_not_null("store_key"))
        .groupBy("market", "store_key")
        .agg(
            count("*").alias("row_count"),
            count_if(has_fault).alias("failing_rows"),
            sum_or_zero(when(has_fault, F.abs("pos_sales_amt"))).alias(
                "amount_affected"
            ),
        )
        .filter(col("failing_rows") > 0)
        .withColumn("store_rank", row_number().over(rank_window))
        .filter(col("store_rank") <= top)
        .select(
            "market",
            "store_rank",
            "store_key",
            "row_count",
            "failing_rows",
            "amount_affected",
        )
    )


def detect_error_rate_spikes(
    df: DataFrame,
    group_columns: Sequence[str],
    baseline_months: int = 3,
    spike_factor: int = 3,
    min_failures: int = 3,
) -> DataFrame:
    """Compare each group's monthly error rate with a baseline from the preceding calendar months.

    A month is a spike if it has at least ``min_failures`` failing rows and its error rate exceeds
    ``spike_factor`` times the baseline. Counts are cross-multiplied to keep the comparison exact.
    """
    month_window = Window.partitionBy(*group_columns).orderBy(month_number("month"))
    baseline_window = month_window.rangeBetween(-baseline_months, -1)
    row_count = col("row_count")
    failures = col("failing_rows")
    baseline_count = F.sum(row_count).over(baseline_window)
    baseline_failures = F.sum(failures).over(baseline_window)
    exceeds_threshold = multiply_counts(failures, baseline_count) > multiply_counts(
        baseline_failures * spike_factor, row_count
    )
    return (
        df.filter(all_not_null(*group_columns, "sales_date"))
        .groupBy(*group_columns, truncate_to_month().alias("month"))
        .agg(
            count("*").alias("row_count"),
            count_if(has_row_level_fault()).alias("failing_rows"),
        )
        .withColumns(
            {
                "error_rate": safe_divide(failures, row_count),
                "baseline_rate": safe_divide(baseline_failures, baseline_count),
                "is_spike": is_true((failures >= min_failures) & exceeds_threshold),
            }
        )
    )


def classify_fault_resolutions(df: DataFrame) -> DataFrame:
    """Classify each sale's faults by whether they occur in its first version, its latest or both.

    A fault is in the first (or latest) version exactly when it was first (or last) seen at that
    version's load time. A single min/max aggregation therefore avoids sorting each sale's rows.
    """
    sale_key = ["market", "transaction_key"]
    load_time_exprs = [
        F.min(LOADED_AT).alias("first_loaded"),
        F.max(LOADED_AT).alias("last_loaded"),
    ]
    status_exprs = []
    for name, has_fault in row_level_faults().items():
        seen_at = when(has_fault, col(LOADED_AT))
        in_first = F.min(seen_at) == F.min(LOADED_AT)
        in_latest = F.max(seen_at) == F.max(LOADED_AT)
        status = when(in_first & in_latest, "open").when(in_first, "resolved")
        status_exprs.append(status.when(in_latest, "introduced").alias(name))
    return (
        df.filter(all_not_null("transaction_key", LOADED_AT))
        .groupBy(*sale_key)
        .agg(*load_time_exprs, *status_exprs)
        .unpivot([*sale_key, "first_loaded", "last_loaded"], None, "fault", "status")
        .filter(all_not_null("status"))
        .select(*sale_key, "fault", "status", "first_loaded", "last_loaded")
    )


def summarize_daily_loads(df: DataFrame) -> DataFrame:
    """Summarize load volume and failing rows per market and UTC load date. Supports streaming."""
    return (
        df.filter(all_not_null(LOADED_AT))
        .groupBy("market", to_utc_date(LOADED_AT).alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(has_row_level_fault()).alias("failing_rows"),
            sum_or_zero("pos_sales_amt").alias("total_sales"),
            F.min("sales_date").alias("earliest_sales_date"),
            F.max("sales_date").alias("latest_sales_date"),
        )
    )


def estimate_error_rates(df: DataFrame, sample: DataFrame) -> DataFrame:
    """Return each market's exact row count and its error rate estimated from ``sample``."""
    combined = df.select("market").unionByName(
        sample.select("market", has_row_level_fault().alias("_fails")),
        allowMissingColumns=True,
    )
    return combined.groupBy("market").agg(
        count_if(isnull("_fails")).alias("row_count"),
        count("_fails").alias("sample_rows"),
        safe_divide(count_if("_fails"), count("_fails")).alias("error_rate"),
    )
