"""Streaming data quality checks for incoming sales.

Rows can arrive years late and must still be counted, so none of these streams has a watermark.
Their results do not depend on arrival order, batch size or restarts.

Where a stream takes ``today``, ``None`` means the current UTC date when each batch runs.
Future-dated rows are retained and included once their date is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, lit, sequence

from tillwatch.functions.dates import truncate_to_month, utc_today, truncate_to_week
from tillwatch.functions.logic import all_not_null
from tillwatch.operators import key_checks
from tillwatch.operators.duplicates import BUSINESS_KEY
from tillwatch.operators.fault_reports import LOADED_AT, summarize_daily_loads
from tillwatch.operators.findings import Check, apply_checks, check_rows
from tillwatch.operators.gaps import find_outage_ranges
from tillwatch.operators.trends import roll_up_daily_totals, compute_daily_totals
from tillwatch.sources.schemas import (
    BIGINT,
    DATE,
    MONTHLY_TOTALS_SCHEMA,
    TEXT,
    build_schema,
)
from tillwatch.streaming.sinks import (
    LARGE_STATE_SETTINGS,
    Destination,
    StreamingTable,
    get_calendar_state_settings,
)


def log_row_violations(
    sales: DataFrame,
    checks: Sequence[Check],
    countries: Mapping[str, str],
    to: Destination,
) -> StreamingTable:
    """Log one record per failed check for each row in the given markets."""
    return to.log(check_rows(sales, checks, countries))


def log_key_violations(
    sales: DataFrame, retailers_df: DataFrame, to: Destination
) -> StreamingTable:
    """Log each row with an invalid retailer name, store key or product key, once per error."""
    checks = [
        key_checks.retailer_name(),
        key_checks.store_key(),
        key_checks.product_key(),
    ]
    violations_df = apply_checks(
        key_checks.with_listed_retailer(sales, retailers_df), checks
    )
    context_columns = [
        "market",
        "transaction_key",
        "sales_date",
        "retailer_id",
        "store_key",
        "prod_key",
    ]
    return to.log(violations_df.select(*context_columns, "error_type"))


def track_duplicate_groups(sales: DataFrame, to: Destination) -> StreamingTable:
    """Keep the business keys that were delivered more than once, with their first and last load.

    The state has an entry for every key ever seen. The table is filed by sales month, so a batch
    rewrites only the months in which it found a repeat.
    """
    key_columns = ["market", *BUSINESS_KEY]
    duplicates_df = (
        sales.groupBy(*key_columns)
        .agg(
            count("*").alias("row_count"),
            F.min(LOADED_AT).alias("first_loaded"),
            F.max(LOADED_AT).alias("last_loaded"),
        )
        .filter(col("row_count") > 1)
        .withColumn("month", truncate_to_month())
    )
    streaming_table = to.upsert(
        duplicates_df, key_columns, LARGE_STATE_SETTINGS, partition_by=["month"]
    )
    return StreamingTable(
        streaming_table.query, lambda: streaming_table.read().drop("month")
    )


def track_monthly_totals(
    sales: DataFrame, today: date | None, to: Destination
) -> StreamingTable:
    """Track row count, total amount and total quantity per market and month."""
    return to.derive(
        compute_daily_totals(sales, ["market"]),
        to.table(sales.sparkSession, MONTHLY_TOTALS_SCHEMA, ["market"]),
        lambda daily_df: roll_up_daily_totals(
            daily_df, ["market"], today or utc_today()
        ),
    )


def track_loads(sales: DataFrame, to: Destination) -> StreamingTable:
    """Maintain a daily load summary for each market."""
    loads_df = summarize_daily_loads(sales)
    return to.upsert(
        loads_df,
        ["market", "load_date"],
        get_calendar_state_settings(sales.sparkSession),
    )


def track_retailer_gaps(
    sales: DataFrame, today: date | None, to: Destination
) -> StreamingTable:
    """Track the weeks missing from each retailer's data.

    The state is the set of weeks with rows. Gaps are recomputed from it after every batch, which
    removes those filled by late-arriving rows.
    """
    retailer_keys = ["market", "retailer_id"]
    schema = build_schema(
        market=TEXT, retailer_id=BIGINT, week_start=DATE, week_end=DATE
    )
    active_weeks_df = (
        sales.filter(all_not_null("retailer_id", "sales_date"))
        .groupBy(*retailer_keys, truncate_to_week().alias("week"))
        .agg(F.min("sales_date").alias("sales_date"))
    )

    def find_missing_weeks(weeks_df: DataFrame) -> DataFrame:
        return (
            find_outage_ranges(
                weeks_df.filter(col("sales_date") <= (today or utc_today())),
                retailer_keys,
            )
            .withColumn("week", explode(sequence(lit(0), col("weeks_missing") - 1)))
            .withColumn("week_start", date_add("outage_start", col("week") * 7))
            .withColumn("week_end", date_add("week_start", 6))
        )

    return to.derive(
        active_weeks_df,
        to.table(sales.sparkSession, schema, ["market"]),
        find_missing_weeks,
    )
