"""DuckDB reference queries for the jobs in ``streams``, assuming all files have been processed."""

from __future__ import annotations

from tillwatch.jobs import rows_sql
from tillwatch.jobs.coverage_sql import select_missing_weeks
from tillwatch.jobs.shared_sql import (
    FAILS_ROW_CHECKS,
    FEEDS,
    IN_TREND_WINDOW,
    LOAD_DATE,
    MONTH,
    HAS_INVALID_PRODUCT_KEY,
    HAS_INVALID_RETAILER,
    HAS_INVALID_STORE_KEY,
    select_dormant,
    join_retailer_lookup,
)

STREAM_ROW_VIOLATIONS = "UNION ALL".join(
    query.replace(FEEDS, "pos_daily")
    for query in (
        rows_sql.NULL_CHECK,
        rows_sql.NAN_CHECK,
        rows_sql.CONTROL_CHAR_CHECK,
        rows_sql.NEGATIVE_CHECK,
        rows_sql.ZERO_MISMATCH_CHECK,
        rows_sql.COUNTRY_CODE_CHECK,
        rows_sql.FUTURE_DATE_CHECK,
    )
)

STREAM_KEY_VIOLATIONS = "UNION ALL".join(
    f"""
    SELECT market, transaction_key, sales_date, retailer_id, store_key, prod_key,
        '{error_type}' AS error_type
    FROM {join_retailer_lookup(FEEDS)} WHERE {condition}
    """
    for error_type, condition in {
        "Retailer Name Mismatch error": HAS_INVALID_RETAILER,
        "Sales Store Key error": HAS_INVALID_STORE_KEY,
        "Sales Product Key error": HAS_INVALID_PRODUCT_KEY,
    }.items()
)

STREAM_DUPLICATE_GROUPS = """
SELECT market, prod_key, store_key, sales_date, data_grain, count(*) AS row_count,
    min(bq_insert_timestamp) AS first_loaded, max(bq_insert_timestamp) AS last_loaded
FROM pos_daily GROUP BY ALL HAVING count(*) > 1
"""

STREAM_MONTHLY_TOTALS = f"""
SELECT market, {MONTH} AS month, count(*) AS row_count, sum(pos_sales_amt) AS total_sales,
    sum(pos_unit_sales_qty) AS total_quantity
FROM {FEEDS} WHERE {IN_TREND_WINDOW} GROUP BY ALL
"""

STREAM_RETAILER_GAPS = f"""
SELECT market, retailer_id, monday AS week_start, monday + 6 AS week_end
FROM {select_missing_weeks("market", "retailer_id")}
"""

STREAM_DORMANT_PRODUCTS = f"""
SELECT market, prod_key, sales_date, sales_amount, previous_average_sale, drop_percentage
FROM {select_dormant("pos_daily", "prod_key")}
"""

STREAM_LOAD_SUMMARY = f"""
SELECT market, {LOAD_DATE} AS load_date, count(*) AS row_count,
    count(*) FILTER ({FAILS_ROW_CHECKS}) AS failing_rows, coalesce(sum(pos_sales_amt), 0) AS total_sales,
    min(sales_date) AS earliest_sales_date, max(sales_date) AS latest_sales_date
FROM pos_daily WHERE bq_insert_timestamp IS NOT NULL GROUP BY market, load_date
"""
