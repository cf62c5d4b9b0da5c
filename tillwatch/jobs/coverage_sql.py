"""DuckDB reference queries for the jobs in ``coverage``."""

from __future__ import annotations

from tillwatch.jobs.shared_sql import (
    FEEDS,
    LOAD_DATE,
    MONTH,
    IS_LATE_OR_UNDATED,
    TODAY,
    WEEK_START,
    select_calendar_bins,
    gaps,
)

MISSING_RETAILER_PERIODS = gaps(FEEDS, "retailer_name", "retailer")

MISSING_PRODUCT_PERIODS = gaps(FEEDS, "prod_key", "product")

PERIOD_COUNTS = f"""
SELECT market, entity AS retailer_name, grain, bin_start, (bin_start + width)::DATE - 1 AS bin_end,
    row_count
FROM {select_calendar_bins(FEEDS, "retailer_name")}
"""


def select_missing_weeks(*group_cols: str) -> str:
    """Build a subquery for the Monday of each week in which a group has no daily rows.

    Only weeks between the group's first and last week are included.
    """
    columns = ", ".join(group_cols)
    return f"""(
    WITH weeks AS (
        SELECT DISTINCT {columns}, {WEEK_START} AS monday FROM pos_daily
        WHERE sales_date <= {TODAY} AND {" AND ".join(f"{name} IS NOT NULL" for name in group_cols)}
    )
    SELECT {columns}, unnest(range(min(monday), max(monday), INTERVAL 7 DAY))::DATE AS monday
    FROM weeks GROUP BY {columns}
    EXCEPT
    SELECT * FROM weeks
    )"""


PRODUCT_OUTAGE_RANGES = f"""
SELECT market, retailer_id, prod_key, min(monday) AS outage_start, max(monday) + 6 AS outage_end,
    count(*)::INT AS weeks_missing, (count(*) * 7)::INT AS days_missing
FROM (
    SELECT *, row_number() OVER (PARTITION BY market, retailer_id, prod_key ORDER BY monday) AS n
    FROM {select_missing_weeks("market", "retailer_id", "prod_key")}
)
GROUP BY market, retailer_id, prod_key, monday - (n * 7)::INT
"""

OVERDUE_RETAILERS = f"""
SELECT market, retailer_id, retailer_name, last_sales_date,
    ({TODAY} - last_sales_date)::INT AS days_silent,
    if(apart = 0, 0, apart - 1)::INT AS missed_months,
    CASE WHEN apart IS NULL THEN 'never delivered' WHEN apart > 1 THEN 'overdue' ELSE 'current' END
        AS status
FROM retailer_lookup LEFT JOIN (
    SELECT market, retailer_id, max(sales_date) AS last_sales_date,
        date_diff('month', max({MONTH}), {TODAY}) AS apart
    FROM {FEEDS} WHERE sales_date <= {TODAY} GROUP BY market, retailer_id
) USING (market, retailer_id)
"""

STORE_COVERAGE_CHANGES = f"""
WITH present AS (
    SELECT market, retailer_id, {MONTH} AS month, list(DISTINCT store_key) AS stores FROM {FEEDS}
    WHERE retailer_id IS NOT NULL AND store_key IS NOT NULL AND sales_date <= {TODAY} GROUP BY ALL
), calendar AS (
    SELECT market, retailer_id,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM present GROUP BY market, retailer_id
), sets AS (
    SELECT market, retailer_id, month, coalesce(stores, []) AS this_month,
        coalesce(lag(stores) OVER earlier, []) AS last_month,
        coalesce(flatten(list(stores) OVER earlier), []) AS ever
    FROM calendar LEFT JOIN present USING (market, retailer_id, month)
    WINDOW earlier AS (
        PARTITION BY market, retailer_id ORDER BY month
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT market, retailer_id, month, len(this_month) AS stores,
    len([s FOR s IN this_month IF s NOT IN ever]) AS new_stores,
    len([s FOR s IN this_month IF s IN ever AND s NOT IN last_month]) AS returned_stores,
    len([s FOR s IN last_month IF s NOT IN this_month]) AS lost_stores
FROM sets
"""

FEED_FRESHNESS = f"""
SELECT market, coalesce(f.feed, 'all') AS feed, count(*) AS row_count,
    max(sales_date) AS latest_sales_date, max(bq_update_timestamp) AS last_refresh
FROM {FEEDS} f GROUP BY GROUPING SETS ((market, f.feed), (market))
"""

LOAD_DELAYS = f"""
SELECT market, retailer_id, data_grain, n AS row_count,
    delays[(n * 50 + 99) // 100] AS p50_days, delays[(n * 95 + 99) // 100] AS p95_days,
    delays[(n * 99 + 99) // 100] AS p99_days, delays[n] AS p100_days
FROM (
    SELECT market, retailer_id, data_grain, count(*) AS n,
        list_sort(list(({LOAD_DATE} - sales_date)::INT)) AS delays
    FROM {FEEDS} WHERE sales_date <= {TODAY} AND bq_insert_timestamp IS NOT NULL GROUP BY ALL
)
"""

UNSCANNED_ROWS = f"""
SELECT market, retailer_id, if(sales_date IS NULL, 'no date', 'late') AS reason,
    count(*) AS row_count, coalesce(sum(pos_sales_amt), 0) AS total_sales,
    (latest_date - min(sales_date))::INT AS lookback_days
FROM {FEEDS} JOIN run_checkpoints USING (market)
WHERE latest_date IS NOT NULL AND {IS_LATE_OR_UNDATED}
GROUP BY market, retailer_id, reason, latest_date
"""

FEED_OVERLAP = f"""
WITH per_feed AS (
    SELECT market, retailer_id, {MONTH} AS month, feed, count(*) AS n,
        coalesce(sum(pos_sales_amt), 0) AS sales,
        list(DISTINCT [store_key, prod_key]) FILTER (store_key IS NOT NULL AND prod_key IS NOT NULL)
            AS pairs
    FROM {FEEDS} WHERE retailer_id IS NOT NULL AND sales_date <= {TODAY} GROUP BY ALL
)
SELECT market, retailer_id, month, d.n AS daily_rows, m.n AS monthly_rows, d.sales AS daily_sales,
    m.sales AS monthly_sales, coalesce(len(list_intersect(d.pairs, m.pairs)), 0) AS shared_pairs
FROM per_feed d JOIN per_feed m USING (market, retailer_id, month)
WHERE d.feed = 'pos_daily' AND m.feed = 'pos_monthly'
"""
