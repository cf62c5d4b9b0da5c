"""DuckDB reference queries for the jobs in ``trends``."""

from __future__ import annotations

from tillwatch.jobs.shared_sql import FEEDS, IN_TREND_WINDOW, MONTH, TODAY, drops

PREVIOUS_MONTH_AVERAGE = f"""
SELECT *, lag(year_month) OVER product AS previous_month,
    lag(average_sale) OVER product AS previous_average_sale
FROM (
    SELECT market, prod_key, strftime(sales_date, '%Y-%m') AS year_month,
        sum(pos_sales_amt)::DOUBLE / count(pos_sales_amt) AS average_sale
    FROM {FEEDS} WHERE prod_key IS NOT NULL AND sales_date IS NOT NULL GROUP BY ALL
)
WINDOW product AS (PARTITION BY market, prod_key ORDER BY year_month)
"""

SIGNIFICANT_DROPS = f"""
SELECT market, retailer_store_id, transaction_key, prod_key, sales_date, sales_amount,
    previous_average_sale, drop_percentage
FROM {drops(FEEDS, "retailer_store_id")}
"""

STORES_GONE_SILENT = f"""
SELECT market, store_key, sales_date, sales_amount, previous_average_sale, drop_percentage,
    coalesce(sent, 0) AS next_month_rows
FROM {drops(FEEDS, "store_key")} LEFT JOIN (
    SELECT market, store_key, {MONTH} AS next_month, count(*) AS sent,
        bool_or(pos_sales_amt <> 0) AS sold
    FROM {FEEDS} GROUP BY ALL
) USING (market, store_key, next_month)
WHERE last_day(next_month) < {TODAY} AND sold IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY market, store_key ORDER BY sales_date, sales_amount) = 1
"""

MONTH_OVER_MONTH_GROWTH = f"""
WITH totals AS (
    SELECT market, {MONTH} AS first_day, coalesce(sum(pos_sales_amt), 0) AS total
    FROM {FEEDS} WHERE sales_date IS NOT NULL GROUP BY ALL
), rounded AS (
    SELECT *, abs(replace(total::VARCHAR, '.', '')::HUGEINT) AS billionths,
        (billionths + 4999999 + (billionths // 10000000) % 2) // 10000000 AS cents,
        lag(total) OVER (PARTITION BY market ORDER BY first_day) AS previous
    FROM totals
)
SELECT market, strftime(first_day, '%Y-%m') AS month,
    format('{{}}{{:,}}.{{:02d}}', if(total < 0, '-', ''), (cents // 100)::BIGINT,
        (cents % 100)::INT)
        AS month_sales,
    (total::DOUBLE / nullif(previous, 0)::DOUBLE - 1) * 100 AS growth_percentage,
    strftime(first_day, '%B, %Y') AS month_name
FROM rounded
"""

YEAR_OVER_YEAR_GROWTH = f"""
WITH totals AS (
    SELECT market, retailer_id, {MONTH} AS month, sum(pos_sales_amt) AS total_sales
    FROM {FEEDS} WHERE {IN_TREND_WINDOW} GROUP BY ALL
)
SELECT t.*, p.total_sales AS prior_year_sales,
    (t.total_sales::DOUBLE / nullif(p.total_sales, 0)::DOUBLE - 1) * 100 AS growth_percentage
FROM totals t LEFT JOIN totals p
    ON p.market = t.market AND p.retailer_id IS NOT DISTINCT FROM t.retailer_id
    AND p.month = (t.month - INTERVAL 1 YEAR)::DATE
"""
