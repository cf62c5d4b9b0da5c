"""DuckDB SQL equivalents of the exact (non-approximate) jobs in ``profiles``."""

from __future__ import annotations

from tillwatch.jobs.shared_sql import FEED_COLUMNS, FEEDS

EMPTY_ROWS = f"""
SELECT market, feed, count(*) AS row_count, count(*) FILTER (
    retailer_id IS NULL AND retailer_name IS NULL AND prod_key IS NULL AND store_key IS NULL
    AND mfgr_name IS NULL AND (discount IS NULL OR isnan(discount))
    AND pos_unit_sales_qty IS NULL AND pos_sales_amt IS NULL
) AS empty_rows
FROM {FEEDS} GROUP BY market, feed
"""

MISSING_COLUMNS = f"""
WITH expected AS (
    SELECT DISTINCT market, unnest(expected_columns) AS column_name FROM market_profiles
), cells AS (
    SELECT owner AS market, sender AS retailer_id, column_name, cell
    FROM (SELECT market AS owner, retailer_id AS sender, COLUMNS(*)::VARCHAR FROM {FEEDS})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (owner, sender))))
    WHERE sender IS NOT NULL
)
SELECT market, retailer_id, column_name, 'empty' AS problem, count(*) AS row_count
FROM cells JOIN {FEED_COLUMNS} USING (column_name) JOIN expected USING (market, column_name)
GROUP BY ALL HAVING count(cell) FILTER (column_type <> 'DOUBLE' OR cell NOT LIKE '%nan') = 0
UNION ALL
SELECT market, NULL, column_name,
    if(lower(column_name) IN (SELECT column_name FROM {FEED_COLUMNS}), 'wrong case', 'absent'), NULL
FROM expected WHERE column_name NOT IN (SELECT column_name FROM {FEED_COLUMNS})
"""

COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT market, column_name, if(column_type = 'VARCHAR', length(cell), NULL)::INT AS size,
        CASE WHEN column_type <> 'DOUBLE' THEN cell WHEN cell = '-0.0' THEN '0.0'
            WHEN cell NOT LIKE '%nan' THEN cell END AS content
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {FEEDS})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (market))))
    JOIN {FEED_COLUMNS} USING (column_name)
)
SELECT market, column_name, count(*) AS row_count, count(*) - count(content) AS missing_count,
    count(DISTINCT content) AS distinct_count, min(size) AS min_length, max(size) AS max_length
FROM cells GROUP BY ALL
"""
