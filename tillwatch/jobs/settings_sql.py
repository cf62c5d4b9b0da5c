"""DuckDB reference queries for the jobs in ``settings``."""

from __future__ import annotations

from tillwatch.jobs.shared_sql import (
    ENABLED_COLUMN_RULES,
    COLUMN_CHECKS,
    FEED_COLUMNS,
    FEEDS,
    FIRST_SHEET_ROWS,
)

ENABLED_RULES = f"""
SELECT *, row_number() OVER (PARTITION BY market, check_name ORDER BY sheet_row)::INT AS ordinal
FROM {ENABLED_COLUMN_RULES}
UNION ALL BY NAME
SELECT market, check_name, sheet_row
FROM (SELECT * EXCLUDE ({COLUMN_CHECKS}) FROM {FIRST_SHEET_ROWS})
UNPIVOT (cell FOR check_name IN (COLUMNS('^(check|get)_')))
WHERE lower(cell) = 'yes'
"""

CONFIGURATION_CHECK = f"""
SELECT market, 'no profile' AS problem FROM (
    SELECT market FROM {FEEDS}
    UNION SELECT market FROM run_checkpoints
    UNION SELECT market FROM rule_matrix
) ANTI JOIN market_profiles USING (market)
UNION ALL BY NAME
SELECT market, 'no checkpoint' AS problem
FROM market_profiles LEFT JOIN run_checkpoints USING (market) WHERE latest_date IS NULL
UNION ALL BY NAME
SELECT market, 'no rules' AS problem FROM market_profiles ANTI JOIN rule_matrix USING (market)
UNION ALL BY NAME
SELECT *, 'unknown column' AS problem
FROM {ENABLED_COLUMN_RULES} ANTI JOIN {FEED_COLUMNS} USING (column_name)
UNION ALL BY NAME
SELECT *, 'needs two columns' AS problem FROM {ENABLED_COLUMN_RULES} WHERE check_name = 'sales_mismatch'
QUALIFY count(*) OVER (PARTITION BY market) = 1
"""

SUGGESTED_RULES = f"""
WITH cells AS (
    SELECT * FROM (
        SELECT market, sales_date < latest_date AS in_history,
            COLUMNS(* EXCLUDE (market, latest_date))::VARCHAR
        FROM {FEEDS} JOIN run_checkpoints USING (market)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (market, in_history))))
    JOIN {FEED_COLUMNS} USING (column_name)
), verdicts AS (
    SELECT market, 'null_check' AS check_name, column_name, in_history,
        cell IS NULL OR (column_type = 'DOUBLE' AND cell LIKE '%nan') AS broken
    FROM cells
    UNION ALL
    SELECT market, 'check_negatives', column_name, in_history,
        try_cast(cell AS DOUBLE) < 0 AND isfinite(try_cast(cell AS DOUBLE))
    FROM cells WHERE regexp_matches(column_type, 'BIGINT|DECIMAL|DOUBLE')
)
SELECT market, check_name, column_name,
    count(*) FILTER (in_history) AS history_rows,
    count(*) FILTER (in_history AND broken) AS history_failures,
    count(*) FILTER (NOT in_history AND broken) AS slice_failures
FROM verdicts GROUP BY ALL
HAVING history_rows > 0 AND history_failures * 100 <= history_rows
"""
