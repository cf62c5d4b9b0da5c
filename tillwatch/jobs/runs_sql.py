"""DuckDB reference queries for the jobs in ``runs``, assuming an empty output location."""

from __future__ import annotations

from tillwatch.jobs import logs_sql
from tillwatch.jobs.shared_sql import (
    LOAD_DATE,
    PROFILED_ROWS,
    READY_MARKETS,
    INCREMENTAL_ROWS,
    TODAY,
)

_RESULTS = {
    "table_summary": logs_sql.TABLE_SUMMARY,
    "row_violation_log": logs_sql.ROW_VIOLATION_LOG,
    "key_violation_log": logs_sql.KEY_VIOLATION_LOG,
    "missing_retailer_log": logs_sql.MISSING_RETAILER_LOG,
    "missing_product_log": logs_sql.MISSING_PRODUCT_LOG,
    "monthly_totals": logs_sql.MONTHLY_TOTALS,
    "dormant_stores": logs_sql.DORMANT_STORES,
    "dormant_products": logs_sql.DORMANT_PRODUCTS,
}

_COUNTS = "UNION ALL".join(f"""
    SELECT market, country, '{name}' AS result, coalesce(sum(copies), 0)::BIGINT AS row_count,
        count(copies) AS distinct_rows
    FROM {READY_MARKETS}
    LEFT JOIN (SELECT *, count(*) AS copies FROM ({query}) GROUP BY ALL) USING (country)
    GROUP BY ALL
    """ for name, query in _RESULTS.items())

_OUTCOMES = f"""(
    SELECT * FROM ({_COUNTS}) JOIN (
        SELECT market, count(sales_date) AS slice_rows,
            coalesce(max(sales_date) FILTER (sales_date <= {TODAY}), latest_date) AS checkpoint
        FROM {READY_MARKETS} LEFT JOIN {INCREMENTAL_ROWS} USING (market) GROUP BY market, latest_date
    ) USING (market)
)"""

MARKET_QUALITY_RUN = f"""
SELECT market, result, row_count, checkpoint FROM {_OUTCOMES} WHERE market = 'XA'
"""

ALL_MARKETS_QUALITY_RUN = f"""
SELECT market, if(checkpoint IS NULL, 'skipped', 'done') AS status, slice_rows,
    max(row_count) FILTER (result = 'table_summary') AS summary_rows,
    max(row_count) FILTER (result = 'row_violation_log') AS row_findings,
    max(row_count) FILTER (result = 'key_violation_log') AS key_findings,
    max(row_count) FILTER (result = 'missing_retailer_log') AS retailer_gaps,
    max(row_count) FILTER (result = 'missing_product_log') AS product_gaps,
    max(row_count) FILTER (result = 'monthly_totals') AS months,
    max(row_count) FILTER (result = 'dormant_stores') AS dormant_stores,
    max(row_count) FILTER (result = 'dormant_products') AS dormant_products,
    checkpoint
FROM market_profiles LEFT JOIN {_OUTCOMES} USING (market)
GROUP BY ALL
"""

QUALITY_RUN_RESTART = f"""
WITH histories AS (
    SELECT 'missing_retailer_log' AS result, country, count(*) AS earlier
    FROM (SELECT DISTINCT * FROM retailer_gap_history) GROUP BY ALL
    UNION ALL
    SELECT 'missing_product_log', country, count(*)
    FROM (SELECT DISTINCT * FROM product_gap_history) GROUP BY ALL
)
SELECT result,
    if(result IN ('table_summary', 'row_violation_log'), row_count, coalesce(earlier, 0))
        AS rows_at_stop,
    row_count AS rows_at_end, latest_date AS checkpoint_at_stop, checkpoint AS checkpoint_at_end
FROM {_OUTCOMES} JOIN run_checkpoints USING (market) LEFT JOIN histories USING (result, country)
WHERE market = 'XC'
"""

REPORT_FOLDER_EXPORT = f"""
SELECT result, row_count AS first_rows, distinct_rows AS merged_rows
FROM {_OUTCOMES} WHERE market = 'XB'
"""


def _build_run_ctes(
    run_number: int, starts: str, today: str, visible: str, earlier: str
) -> str:
    return f"""
    slice{run_number} AS (
        SELECT f.* FROM {PROFILED_ROWS} f JOIN {starts} USING (market)
        WHERE sales_date >= start_date AND {visible}
    ), found{run_number} AS MATERIALIZED (
        SELECT f.country, f AS finding FROM ({logs_sql.key_findings(f"slice{run_number}")}) f
    ), run{run_number} AS (
        SELECT market, {run_number} AS run_number, start_date,
            (SELECT count(*) FROM slice{run_number} s WHERE s.market = m.market) AS slice_rows,
            (SELECT count(*) FROM found{run_number} f WHERE f.country = p.country) AS findings,
            (
                SELECT count(*) FROM found{run_number} f WHERE f.country = p.country AND NOT EXISTS (
                    SELECT 1 FROM {earlier} e WHERE e.finding IS NOT DISTINCT FROM f.finding
                )
            ) AS appended,
            coalesce((
                SELECT max(sales_date) FROM slice{run_number} s
                WHERE s.market = m.market AND sales_date <= {today}
            ), start_date) AS checkpoint
        FROM {starts} m JOIN market_profiles p USING (market)
    )"""


_FIRST_RUN = _build_run_ctes(
    1,
    starts=f"(SELECT market, latest_date AS start_date FROM {READY_MARKETS})",
    today="DATE '2024-11-01'",
    visible=f"{LOAD_DATE} < DATE '2024-11-01'",
    earlier="(SELECT * FROM found1 WHERE false)",
)
_SECOND_RUN = _build_run_ctes(
    2,
    starts="(SELECT market, checkpoint AS start_date FROM run1)",
    today=TODAY,
    visible="true",
    earlier="found1",
)

CONSECUTIVE_RUNS = f"""
WITH {_FIRST_RUN}, {_SECOND_RUN}
SELECT * FROM run1 UNION ALL SELECT * FROM run2
"""
