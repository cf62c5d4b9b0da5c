"""DuckDB SQL equivalents of the ``upkeep`` jobs, assuming an empty output location."""

from __future__ import annotations

from tillwatch.jobs.rows_sql import IS_NULL, select_column_violations
from tillwatch.jobs.shared_sql import (
    FEEDS,
    IN_TREND_WINDOW,
    LOAD_DATE,
    HAS_ZERO_MISMATCH,
    MONTH,
    TODAY,
)

INCREMENTAL_SLICE = f"""
SELECT market, feed, transaction_key, sales_date, data_grain, retailer_id, store_key, prod_key,
    pos_sales_amt, pos_unit_sales_qty
FROM {FEEDS} JOIN run_checkpoints USING (market)
QUALIFY sales_date BETWEEN latest_date AND max(sales_date) OVER (PARTITION BY market)
"""

ADVANCE_CHECKPOINT = f"""
SELECT market, c.latest_date AS previous_date, greatest(c.latest_date, found) AS latest_date
FROM run_checkpoints c FULL JOIN (
    SELECT market, max(sales_date) AS found FROM {FEEDS} WHERE sales_date <= {TODAY} GROUP BY ALL
) USING (market)
"""

GUARDED_APPEND = f"""
WITH findings AS (
    SELECT market, sales_date, latest_date,
        [transaction_key::VARCHAR, store_key, prod_key, pos_sales_amt::VARCHAR,
            pos_unit_sales_qty::VARCHAR] AS rest
    FROM {FEEDS} JOIN run_checkpoints USING (market) WHERE {HAS_ZERO_MISMATCH}
), first_batch AS (
    SELECT * FROM findings WHERE sales_date <= latest_date
), second_batch AS (
    SELECT * FROM findings WHERE sales_date >= latest_date
), repeated AS (
    SELECT * FROM second_batch SEMI JOIN first_batch USING (market, sales_date, rest)
), counts AS (
    SELECT market,
        (SELECT count(*) FROM first_batch b WHERE b.market = c.market) AS one,
        (SELECT count(*) FROM second_batch b WHERE b.market = c.market) AS two,
        (SELECT count(*) FROM repeated b WHERE b.market = c.market) AS again
    FROM run_checkpoints c WHERE latest_date IS NOT NULL
)
SELECT market, 1 AS batch, one AS offered, 0 AS matched, one AS appended, one AS stored FROM counts
UNION ALL
SELECT market, 2, two, again, if(again = 0, two, 0), one + if(again = 0, two, 0) FROM counts
"""

MERGE_HISTORY = f"""
WITH reports AS (
    SELECT *, 'old' AS origin,
        [if(mfgr_name IS NULL, 'mfgr_name', NULL), if(pos_sales_amt IS NULL, 'pos_sales_amt', NULL)]
            AS names
    FROM {FEEDS} WHERE {LOAD_DATE} < DATE '2024-07-01'
    UNION ALL
    SELECT *, 'new', [
        if(store_key IS NULL, 'store_key', NULL), if(prod_key IS NULL, 'prod_key', NULL),
        if(pos_sales_amt IS NULL, 'pos_sales_amt', NULL)
    ]
    FROM {FEEDS}
)
SELECT DISTINCT ON (
    market, transaction_key, sales_date, store_key, prod_key, mfgr_name, pos_sales_amt
)
    market, transaction_key, sales_date, store_key, prod_key, mfgr_name, pos_sales_amt,
    [name FOR name IN names IF name IS NOT NULL] AS "columns", origin
FROM reports WHERE list_count(names) > 0 ORDER BY origin DESC
"""

_NULL_FINDINGS = select_column_violations(
    "Null Value Error",
    sales_date=IS_NULL,
    store_key=IS_NULL,
    prod_key=IS_NULL,
    pos_sales_amt=IS_NULL,
)

NORMALIZE_OUTPUT = f"""
SELECT * REPLACE (
    sales_date::VARCHAR AS sales_date,
    sales_amount::VARCHAR::DOUBLE AS sales_amount,
    sales_quantity::VARCHAR::DOUBLE AS sales_quantity
)
FROM ({_NULL_FINDINGS})
"""

COMPACT_GAP_HISTORY = """
WITH ranges AS (
    SELECT * FROM (
        SELECT 'retailer' AS entity_kind, * RENAME (retailer_name AS entity)
        FROM retailer_gap_history
        UNION ALL BY NAME
        SELECT 'product' AS entity_kind, * RENAME (product_name AS entity) FROM product_gap_history
    ) WHERE period_end_date >= period_start_date
), openings AS (
    SELECT DISTINCT entity_kind, country, entity, missing_period, period_start_date FROM ranges r
    WHERE NOT EXISTS (
        SELECT 1 FROM ranges o
        WHERE (o.entity_kind, o.country, o.entity, o.missing_period)
                = (r.entity_kind, r.country, r.entity, r.missing_period)
            AND o.period_start_date < r.period_start_date
            AND o.period_end_date >= r.period_start_date
    )
)
SELECT entity_kind, country, entity, missing_period, o.period_start_date,
    max(period_end_date) AS period_end_date,
    max(period_end_date) - o.period_start_date + 1 AS days_missing, count(*) AS source_rows
FROM ranges ASOF JOIN openings o
    USING (entity_kind, country, entity, missing_period, period_start_date)
GROUP BY entity_kind, country, entity, missing_period, o.period_start_date
"""

NEWEST_VERSION_UPSERT = f"""
SELECT market, data_grain, sales_date, store_key, prod_key, transaction_key, pos_sales_amt,
    pos_unit_sales_qty, bq_update_timestamp
FROM {FEEDS}
WHERE data_grain IS NOT NULL AND sales_date IS NOT NULL AND store_key IS NOT NULL
    AND prod_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market, data_grain, sales_date, store_key, prod_key
    ORDER BY bq_update_timestamp DESC NULLS LAST, transaction_key DESC NULLS LAST,
        pos_sales_amt DESC NULLS LAST, pos_unit_sales_qty DESC NULLS LAST
) = 1
"""

MONTHLY_TOTALS_REFRESH = f"""
SELECT market, {MONTH} AS month, sum(pos_sales_amt) AS total_sales,
    sum(pos_unit_sales_qty) AS total_quantity, sum(pos_sales_amt) FILTER (early) AS previous_sales,
    CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'updated' ELSE 'inserted' END
        AS action
FROM (SELECT *, coalesce({LOAD_DATE} < DATE '2024-10-01', false) AS early FROM {FEEDS})
WHERE {IN_TREND_WINDOW} GROUP BY ALL
"""
