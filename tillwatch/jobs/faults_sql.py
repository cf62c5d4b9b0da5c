"""DuckDB reference queries for the jobs in ``faults``.

``sampled_error_rates`` is omitted because its random sample cannot be reproduced in SQL.
"""

from __future__ import annotations

from tillwatch.jobs.shared_sql import (
    FAILS_ROW_CHECKS,
    FEEDS,
    HAS_ZERO_MISMATCH,
    HAS_MISSING_VALUE,
    MONTH,
    HAS_NEGATIVE_VALUE,
    HAS_INVALID_COUNTRY,
    HAS_INVALID_RETAILER,
    join_retailer_lookup,
)

_ROWS_WITH_FAULT_LABELS = f"""(
    SELECT *, [fault FOR fault IN [
        if({HAS_MISSING_VALUE}, 'missing', NULL), if({HAS_NEGATIVE_VALUE}, 'negative', NULL),
        if({HAS_ZERO_MISMATCH}, 'mismatch', NULL), if({HAS_INVALID_COUNTRY}, 'country', NULL),
        if({HAS_INVALID_RETAILER}, 'retailer', NULL), if(n > 1, 'duplicate', NULL)
    ] IF fault IS NOT NULL] AS faults, {MONTH} AS month
    FROM (
        SELECT *, count(*) OVER (PARTITION BY market, prod_key, store_key, sales_date, data_grain) n
        FROM {join_retailer_lookup(FEEDS)}
    )
)"""

CLEAN_AND_QUARANTINE = f"""
SELECT market, transaction_key, sales_date, store_key, prod_key, pos_sales_amt,
    if(len(faults) = 0, 'clean', 'quarantine') AS destination, faults
FROM {_ROWS_WITH_FAULT_LABELS}
"""

HISTORY_BACKFILL = f"""
SELECT market, month, fault, count(*) AS findings,
    coalesce(sum(abs(pos_sales_amt)), 0) AS amount_affected
FROM (SELECT market, month, pos_sales_amt, unnest(faults) AS fault FROM {_ROWS_WITH_FAULT_LABELS})
GROUP BY ALL
"""

RETAILER_QUALITY_SCORECARD = f"""
SELECT CASE grouping(retailer_id, month)
    WHEN 0 THEN 'month' WHEN 1 THEN 'retailer' ELSE 'market' END
        AS level,
    market, retailer_id, month, count(*) AS row_count,
    count(*) FILTER ('missing' IN faults) AS missing_rows,
    count(*) FILTER ('negative' IN faults) AS negative_rows,
    count(*) FILTER ('mismatch' IN faults) AS mismatch_rows,
    count(*) FILTER ('country' IN faults) AS country_rows,
    count(*) FILTER ('retailer' IN faults) AS retailer_rows,
    count(*) FILTER ('duplicate' IN faults) AS duplicate_rows,
    count(*) FILTER (len(faults) > 0) AS failing_rows,
    avg((len(faults) = 0)::INT) AS pass_rate
FROM {_ROWS_WITH_FAULT_LABELS}
GROUP BY GROUPING SETS ((market, retailer_id, month), (market, retailer_id), (market))
"""

WORST_STORES = f"""
SELECT market,
    row_number() OVER (PARTITION BY market ORDER BY failing_rows DESC, store_key)::INT
        AS store_rank,
    store_key, row_count, failing_rows, amount_affected
FROM (
    SELECT market, store_key, count(*) AS row_count, count(*) FILTER ({FAILS_ROW_CHECKS}) AS failing_rows,
        coalesce(sum(abs(pos_sales_amt)) FILTER ({FAILS_ROW_CHECKS}), 0) AS amount_affected
    FROM {FEEDS} WHERE store_key IS NOT NULL GROUP BY market, store_key
)
WHERE failing_rows > 0 QUALIFY store_rank <= 20
"""

ERROR_RATE_SPIKES = f"""
WITH months AS (
    SELECT market, retailer_id, {MONTH} AS month, count(*) AS row_count,
        count(*) FILTER ({FAILS_ROW_CHECKS}) AS failing_rows
    FROM {FEEDS} WHERE retailer_id IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY market, retailer_id, month
)
SELECT m.*, m.failing_rows / m.row_count AS error_rate,
    sum(b.failing_rows) / sum(b.row_count) AS baseline_rate,
    coalesce(
        m.failing_rows >= 3
        AND m.failing_rows * sum(b.row_count) > 3 * sum(b.failing_rows) * m.row_count, false
    ) AS is_spike
FROM months m LEFT JOIN months b
    ON b.market = m.market AND b.retailer_id = m.retailer_id
    AND date_diff('month', b.month, m.month) BETWEEN 1 AND 3
GROUP BY m.market, m.retailer_id, m.month, m.row_count, m.failing_rows
"""

FINDINGS_RESOLUTION = f"""
WITH versions AS (
    SELECT *, min(bq_insert_timestamp) OVER sale AS first_loaded,
        max(bq_insert_timestamp) OVER sale AS last_loaded
    FROM {_ROWS_WITH_FAULT_LABELS} WHERE transaction_key IS NOT NULL AND bq_insert_timestamp IS NOT NULL
    WINDOW sale AS (PARTITION BY market, transaction_key)
), sightings AS (
    SELECT market, transaction_key, fault, first_loaded, last_loaded,
        bool_or(bq_insert_timestamp = first_loaded) AS in_first,
        bool_or(bq_insert_timestamp = last_loaded) AS in_newest
    FROM (SELECT *, unnest(faults) AS fault FROM versions)
    WHERE fault NOT IN ('retailer', 'duplicate') GROUP BY ALL
)
SELECT market, transaction_key, fault,
    CASE WHEN NOT in_first THEN 'introduced' WHEN in_newest THEN 'open' ELSE 'resolved' END
        AS status,
    first_loaded, last_loaded
FROM sightings WHERE in_first OR in_newest
"""

DUPLICATE_CAUSES = f"""
WITH versions AS (
    SELECT *, count(*) OVER sale AS n, count(DISTINCT [transaction_key]) OVER sale AS ids,
        count(DISTINCT [pos_sales_amt, pos_unit_sales_qty]) OVER sale AS measures,
        row_number() OVER (
            sale ORDER BY bq_update_timestamp DESC NULLS LAST, transaction_key DESC NULLS LAST,
                pos_sales_amt DESC NULLS LAST
        ) AS age
    FROM {FEEDS} WINDOW sale AS (PARTITION BY market, prod_key, store_key, sales_date, data_grain)
)
SELECT market, {MONTH} AS month,
    CASE WHEN (prod_key || store_key || sales_date || data_grain) IS NULL THEN 'incomplete key'
        WHEN ids > 1 THEN 'resend' WHEN measures > 1 THEN 'correction' ELSE 'copy' END AS cause,
    count(*) FILTER (age = 1) AS repeated_sales, count(*) FILTER (age > 1) AS surplus_rows,
    coalesce(sum(pos_sales_amt) FILTER (age > 1), 0) AS surplus_amount
FROM versions WHERE n > 1 GROUP BY ALL
"""
