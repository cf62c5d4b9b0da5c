"""DuckDB reference query for the only job in ``estimates`` with an exact expected result."""

from __future__ import annotations

from tillwatch.jobs.shared_sql import FEEDS

TRIMMED_SALES_BASELINE = f"""
WITH RECURSIVE passes AS (
    SELECT market, prod_key, data_grain, count(*) AS row_count, 0 AS done,
        list(pos_sales_amt::DOUBLE) AS amounts
    FROM {FEEDS} WHERE prod_key IS NOT NULL AND data_grain IS NOT NULL AND pos_sales_amt > 0
    GROUP BY market, prod_key, data_grain
    UNION ALL
    SELECT market, prod_key, data_grain, row_count, done + 1,
        [x FOR x IN amounts IF abs(x - mean) <= 3 * spread + 1e-15 * (x + mean)] AS kept
    FROM (SELECT *, list_avg(amounts) AS mean, list_stddev_samp(amounts) AS spread FROM passes)
    WHERE done < 10 AND spread > 0 AND len(kept) < len(amounts)
)
SELECT market, prod_key, data_grain, row_count, row_count - len(amounts) AS removed_rows,
    done AS rounds, list_avg(amounts) AS mean_amount, list_stddev_samp(amounts) AS stddev_amount
FROM passes QUALIFY done = max(done) OVER (PARTITION BY market, prod_key, data_grain)
"""
