"""DuckDB SQL equivalents of the jobs in ``keys``."""

from __future__ import annotations

from tillwatch.jobs.shared_sql import (
    FEEDS,
    PROFILED_ROWS,
    STORE_KEY,
    TODAY,
    HAS_INVALID_PRODUCT_KEY,
    HAS_INVALID_RETAILER,
    HAS_INVALID_STORE_KEY,
    select_violations,
    join_retailer_lookup,
)


def select_retailer_violations(rows: str) -> str:
    columns = "'retailer_id, retailer_name'"
    return select_violations(
        "Retailer Name Mismatch error",
        columns,
        join_retailer_lookup(rows),
        HAS_INVALID_RETAILER,
    )


def select_store_key_violations(rows: str) -> str:
    columns = "'country_code, retailer_id, retailer_store_id'"
    return select_violations(
        "Sales Store Key error", columns, rows, HAS_INVALID_STORE_KEY
    )


def select_product_key_violations(rows: str) -> str:
    columns = "'country_code, retailer_id, mfgr_name, retailer_prod_id'"
    return select_violations(
        "Sales Product Key error", columns, rows, HAS_INVALID_PRODUCT_KEY
    )


RETAILER_LOOKUP_CHECK = select_retailer_violations(PROFILED_ROWS)

STORE_KEY_CHECK = select_store_key_violations(PROFILED_ROWS)

STORE_KEY_SUFFIX_CHECK = select_store_key_violations(f"""(
    SELECT * FROM {PROFILED_ROWS} f WHERE NOT EXISTS (
        SELECT 1
        FROM (SELECT market AS m, retailer_id AS r, unnest(key_suffixes) AS s FROM retailer_lookup)
        WHERE m = f.market AND r = f.retailer_id
            AND sales_store_key_reference = {STORE_KEY} || '_' || s
    )
)""")

PRODUCT_KEY_CHECK = select_product_key_violations(PROFILED_ROWS)


def _encode_single_byte_chars(text_expr: str) -> str:
    """Encode characters by position in ``letters``, as DuckDB measures edit distance in bytes."""
    encoded_chars = (
        f"[chr(list_position(letters, c)) FOR c IN split({text_expr}, '') IF c <> '']"
    )
    return f"array_to_string({encoded_chars}, '')"


RETAILER_NAME_REPAIR = f"""
WITH unlisted AS (
    SELECT market, retailer_name, count(*) AS row_count
    FROM {FEEDS} ANTI JOIN retailer_lookup USING (market, retailer_name)
    WHERE retailer_name IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT market, u.retailer_name, l.retailer_id AS suggested_id,
        l.retailer_name AS suggested_name,
        lower(u.retailer_name) AS a, lower(l.retailer_name) AS b,
        list_distinct(split(a || b, '')) AS letters
    FROM unlisted u JOIN retailer_lookup l USING (market)
), distances AS (
    SELECT *, levenshtein({_encode_single_byte_chars("a")}, {_encode_single_byte_chars("b")})::INT AS distance
    FROM pairs
), nearest AS (
    SELECT * FROM distances WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY market, retailer_name ORDER BY distance, suggested_id)
        = 1
)
SELECT market, retailer_name, row_count, suggested_id, suggested_name, distance
FROM unlisted LEFT JOIN nearest USING (market, retailer_name)
"""

PRODUCT_MAPPING_CONFLICTS = f"""
SELECT market, retailer_id, retailer_prod_id, prod_key,
    count(*) OVER (PARTITION BY market, retailer_id, retailer_prod_id) AS product_count,
    count(*) AS row_count, min(sales_date) AS first_date, max(sales_date) AS last_date
FROM {FEEDS}
WHERE retailer_id IS NOT NULL AND retailer_prod_id IS NOT NULL AND prod_key IS NOT NULL
GROUP BY market, retailer_id, retailer_prod_id, prod_key
QUALIFY product_count > 1
"""

PRODUCT_IDENTITY_GROUPS = f"""
WITH RECURSIVE seen AS (
    SELECT DISTINCT market, prod_key, ean_code, retailer_id, retailer_prod_id
    FROM {FEEDS} WHERE prod_key IS NOT NULL
), links AS (
    SELECT market, a.prod_key AS one, b.prod_key AS another
    FROM seen a JOIN seen b USING (market, ean_code)
    WHERE regexp_full_match(ean_code, '[0-9]{{13}}')
    UNION
    SELECT market, a.prod_key, b.prod_key
    FROM seen a JOIN seen b USING (market, retailer_id, retailer_prod_id)
), reach(market, prod_key, reached) AS (
    SELECT DISTINCT market, prod_key, prod_key FROM seen
    UNION
    SELECT r.market, r.prod_key, l.another
    FROM reach r JOIN links l ON l.market = r.market AND l.one = r.reached
), last_dates AS (
    SELECT market, prod_key AS reached, max(sales_date) FILTER (sales_date <= {TODAY}) AS last_date
    FROM {FEEDS} GROUP BY ALL
)
SELECT market, prod_key, min(reached) AS group_key, count(*) AS group_size,
    max(last_date) AS group_last_date
FROM reach JOIN last_dates USING (market, reached) GROUP BY ALL
"""
