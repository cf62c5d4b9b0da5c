"""DuckDB SQL fragments shared by the jobs' reference queries.

Each input table must be registered as a view of the same name. The queries favor easily verified
logic over performance and, where possible, use a different approach from the Spark implementation.
"""

from __future__ import annotations

TODAY = "DATE '2025-01-15'"
MONTH = "date_trunc('month', sales_date)::DATE"
WEEK_START = "date_trunc('week', sales_date)::DATE"
LOAD_DATE = "make_timestamp(epoch_us(bq_insert_timestamp))::DATE"
IN_TREND_WINDOW = f"sales_date BETWEEN DATE '2022-01-01' AND {TODAY}"
IS_LATE_OR_UNDATED = (
    f"(sales_date IS NULL OR (sales_date < latest_date AND {LOAD_DATE} > latest_date))"
)

FEEDS = """(
    SELECT *, 'pos_daily' AS feed FROM pos_daily
    UNION ALL BY NAME
    SELECT *, 'pos_monthly' AS feed FROM pos_monthly
)"""
FEED_COLUMNS = (
    "(SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM pos_daily))"
)
PROFILED_ROWS = (
    f"(SELECT f.*, p.country FROM {FEEDS} f JOIN market_profiles p USING (market))"
)
READY_MARKETS = """(
    SELECT * FROM market_profiles JOIN run_checkpoints USING (market) WHERE latest_date IS NOT NULL
)"""
INCREMENTAL_ROWS = f"""(
    SELECT f.*, m.country FROM {FEEDS} f JOIN {READY_MARKETS} m USING (market)
    WHERE sales_date >= latest_date
)"""
FIRST_SHEET_ROWS = """(
    SELECT * FROM rule_matrix QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY market)
)"""

COLUMN_CHECKS = """
    null_check, nan_check, duplicate_check, bad_character_check, check_negatives, sales_mismatch,
    check_odd_data_types, country_code_check, invalid_date_check, numeric_check
"""
ENABLED_COLUMN_RULES = f"""(
    SELECT market, check_name, sheet_row, column_name
    FROM rule_matrix UNPIVOT (cell FOR check_name IN ({COLUMN_CHECKS}))
    WHERE lower(cell) = 'yes'
)"""

NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
CONTROL_CHARACTER = r"'[\x00-\x1F\x7F-\x9F]'"

HAS_MISSING_VALUE = "(prod_key IS NULL OR store_key IS NULL OR sales_date IS NULL OR pos_sales_amt IS NULL)"
HAS_NEGATIVE_VALUE = "coalesce(pos_sales_amt < 0 OR pos_unit_sales_qty < 0, false)"
HAS_ZERO_MISMATCH = """coalesce(
    (pos_sales_amt = 0 AND pos_unit_sales_qty <> 0)
    OR (pos_sales_amt <> 0 AND pos_unit_sales_qty = 0), false
)"""
HAS_INVALID_COUNTRY = "(country_code IS DISTINCT FROM market)"
FAILS_ROW_CHECKS = f"({HAS_MISSING_VALUE} OR {HAS_NEGATIVE_VALUE} OR {HAS_ZERO_MISMATCH} OR {HAS_INVALID_COUNTRY})"

RETAILER_LOOKUP = "(SELECT market, retailer_id, retailer_name AS listed, key_suffixes FROM retailer_lookup)"
HAS_INVALID_RETAILER = "(retailer_name IS DISTINCT FROM listed)"
STORE_KEY = "country_code || '_' || retailer_id || '_' || retailer_store_id"
HAS_INVALID_STORE_KEY = f"((sales_store_key_reference = {STORE_KEY}) IS NOT TRUE)"
PRODUCT_KEY = (
    "country_code || '_' || retailer_id || '_' || mfgr_name || '_' || retailer_prod_id"
)
HAS_INVALID_PRODUCT_KEY = f"((sales_prod_key_reference = {PRODUCT_KEY}) IS NOT TRUE)"


def check_enabled_expr(check_name: str) -> str:
    return f"market IN (SELECT market FROM {FIRST_SHEET_ROWS} WHERE lower({check_name}) = 'yes')"


def join_retailer_lookup(relation: str) -> str:
    return f"(SELECT * FROM {relation} LEFT JOIN {RETAILER_LOOKUP} USING (market, retailer_id))"


def select_violations(
    error_type: str, columns_expr: str, relation: str, condition: str
) -> str:
    """Build a query for violation records; ``columns_expr`` is a SQL expression."""
    return f"""
    SELECT transaction_key AS record_id, country, sales_date, '{error_type}' AS error_type,
        {columns_expr} AS "columns", pos_sales_amt AS sales_amount, pos_unit_sales_qty AS sales_quantity,
        store_key, mfgr_name AS manufacturer_name, prod_key AS product_key, retailer_name,
        retailer_id, sales_store_key_reference AS sales_store_key, country_code, retailer_store_id
    FROM {relation} WHERE {condition}
    """


def parse_number_expr(text: str) -> str:
    number = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    is_numeric = f"regexp_full_match({text}, ' *{NUMBER} *')"
    return f"(CASE WHEN {is_numeric} AND isfinite({number}) THEN {number} END)"


def parse_timestamp_expr(text: str) -> str:
    time_pattern = "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    return f"""(CASE
        WHEN contains({text}, '0000') THEN NULL
        WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{time_pattern}')
            THEN try_cast({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            THEN try_strptime({text}, '%m/%d/%Y')
    END)"""


def infer_type_expr(text: str) -> str:
    return f"""(CASE
        WHEN {text} IS NULL THEN 'null'
        WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN 'integer'
        WHEN regexp_full_match({text}, '{NUMBER}') THEN 'decimal'
        WHEN lower({text}) IN ('true', 'false') THEN 'boolean'
        WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'date'
        ELSE 'text'
    END)"""


def select_calendar_bins(relation: str, entity_key: str) -> str:
    """Build a query for row counts per series and bin, using a date spine to include empty bins."""
    return f"""(
    WITH days AS (
        SELECT market, {entity_key} AS entity, sales_date, count(*) AS n FROM {relation}
        WHERE {entity_key} IS NOT NULL AND sales_date IS NOT NULL GROUP BY ALL
    ), spans AS (
        SELECT market, entity, min(sales_date) AS opened, max(sales_date) - min(sales_date) AS span
        FROM days GROUP BY ALL
    ), calendar AS (
        SELECT market, entity, opened, opened + unnest(range(span + 1))::INT AS sales_date
        FROM spans
    ), grains(grain, unit, width) AS (
        VALUES ('Half-Week', 'day', INTERVAL 2 DAY), ('Week', 'week', INTERVAL 7 DAY),
            ('Month', 'month', INTERVAL 1 MONTH), ('Quarter', 'quarter', INTERVAL 3 MONTH),
            ('Year', 'year', INTERVAL 1 YEAR)
    )
    SELECT market, entity, grain, width,
        CASE WHEN grain = 'Half-Week' THEN sales_date - ((sales_date - opened) % 2)::INT
            ELSE date_trunc(unit, sales_date)::DATE END AS bin_start,
        coalesce(sum(n), 0)::BIGINT AS row_count
    FROM calendar LEFT JOIN days USING (market, entity, sales_date), grains
    GROUP BY ALL
    )"""


def gaps(relation: str, entity_key: str, kind: str) -> str:
    return f"""
    SELECT country, entity AS {kind}_name, grain AS missing_period,
        CASE WHEN grain = 'Half-Week' THEN bin_start ELSE (bin_start + width)::DATE - 1 END
            AS period_start_date,
        (bin_start + width + width)::DATE - 1 AS period_end_date,
        period_end_date - period_start_date + 1 AS days_missing,
        'Missing {kind.title()} Error' AS error_type, '{kind}_name' AS "columns"
    FROM {select_calendar_bins(relation, entity_key)} JOIN market_profiles USING (market)
    WHERE row_count = 0
    """


def drops(relation: str, entity_key: str) -> str:
    """Build a query for sales more than 90% below the entity's previous monthly average.

    Amounts are scaled by 1e9 to integers so the threshold comparison is exact.
    """
    return f"""(
    WITH sales AS (
        SELECT *, {MONTH} AS month, replace(pos_sales_amt::VARCHAR, '.', '')::HUGEINT AS units
        FROM {relation} WHERE {entity_key} IS NOT NULL AND sales_date IS NOT NULL
    ), months AS (
        SELECT market, {entity_key}, month,
            lag(sum(units)) OVER series AS total, lag(count(units)) OVER series AS n
        FROM sales GROUP BY market, {entity_key}, month
        WINDOW series AS (PARTITION BY market, {entity_key} ORDER BY month)
    )
    SELECT sales.*, (month + INTERVAL 1 MONTH)::DATE AS next_month, pos_sales_amt AS sales_amount,
        total::DOUBLE / n / 1e9 AS previous_average_sale,
        (total - units * n)::DOUBLE / total::DOUBLE * 100 AS drop_percentage
    FROM sales JOIN months USING (market, {entity_key}, month)
    WHERE total <> 0 AND (total - units * n) * sign(total) * 10 > abs(total) * 9
    )"""


def select_dormant(relation: str, entity_key: str) -> str:
    return f"""(
    SELECT * FROM {drops(relation, entity_key)} d
    WHERE EXISTS (
        SELECT 1 FROM {relation} z
        WHERE z.market = d.market AND z.prod_key IS NOT DISTINCT FROM d.prod_key
            AND z.pos_sales_amt = 0 AND date_trunc('month', z.sales_date)::DATE = d.next_month
    )
    QUALIFY row_number() OVER (PARTITION BY market, {entity_key} ORDER BY sales_date, sales_amount) = 1
    )"""
