"""DuckDB SQL equivalents of the jobs in ``rows``."""

from __future__ import annotations

from tillwatch.jobs.shared_sql import (
    ENABLED_COLUMN_RULES,
    CONTROL_CHARACTER,
    FEED_COLUMNS,
    FEEDS,
    HAS_ZERO_MISMATCH,
    PROFILED_ROWS,
    INCREMENTAL_ROWS,
    TODAY,
    HAS_INVALID_COUNTRY,
    infer_type_expr,
    parse_number_expr,
    select_violations,
    parse_timestamp_expr,
)


def select_column_violations(error_type: str, **conditions: str) -> str:
    """Build a query returning one record per row matching any condition, with its failing columns."""
    case_exprs = ", ".join(
        f"CASE WHEN {condition.format(column)} THEN '{column}' END"
        for column, condition in conditions.items()
    )
    failing_columns = f"concat_ws(', ', {case_exprs})"
    return select_violations(
        error_type, failing_columns, PROFILED_ROWS, f"{failing_columns} <> ''"
    )


IS_NULL = "{0} IS NULL"
_IS_NULL_OR_NAN = "{0} IS NULL OR isnan({0})"
_HAS_CONTROL_CHARACTER = f"regexp_matches({{0}}, {CONTROL_CHARACTER})"

NULL_CHECK = select_column_violations(
    "Null Value Error",
    retailer_id=IS_NULL,
    prod_key=IS_NULL,
    store_key=IS_NULL,
    sales_date=IS_NULL,
    discount=_IS_NULL_OR_NAN,
    pos_sales_amt=IS_NULL,
    mfgr_name=IS_NULL,
)

NAN_CHECK = select_column_violations(
    "NaN Value Error",
    discount=_IS_NULL_OR_NAN,
    pos_sales_amt=IS_NULL,
    pos_volume_sales_qty=_IS_NULL_OR_NAN,
)

CONTROL_CHAR_CHECK = select_column_violations(
    "Non-display Characters",
    retailer_name=_HAS_CONTROL_CHARACTER,
    material_name=_HAS_CONTROL_CHARACTER,
    retailer_store_name=_HAS_CONTROL_CHARACTER,
    promo_description=_HAS_CONTROL_CHARACTER,
    mfgr_name=_HAS_CONTROL_CHARACTER,
)

NEGATIVE_CHECK = "UNION ALL".join(
    select_violations("Negative Values", f"'{column}'", PROFILED_ROWS, condition)
    for column, condition in {
        "discount": "discount < 0 AND isfinite(discount)",
        "pos_unit_sales_qty": "pos_unit_sales_qty < 0",
        "pos_sales_amt": "pos_sales_amt < 0",
        "shelf_price_amt": f"{parse_number_expr('shelf_price_amt')} < 0",
    }.items()
)

ZERO_MISMATCH_CHECK = select_violations(
    "Sales & Quantity Mismatch error",
    "'pos_unit_sales_qty, pos_sales_amt'",
    PROFILED_ROWS,
    HAS_ZERO_MISMATCH,
)

COUNTRY_CODE_CHECK = select_violations(
    "Country Code Invalid error", "'country_code'", PROFILED_ROWS, HAS_INVALID_COUNTRY
)

FUTURE_DATE_CHECK = select_violations(
    "Invalid Date error",
    "'price_start_date'",
    PROFILED_ROWS,
    f"{parse_timestamp_expr('price_start_date')} > {TODAY}",
)

DUPLICATE_CHECK = select_violations(
    "Duplicate Value error",
    "'prod_key, store_key, sales_date, data_grain'",
    f"""(
        SELECT *, count(*) OVER (PARTITION BY market, prod_key, store_key, sales_date, data_grain) n
        FROM {PROFILED_ROWS}
    )""",
    "n > 1",
)

ODD_TYPE_CHECK = "UNION ALL".join(
    select_violations(
        "Data Type Mismatch error",
        f"'{column}'",
        f"""{PROFILED_ROWS} JOIN (
            SELECT market, first(kind ORDER BY n DESC, kind) AS usual
            FROM (SELECT market, {infer_type_expr(column)} AS kind, count(*) AS n FROM {FEEDS} GROUP BY ALL)
            GROUP BY market
        ) USING (market)""",
        f"{infer_type_expr(column)} <> usual",
    )
    for column in ("ean_code", "shelf_price_amt")
)

NUMERIC_COLUMN_CHECK = f"""
SELECT DISTINCT country, 'Column not Numeric' AS error_type, column_name AS "columns"
FROM {ENABLED_COLUMN_RULES} JOIN {FEED_COLUMNS} USING (column_name) JOIN market_profiles USING (market)
WHERE check_name = 'numeric_check' AND regexp_matches(column_type, 'VARCHAR|DATE|TIMESTAMP')
"""

MISMATCH_IN_SLICE = select_violations(
    "Sales & Quantity Mismatch error",
    "'pos_unit_sales_qty, pos_sales_amt'",
    f"""{PROFILED_ROWS} candidates SEMI JOIN {INCREMENTAL_ROWS} run USING (
        market, sales_date, pos_sales_amt, pos_unit_sales_qty, store_key, mfgr_name, prod_key,
        retailer_name, sales_store_key_reference, country_code
    )""",
    HAS_ZERO_MISMATCH,
)

CONTROL_CHAR_COUNT = f"""
SELECT market, transaction_key, column_name,
    len(regexp_extract_all(cell, {CONTROL_CHARACTER}))::INT AS char_count
FROM (
    SELECT market, transaction_key, COLUMNS(* EXCLUDE (market, transaction_key))::VARCHAR
    FROM {FEEDS}
) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (market, transaction_key))))
WHERE regexp_matches(cell, {CONTROL_CHARACTER})
"""

SANITIZE_NUMERIC = f"""
SELECT market, transaction_key,
    coalesce(pos_sales_amt, 0) AS pos_sales_amt,
    coalesce(pos_unit_sales_qty, 0) AS pos_unit_sales_qty,
    if(isfinite(pos_volume_sales_qty), pos_volume_sales_qty, 0) AS pos_volume_sales_qty,
    if(isfinite(discount), discount, 0) AS discount,
    if(shelf_price_amt IS NULL, 0, {parse_number_expr("shelf_price_amt")}) AS shelf_price_amt
FROM {FEEDS}
"""

UNPARSEABLE_DATES = f"""
SELECT market, price_start_date AS raw_value, count(*) AS row_count FROM {FEEDS}
WHERE price_start_date IS NOT NULL AND {parse_timestamp_expr("price_start_date")} IS NULL
GROUP BY ALL
"""
