"""DuckDB SQL equivalents of the jobs in ``logs``, assuming an empty output location."""

from __future__ import annotations

from tillwatch.jobs.keys_sql import (
    select_product_key_violations,
    select_retailer_violations,
    select_store_key_violations,
)
from tillwatch.jobs.rows_sql import NUMERIC_COLUMN_CHECK
from tillwatch.jobs.shared_sql import (
    ENABLED_COLUMN_RULES,
    CONTROL_CHARACTER,
    FEED_COLUMNS,
    FEEDS,
    FIRST_SHEET_ROWS,
    IN_TREND_WINDOW,
    MONTH,
    IS_LATE_OR_UNDATED,
    PROFILED_ROWS,
    READY_MARKETS,
    INCREMENTAL_ROWS,
    TODAY,
    select_calendar_bins,
    select_dormant,
    gaps,
    infer_type_expr,
    parse_number_expr,
    select_violations,
    check_enabled_expr,
    parse_timestamp_expr,
)


def _filter_enabled_markets(rows: str, switch: str) -> str:
    return f"(SELECT * FROM {rows} WHERE {check_enabled_expr(switch)})"


TABLE_SUMMARY = f"""
WITH totals AS (
    SELECT market, count(*) AS n, sum(pos_sales_amt) AS amount, sum(pos_unit_sales_qty) AS quantity
    FROM {INCREMENTAL_ROWS} GROUP BY ALL
), refreshes AS (
    SELECT market, feed AS table_id, max(bq_update_timestamp) AS refreshed FROM {FEEDS} GROUP BY ALL
), absent AS (
    SELECT market, string_agg(DISTINCT name, ', ' ORDER BY name) AS names
    FROM (SELECT market, unnest(expected_columns) AS name FROM market_profiles)
    WHERE name NOT IN (SELECT column_name FROM {FEED_COLUMNS}) GROUP BY ALL
)
SELECT country,
    if(lower(check_all_columns_exist) = 'yes', coalesce(names, ''), NULL) AS missing_columns,
    if(lower(get_total_rows) = 'yes', coalesce(n, 0), NULL) AS number_of_rows,
    if(lower(get_total_columns) = 'yes', (SELECT count(*) - 1 FROM {FEED_COLUMNS}), NULL)::INT
        AS number_of_columns,
    if(lower(get_total_sales) = 'yes', coalesce(amount, 0), NULL) AS total_sales_amount,
    if(lower(get_total_quantity) = 'yes', coalesce(quantity, 0), NULL) AS total_unit_sales_quantity,
    if(lower(sheet.check_last_refresh) = 'yes', refreshed, NULL) AS check_last_refresh
FROM {READY_MARKETS} LEFT JOIN {FIRST_SHEET_ROWS} sheet USING (market)
    LEFT JOIN totals USING (market) LEFT JOIN absent USING (market)
    LEFT JOIN refreshes USING (market, table_id)
"""

# Each check queries ``cells`` and returns the ID and failing columns of each invalid row.
_ALL_BLAMED = "string_agg(column_name, ', ' ORDER BY place)"
_CELL_CHECKS = {
    "Null Value Error": f"""
        SELECT id, {_ALL_BLAMED} FROM cells
        WHERE check_name = 'null_check' AND absent GROUP BY id""",
    "NaN Value Error": f"""
        SELECT id, {_ALL_BLAMED} FROM cells
        WHERE check_name = 'nan_check' AND absent GROUP BY id""",
    "Non-display Characters": f"""
        SELECT id, {_ALL_BLAMED} FROM cells
        WHERE check_name = 'bad_character_check' AND regexp_matches(cell, {CONTROL_CHARACTER})
        GROUP BY id""",
    "Duplicate Value error": f"""
        SELECT id, {_ALL_BLAMED} FROM cells WHERE check_name = 'duplicate_check' GROUP BY id, market
        QUALIFY count(*) OVER (
            PARTITION BY market, list(if(number = 0, '0', cell) ORDER BY place)
        ) > 1""",
    "Negative Values": f"""
        SELECT id, column_name FROM cells
        WHERE check_name = 'check_negatives' AND {parse_number_expr("cell")} < 0""",
    "Sales & Quantity Mismatch error": f"""
        SELECT id, {_ALL_BLAMED} FROM cells
        WHERE check_name = 'sales_mismatch' AND place <= 2 AND NOT absent GROUP BY id
        HAVING count(number) = 2 AND count(*) FILTER (number = 0) = 1""",
    "Data Type Mismatch error": """
        SELECT id, column_name FROM (
            SELECT *, count(*) OVER (PARTITION BY market, column_name, kind) AS n
            FROM cells WHERE check_name = 'check_odd_data_types'
        ) QUALIFY kind <> first(kind) OVER (
            PARTITION BY market, column_name ORDER BY n DESC, kind
        )""",
    "Country Code Invalid error": """
        SELECT id, column_name FROM cells
        WHERE check_name = 'country_code_check' AND place = 1 AND cell IS DISTINCT FROM market""",
    "Invalid Date error": f"""
        SELECT id, column_name FROM cells
        WHERE check_name = 'invalid_date_check' AND place = 1 AND if(
            column_type LIKE 'TIMESTAMP%',
            make_timestamp(epoch_us(try_cast(cell AS TIMESTAMPTZ))), {parse_timestamp_expr("cell")}
        ) > {TODAY}""",
}
_NEED_OTHER_ROWS = ("Duplicate Value error", "Data Type Mismatch error")


def _select_cell_findings(rows: str, leave_out: tuple[str, ...] = ()) -> str:
    join_template = "numbered JOIN ({}) failing(id, blamed) USING (id)"
    findings_sql = "UNION ALL".join(
        select_violations(error_type, "blamed", join_template.format(check_sql), "true")
        for error_type, check_sql in _CELL_CHECKS.items()
        if error_type not in leave_out
    )
    return f"""
    WITH numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS id, * FROM {rows}
    ), chosen AS (
        SELECT market, check_name, column_name, column_type,
            row_number() OVER (PARTITION BY market, check_name ORDER BY min(sheet_row)) AS place
        FROM {ENABLED_COLUMN_RULES} JOIN {FEED_COLUMNS} USING (column_name)
        GROUP BY market, check_name, column_name, column_type
    ), texts AS (
        SELECT id, owner AS market, column_name, cell
        FROM (SELECT id, market AS owner, COLUMNS(* EXCLUDE (id))::VARCHAR FROM numbered)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id, owner))))
    ), cells AS MATERIALIZED (
        SELECT *,
            if(regexp_matches(column_type, 'INT|DECIMAL|DOUBLE'), try_cast(cell AS DOUBLE), NULL)
                AS number,
            cell IS NULL OR coalesce(isnan(number), false) AS absent,
            if(column_type = 'VARCHAR' OR cell IS NULL, {infer_type_expr("cell")}, 'value') AS kind
        FROM texts JOIN chosen USING (market, column_name)
    )
    SELECT * FROM ({findings_sql})
    """


ROW_VIOLATION_LOG = f"""
{_select_cell_findings(INCREMENTAL_ROWS)}
UNION ALL BY NAME
SELECT * FROM ({NUMERIC_COLUMN_CHECK}) SEMI JOIN {READY_MARKETS} USING (country)
"""


def key_findings(rows: str) -> str:
    return f"""
    {select_retailer_violations(_filter_enabled_markets(rows, "check_retailer_key"))}
    UNION ALL {select_store_key_violations(_filter_enabled_markets(rows, "check_store_key"))}
    UNION ALL {select_product_key_violations(_filter_enabled_markets(rows, "check_product_key"))}
    """


KEY_VIOLATION_LOG = key_findings(INCREMENTAL_ROWS)

_UNREACHED = f"(SELECT * FROM {FEEDS} JOIN {READY_MARKETS} USING (market) WHERE {IS_LATE_OR_UNDATED})"

LATE_VIOLATION_LOG = f"""
{_select_cell_findings(_UNREACHED, leave_out=_NEED_OTHER_ROWS)} UNION ALL {key_findings(_UNREACHED)}
"""

FINDINGS_DIGEST = f"""
SELECT country, retailer_id, error_type, "columns", count(*) AS findings,
    coalesce(sum(abs(sales_amount)), 0) AS amount_affected,
    min(sales_date) AS first_date, max(sales_date) AS last_date
FROM (({ROW_VIOLATION_LOG}) UNION ALL BY NAME ({KEY_VIOLATION_LOG}))
GROUP BY ALL
"""


def _select_gap_log(kind: str, entity: str) -> str:
    """Build a query that merges in new gaps, recursively extending stored gaps they adjoin."""
    series_key = f"country, {kind}_name, missing_period"
    return f"""
    WITH RECURSIVE found AS ({gaps(_filter_enabled_markets(INCREMENTAL_ROWS, f"check_missing_{kind}"), entity, kind)}),
    unknown AS MATERIALIZED (
        SELECT * FROM found g WHERE NOT EXISTS (
            SELECT 1 FROM {kind}_gap_history h
            WHERE h.country = g.country AND h.{kind}_name = g.{kind}_name
                AND h.missing_period = g.missing_period
                AND g.period_start_date BETWEEN h.period_start_date AND h.period_end_date
                AND g.period_end_date BETWEEN h.period_start_date AND h.period_end_date
        )
    ), steps AS (
        SELECT {series_key}, period_start_date AS period_end_date, period_end_date AS new_end
        FROM unknown
    ), walked AS (
        SELECT {series_key}, period_start_date, period_end_date, days_missing, error_type,
            error_columns AS "columns"
        FROM {kind}_gap_history
        UNION
        SELECT {series_key}, period_start_date, new_end, days_missing, error_type, "columns"
        FROM walked JOIN steps USING ({series_key}, period_end_date)
    )
    SELECT * FROM walked ANTI JOIN steps USING ({series_key}, period_end_date)
    UNION
    SELECT * FROM unknown
    ANTI JOIN (SELECT {series_key}, period_end_date AS period_start_date FROM walked)
    USING ({series_key}, period_start_date)
    """


MISSING_RETAILER_LOG = _select_gap_log("retailer", "retailer_name")

MISSING_PRODUCT_LOG = _select_gap_log("product", "prod_key")

_CALENDAR_SERIES = "entity_kind, country, entity, missing_period"


def _bin_start_expr(day: str) -> str:
    """Return SQL for the start of the bin containing ``day``, in a gap from ``period_start_date``."""
    unit = "if(missing_period = 'Half-Week', 'day', lower(missing_period))"
    offset_days = (
        f"if(missing_period = 'Half-Week', ({day} - period_start_date) % 2, 0)::INT"
    )
    return f"(date_trunc({unit}, {day})::DATE - {offset_days})"


_CALENDAR_HISTORY = f"""(
    SELECT DISTINCT {_CALENDAR_SERIES}, opens AS period_start_date, closes AS period_end_date
    FROM (
        SELECT *, {_bin_start_expr("period_start_date")} AS opens,
            if(missing_period = 'Half-Week', period_end_date - 2, {_bin_start_expr("period_end_date")} - 1)
                AS closes
        FROM (
            SELECT 'retailer' AS entity_kind, retailer_name AS entity, * FROM retailer_gap_history
            UNION ALL BY NAME
            SELECT 'product' AS entity_kind, product_name AS entity, * FROM product_gap_history
        )
    ) WHERE closes >= opens
)"""

_CALENDAR_GAPS = "UNION ALL".join(
    f"""
    SELECT '{kind}' AS entity_kind, country, entity, grain AS missing_period,
        bin_start AS period_start_date, (bin_start + width)::DATE - 1 AS period_end_date
    FROM {select_calendar_bins(_filter_enabled_markets(INCREMENTAL_ROWS, f"check_missing_{kind}"), entity)}
    JOIN market_profiles USING (market) WHERE row_count = 0
    """ for kind, entity in {"retailer": "retailer_name", "product": "prod_key"}.items()
)

CALENDAR_GAP_LOG = f"""
WITH RECURSIVE history AS MATERIALIZED {_CALENDAR_HISTORY},
unknown AS MATERIALIZED (
    SELECT * FROM ({_CALENDAR_GAPS}) g WHERE NOT EXISTS (
        SELECT 1 FROM history h
        WHERE h.entity_kind = g.entity_kind AND h.country = g.country AND h.entity = g.entity
            AND h.missing_period = g.missing_period
            AND h.period_start_date <= g.period_start_date
            AND g.period_end_date <= h.period_end_date
    )
), steps AS (
    SELECT {_CALENDAR_SERIES}, period_start_date - 1 AS period_end_date, period_end_date AS new_end
    FROM unknown
), walked AS (
    SELECT * FROM history
    UNION
    SELECT {_CALENDAR_SERIES}, period_start_date, new_end
    FROM walked JOIN steps USING ({_CALENDAR_SERIES}, period_end_date)
)
SELECT *, period_end_date - period_start_date + 1 AS days_missing FROM (
    SELECT * FROM walked ANTI JOIN steps USING ({_CALENDAR_SERIES}, period_end_date)
    UNION
    SELECT * FROM unknown
    ANTI JOIN (SELECT {_CALENDAR_SERIES}, period_end_date + 1 AS period_start_date FROM walked)
    USING ({_CALENDAR_SERIES}, period_start_date)
)
"""

GAP_HISTORY_RECHECK = f"""
WITH days AS (
    SELECT *, period_start_date + unnest(range(period_end_date - period_start_date + 1))::INT
        AS sales_date
    FROM {_CALENDAR_HISTORY}
), sold AS (
    SELECT unnest(['retailer', 'product']) AS entity_kind, country, market, sales_date,
        unnest([retailer_name, prod_key]) AS entity, pos_sales_amt
    FROM {PROFILED_ROWS}
)
SELECT {_CALENDAR_SERIES}, period_start_date, period_end_date,
    count(DISTINCT {_bin_start_expr("sales_date")}) AS periods,
    count(DISTINCT {_bin_start_expr("sales_date")}) FILTER (market IS NOT NULL) AS filled_periods,
    CASE filled_periods WHEN 0 THEN 'open' WHEN periods THEN 'filled' ELSE 'partly filled' END
        AS status,
    count(market) AS row_count, coalesce(sum(pos_sales_amt), 0) AS total_sales
FROM days LEFT JOIN sold USING (entity_kind, country, entity, sales_date)
GROUP BY {_CALENDAR_SERIES}, period_start_date, period_end_date
"""

MONTHLY_TOTALS = f"""
SELECT {MONTH} AS month, sum(pos_sales_amt) AS total_sales,
    sum(pos_unit_sales_qty) AS total_quantity, country
FROM {_filter_enabled_markets(PROFILED_ROWS, "check_month_on_month_growth")}
WHERE {IN_TREND_WINDOW} AND market IN (SELECT market FROM {READY_MARKETS})
GROUP BY ALL
"""

_DROP = """
    sales_date, strftime(sales_date, '%Y-%m') AS year_month, sales_amount, previous_average_sale,
    drop_percentage
"""

DORMANT_STORES = f"""
SELECT country, retailer_store_id, {_DROP}
FROM {select_dormant(_filter_enabled_markets(INCREMENTAL_ROWS, "check_dormant_store"), "retailer_store_id")}
"""

DORMANT_PRODUCTS = f"""
SELECT country, prod_key AS product_key, {_DROP}
FROM {select_dormant(_filter_enabled_markets(INCREMENTAL_ROWS, "check_dormant_product"), "prod_key")}
"""
