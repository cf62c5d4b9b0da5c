"""Jobs that run individual row checks on all sales of every market with a profile.

The jobs ending in ``_check`` return violation records; see ``findings.RECORD_FIELDS``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.dates import midnight
from tillwatch.functions.logic import all_not_null
from tillwatch.functions.markets import on_or_after_market_start
from tillwatch.jobs import defaults
from tillwatch.operators import row_checks, rule_sheets
from tillwatch.operators.duplicates import BUSINESS_KEY
from tillwatch.operators.findings import (
    RECORD_SOURCES,
    Check,
    check_rows,
    to_violation_records,
)
from tillwatch.sources.markets import load_checkpoints, load_countries
from tillwatch.sources.schemas import SOURCE_COLUMNS, FEED_SCHEMA
from tillwatch.sources.warehouse import Warehouse


def null_check(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = defaults.REQUIRED_COLUMNS,
) -> DataFrame:
    """Report rows with null or NaN values in required columns, listing the failing columns.

    Each failing row produces a single record. Empty strings and infinite values pass.
    """
    return _run_checks(spark, data_dir, row_checks.nulls(FEED_SCHEMA, columns))


def nan_check(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = defaults.NON_NAN_COLUMNS,
) -> DataFrame:
    """Report rows with NaN or null measures, listing the failing columns.

    Uses the same condition as ``null_check``, but rule sheets configure its columns separately.
    """
    return _run_checks(spark, data_dir, row_checks.nans(FEED_SCHEMA, columns))


def control_char_check(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = defaults.DISPLAY_TEXT_COLUMNS,
) -> DataFrame:
    """Report rows containing control characters, including tabs and line breaks.

    These break exports and make identical-looking strings compare unequal. Non-standard spaces pass.
    """
    return _run_checks(
        spark, data_dir, row_checks.control_characters(FEED_SCHEMA, columns)
    )


def negative_check(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = defaults.NON_NEGATIVE_COLUMNS,
) -> DataFrame:
    """Report negative measures, including numbers stored as strings.

    Each negative value produces its own record. Negative infinity, negative zero and strings that
    are not plain numbers pass.
    """
    return _run_checks(spark, data_dir, row_checks.negatives(FEED_SCHEMA, columns))


def zero_mismatch_check(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = defaults.ZERO_MISMATCH_COLUMNS,
) -> DataFrame:
    """Report rows where exactly one of quantity and amount is zero.

    No tolerance is applied. Rows where both values are zero or either is missing pass.
    """
    return _run_checks(spark, data_dir, row_checks.zero_mismatch(FEED_SCHEMA, columns))


def country_code_check(
    spark: SparkSession, data_dir: str, *, column: str = defaults.COUNTRY_CODE_COLUMN
) -> DataFrame:
    """Report rows whose country code does not exactly match their source market.

    Null codes fail, and matching is case- and whitespace-sensitive.
    """
    return _run_checks(spark, data_dir, row_checks.wrong_country(FEED_SCHEMA, [column]))


def future_date_check(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = defaults.FUTURE_DATE_CHECK_COLUMN,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Report rows with a date or timestamp after the start of ``today`` in UTC.

    Strings are parsed only with ``dates.DATE_FORMATS``. Unparseable strings pass; see
    ``unparseable_dates``.
    """
    return _run_checks(
        spark, data_dir, row_checks.future_dates(FEED_SCHEMA, [column], midnight(today))
    )


def duplicate_check(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = BUSINESS_KEY
) -> DataFrame:
    """Report rows with duplicate keys within a market, across both feeds.

    Every row in a duplicate group is reported, including the first. Key comparison is null-safe.
    """
    warehouse = Warehouse(spark, data_dir)
    countries = load_countries(warehouse.profiles())
    sales_df = warehouse.sales().select(*dict.fromkeys([*RECORD_SOURCES, *columns]))
    findings_df = row_checks.duplicate_findings(
        sales_df, dict.fromkeys(countries, columns)
    )
    return to_violation_records(findings_df, countries)


def odd_type_check(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = defaults.TYPE_CHECK_COLUMNS,
) -> DataFrame:
    """Report values that do not match their column's dominant type, such as text among numbers.

    The dominant type is inferred per market as null, integer, decimal, boolean, date or text.
    """
    warehouse = Warehouse(spark, data_dir)
    sales_df = warehouse.sales()
    countries = load_countries(warehouse.profiles())
    return check_rows(
        sales_df, row_checks.type_mismatch_checks(sales_df, columns), countries
    )


def numeric_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-numeric columns that a market's rules require to be numeric.

    Returns one row per country and column. A string column fails even if all its values are
    numeric, and even if it is a string in only one of the market's feeds.
    """
    warehouse = Warehouse(spark, data_dir)
    enabled_columns_df = rule_sheets.get_enabled_columns(
        warehouse.rule_matrix(), "numeric_check"
    )
    profiled_columns_df = enabled_columns_df.join(warehouse.profiles(), "market")
    non_numeric_columns = warehouse.delivered_names(row_checks.non_numeric)
    return row_checks.build_non_numeric_findings(
        profiled_columns_df, non_numeric_columns
    )


def mismatch_in_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report amount and quantity mismatches confirmed by a matching row since the checkpoint.

    The matching row must have the same date, and here it comes from the same source. A mismatch is
    therefore confirmed if and only if it matches itself, so a filter replaces the join in
    ``row_checks.confirm_findings``.
    """
    warehouse = Warehouse(spark, data_dir)
    in_slice = on_or_after_market_start(load_checkpoints(warehouse.checkpoints()))
    sales_df = warehouse.sales().filter(
        in_slice & all_not_null(*row_checks.CONFIRMATION_KEY)
    )
    checks = row_checks.zero_mismatch(FEED_SCHEMA, defaults.ZERO_MISMATCH_COLUMNS)
    return check_rows(sales_df, checks, load_countries(warehouse.profiles()))


def control_char_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count control characters per cell across all string columns.

    Returns one row per affected cell, with the market and transaction key of its source row.
    """
    sales_df = Warehouse(spark, data_dir).sales()
    id_columns = ["market", "transaction_key"]
    return row_checks.count_control_characters(sales_df, SOURCE_COLUMNS, id_columns)


def sanitize_numeric(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = defaults.MEASURE_COLUMNS,
) -> DataFrame:
    """Convert measures to finite numbers, or null for unparseable strings.

    Returns every row. Missing and infinite values become zero; negative values are preserved.
    """
    sales_df = (
        Warehouse(spark, data_dir).sales().select("market", "transaction_key", *columns)
    )
    return row_checks.sanitize_numbers(sales_df, columns)


def unparseable_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    column: str = defaults.FUTURE_DATE_CHECK_COLUMN,
) -> DataFrame:
    """Count each market's unparseable date strings, which the future date check skips.

    Returns each distinct string once, to show which date formats need to be added for a market.
    """
    return row_checks.find_unparseable_dates(
        Warehouse(spark, data_dir).sales(), column, ["market"]
    )


def _run_checks(
    spark: SparkSession, data_dir: str, checks: Sequence[Check]
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return check_rows(warehouse.sales(), checks, load_countries(warehouse.profiles()))
