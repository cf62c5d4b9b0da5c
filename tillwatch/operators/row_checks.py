"""Row-level and cell-level data quality checks.

Most functions here only define checks. ``findings.apply_checks`` runs any combination in one pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    equal_null,
    isnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StructField, StructType

from tillwatch.functions import values
from tillwatch.functions.dates import DATE_FORMATS, is_after, parse_datetime
from tillwatch.functions.logic import NAME_SEPARATOR, all_not_null, lookup_literal_map
from tillwatch.functions.markets import in_markets
from tillwatch.operators.duplicates import duplicate_rows
from tillwatch.operators.findings import Check, apply_checks
from tillwatch.operators.joins import lookup_join
from tillwatch.runtime import collect_small
from tillwatch.sources.schemas import TEXT, TEXT_ARRAY

# Error types reported by the row checks.
NULL_ERROR = "Null Value Error"
NAN_ERROR = "NaN Value Error"
DUPLICATE_ERROR = "Duplicate Value error"
CONTROL_CHARACTER_ERROR = "Non-display Characters"
NEGATIVE_ERROR = "Negative Values"
MISMATCH_ERROR = "Sales & Quantity Mismatch error"
ODD_TYPE_ERROR = "Data Type Mismatch error"
NOT_NUMERIC_ERROR = "Column not Numeric"
MISSING_COLUMN_ERROR = "Missing Column"
COUNTRY_ERROR = "Country Code Invalid error"
FUTURE_DATE_ERROR = "Invalid Date error"

# Join keys used to confirm a finding against the run's input rows.
CONFIRMATION_KEY = (
    "sales_date",
    "pos_sales_amt",
    "pos_unit_sales_qty",
    "store_key",
    "mfgr_name",
    "prod_key",
    "retailer_name",
    "sales_store_key_reference",
    "country_code",
)

# Maps each market code to the columns to check.
ColumnsByMarket = Mapping[str, Sequence[str]]


def nulls(
    schema: StructType, columns: Sequence[str], strict: bool = False
) -> list[Check]:
    """Flag each row with a null or NaN in any of the columns. If ``strict``, flag only nulls."""
    predicate = (lambda field: isnull(field.name)) if strict else values.is_missing
    return [Check(NULL_ERROR, {name: predicate(schema[name]) for name in columns})]


def nans(
    schema: StructType, columns: Sequence[str], strict: bool = False
) -> list[Check]:
    """Flag each row with a NaN or null in any of the columns. If ``strict``, flag only NaNs."""
    predicate = values.is_nan if strict else values.is_missing
    return [Check(NAN_ERROR, {name: predicate(schema[name]) for name in columns})]


def control_characters(schema: StructType, columns: Sequence[str]) -> list[Check]:
    """Flag each row with a non-printable character in any of the columns."""
    failures = {name: values.has_control_character(schema[name]) for name in columns}
    return [Check(CONTROL_CHARACTER_ERROR, failures)]


def negatives(schema: StructType, columns: Sequence[str]) -> list[Check]:
    """Flag each cell that contains a finite negative number."""
    return [
        Check.on(NEGATIVE_ERROR, values.is_negative(schema[name]), [name])
        for name in columns
    ]


def zero_mismatch(schema: StructType, columns: Sequence[str]) -> list[Check]:
    """Flag each row where exactly one of the first two ``columns`` is zero."""
    if len(columns) < 2:
        return []
    is_mismatch = values.exactly_one_is_zero(schema[columns[0]], schema[columns[1]])
    return [Check.on(MISMATCH_ERROR, is_mismatch, columns[:2])]


def wrong_country(schema: StructType, columns: Sequence[str]) -> list[Check]:
    """Flag each row where the first of ``columns`` is missing or differs from the market code."""
    checks = []
    for name in columns[:1]:
        code = col(name) if name in schema.names else lit(None)
        checks.append(
            Check.on(COUNTRY_ERROR, ~equal_null(code.cast("string"), "market"), [name])
        )
    return checks


def future_dates(
    schema: StructType,
    columns: Sequence[str],
    now: datetime | None,
    formats: Sequence[str] = DATE_FORMATS,
) -> list[Check]:
    """Flag each row where the first of ``columns`` is strictly after ``now``; see ``is_after``."""
    return [
        Check.on(FUTURE_DATE_ERROR, is_after(schema[name], now, formats), [name])
        for name in columns[:1]
    ]


def non_numeric(schema: StructType) -> list[str]:
    """Return the columns whose schema type is neither numeric nor boolean, regardless of values."""
    numeric_types = (NumericType, BooleanType)
    return [
        field.name for field in schema if not isinstance(field.dataType, numeric_types)
    ]


def build_non_numeric_findings(
    enabled_df: DataFrame, non_numeric_cols: Column
) -> DataFrame:
    """Build one finding per ``country`` and enabled ``column_name`` in ``non_numeric_cols``.

    These findings are column-level, so they have no row context and no sales data is read.
    """
    return enabled_df.filter(
        array_contains(non_numeric_cols, col("column_name"))
    ).select(
        "country",
        lit(NOT_NUMERIC_ERROR).alias("error_type"),
        col("column_name").alias("columns"),
    )


def markets_by_column(columns: ColumnsByMarket) -> dict[str, list[str]]:
    """Map each checked column to the markets that check it."""
    markets: dict[str, list[str]] = {}
    for market, names in columns.items():
        for name in names:
            markets.setdefault(name, []).append(market)
    return markets


def duplicate_findings(rows: DataFrame, keys: ColumnsByMarket) -> DataFrame:
    """Return a finding for every row with a duplicate key within its market.

    Markets with different key columns share a single shuffle: columns outside a market's key are
    masked with null for that market's rows.
    """
    keys = {market: names for market, names in keys.items() if names}
    if not keys:
        return apply_checks(rows, [])
    column_markets = markets_by_column(keys)
    common_keys = [
        name for name, markets in column_markets.items() if len(markets) == len(keys)
    ]
    masked_keys = {
        f"_key_{name}": when(in_markets(markets), col(name))
        for name, markets in column_markets.items()
        if name not in common_keys
    }
    keyed_df = rows.filter(in_markets(keys)).withColumns(masked_keys)
    composite_key = list(dict.fromkeys(["market", *common_keys, *masked_keys]))
    duplicates = duplicate_rows(keyed_df, composite_key).drop(*masked_keys)
    key_names = lookup_literal_map(
        "market", {code: NAME_SEPARATOR.join(names) for code, names in keys.items()}
    )
    return duplicates.withColumns(
        {"error_type": lit(DUPLICATE_ERROR), "columns": key_names}
    )


def type_mismatch_checks(rows: DataFrame, columns: Sequence[str]) -> list[Check]:
    """Flag each cell whose value type is not the most frequent one for its column and market.

    Null counts as a type, and ties are broken alphabetically. Types are counted eagerly, in a
    single pass that collects a few counts per market and column.
    """
    if not columns:
        return []
    value_types = array(*[values.value_kind(rows.schema[name]) for name in columns])
    type_counts = (
        rows.select("market", posexplode(value_types).alias("place", "kind"))
        .groupBy("market", "place", "kind")
        .agg(count("*").alias("cells"))
    )
    dominant_types: dict[tuple[str, str], str] = {}
    for row in sorted(
        collect_small(type_counts, "kinds of cell"), key=lambda r: (-r.cells, r.kind)
    ):
        dominant_types.setdefault((row.market, columns[row.place]), row.kind)

    markets_by_column_type = defaultdict(list)
    for (market, name), value_type in dominant_types.items():
        markets_by_column_type[name, value_type].append(market)
    return [
        Check(
            ODD_TYPE_ERROR, {name: ~values.is_of_kind(rows.schema[name], value_type)}
        ).only_in(markets)
        for (name, value_type), markets in sorted(markets_by_column_type.items())
    ]


def confirm_findings(
    findings: DataFrame, rows: DataFrame, keys: Sequence[str] = CONFIRMATION_KEY
) -> DataFrame:
    """Keep findings that match an input row on all join keys. Null keys never match."""
    distinct_keys_df = rows.filter(all_not_null(*keys)).select(*keys).distinct()
    return lookup_join(findings, distinct_keys_df, keys, "left_semi")


def count_control_characters(
    rows: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, ``column_name`` and ``char_count`` per cell with control characters."""
    string_cols = [name for name in columns if values.is_text(rows.schema[name])]
    cells = posexplode(array(*string_cols).cast(TEXT_ARRAY)).alias("_place", "_cell")
    char_count = values.control_character_count(StructField("_cell", TEXT))
    # Searching the concatenated row once filters out valid rows faster than searching each column.
    return (
        rows.filter(~values.is_displayable(concat_ws("", *string_cols)))
        .select(*keep_cols, cells)
        .select(
            *keep_cols,
            lit(string_cols).cast(TEXT_ARRAY)[col("_place")].alias("column_name"),
            char_count.alias("char_count"),
        )
        .filter("char_count > 0")
    )


def sanitize_numbers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the columns with sanitized numeric values; see ``values.safe_number``."""
    return rows.withColumns(
        {name: values.safe_number(rows.schema[name]) for name in columns}
    )


def find_unparseable_dates(
    rows: DataFrame,
    column: str,
    group_cols: Sequence[str],
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Return each unparseable date string as ``raw_value``, with its ``row_count`` per group.

    Dates have low cardinality, so aggregate first and parse each distinct string once per group.
    """
    value_counts = (
        rows.filter(all_not_null(column))
        .groupBy(*group_cols, col(column).alias("raw_value"))
        .agg(count("*").alias("row_count"))
    )
    # Referencing the count prevents predicate pushdown from moving the parse below the aggregation.
    guarded_value = when(col("row_count") > 0, col("raw_value"))
    return value_counts.filter(parse_datetime(guarded_value, formats).isNull())
