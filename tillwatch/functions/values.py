"""Predicates and conversions for individual column values.

What counts as missing, negative or zero depends on a column's type, so most functions take the
column's ``StructField``. None of them raise on malformed data, whether or not ANSI mode is enabled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    is_variant_null,
    isnan,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    schema_of_variant,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Non-printable characters: the C0 controls, DEL and the C1 controls.
CONTROL_CHARACTER = r"[\x00-\x1F\x7F-\x9F]"

# Text without control characters. Matching runs of printable ASCII is twice as fast as searching
# for a control character.
DISPLAYABLE_TEXT = r"(?>[ -~]*)(?:[^\x00-\x9F][ -~]*)*+"

# An optional sign, ASCII digits with at most one decimal point, and an optional exponent.
NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Patterns for inferring the type of a string value. The first full match takes precedence.
TEXT_TYPE_PATTERNS = {
    "integer": r"[+-]?[0-9]++",
    "decimal": NUMBER,
    "boolean": r"(?i:true|false)",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Fixed memory overhead per value, excluding its content.
_BYTES_PER_CELL = 16


def is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (FloatType, DoubleType))


def is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType))


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size in bytes. Nested values are sized by their string form."""
    length_exprs = [
        f"nvl(octet_length(string(`{field.name}`)), 0)"
        for field in schema
        if is_text(field) or is_nested(field) or isinstance(field.dataType, BinaryType)
    ]
    return expr(" + ".join([f"{_BYTES_PER_CELL * len(schema)}L", *length_exprs]))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Spark's ``lower`` takes seconds to load case tables in every new JVM."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return true where the pattern matches the entire string.

    Unlike anchoring with ``$``, this does not ignore a trailing newline.
    """
    return text.rlike(rf"\A(?:{pattern})\z")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a string as a finite double, ignoring surrounding spaces; return null if invalid.

    A plain cast is too lenient: it also accepts ``NaN``, ``1d`` and tab-padded strings.
    """
    return when(
        is_full_match(text, f" *+{NUMBER} *+"), finite_or_null(text.try_cast("double"))
    )


def nan_to_null(field: StructField) -> Column:
    """Replace floating-point NaN with null."""
    value = col(field.name)
    return when(~isnan(value), value) if is_floating(field) else value


def is_nan(field: StructField) -> Column:
    return isnan(field.name) if is_floating(field) else lit(False)


def is_missing(field: StructField) -> Column:
    """Return true for null and floating-point NaN, but not for empty strings, zero or infinity."""
    is_null = isnull(field.name)
    return is_null | isnan(field.name) if is_floating(field) else is_null


def is_negative(field: StructField) -> Column:
    """Return true for finite negative numbers, including those stored as strings."""
    value = col(field.name)
    if is_text(field):
        # Checking for a minus sign first short-circuits the regex for nearly every row.
        return value.contains("-") & (parse_number(value) < 0)
    if is_floating(field):
        return (value < 0) & (value > -math.inf)
    return value < 0 if is_numeric(field) else lit(False)


def exactly_one_is_zero(first: StructField, second: StructField) -> Column:
    """Return true where exactly one of two numeric columns is zero. Missing values never match."""
    if not (is_numeric(first) and is_numeric(second)):
        return lit(False)
    return (nan_to_null(first) == 0) != (nan_to_null(second) == 0)


def safe_number(field: StructField) -> Column:
    """Coerce a column to a number that is safe for arithmetic.

    Missing and infinite values become zero. Strings are parsed as doubles, or null if unparseable.
    """
    value = col(field.name)
    if is_text(field):
        return when(value.isNull(), 0.0).otherwise(parse_number(value))
    if not is_numeric(field):
        raise TypeError(
            f"{field.name} holds {field.dataType.simpleString()}, not numbers or text"
        )
    return coalesce(
        finite_or_null(value) if is_floating(field) else value,
        lit(0).cast(field.dataType),
    )


def is_displayable(text: Column) -> Column:
    return is_full_match(text, DISPLAYABLE_TEXT)


def has_control_character(field: StructField) -> Column:
    return ~is_displayable(col(field.name)) if is_text(field) else lit(False)


def control_character_count(field: StructField) -> Column:
    """Count the control characters in a value, returning zero for nulls and non-string columns."""
    if not is_text(field):
        return lit(0)
    return coalesce(regexp_count(field.name, lit(CONTROL_CHARACTER)), lit(0))


def value_kind(field: StructField) -> Column:
    """Infer a value's type: ``null``, a key of ``TEXT_TYPE_PATTERNS`` or ``text``.

    Variants report their underlying type. Other non-string columns yield ``null`` or ``value``.
    """
    value = col(field.name)
    kind = when(value.isNull(), "null")
    if isinstance(field.dataType, VariantType):
        type_name = regexp_extract(schema_of_variant(value), "^[A-Z_]+", 0)
        return kind.when(is_variant_null(value), "null").otherwise(lower(type_name))
    if not is_text(field):
        return kind.otherwise("value")
    for name, pattern in TEXT_TYPE_PATTERNS.items():
        kind = kind.when(is_full_match(value, pattern), name)
    return kind.otherwise("text")


def is_of_kind(field: StructField, kind: str) -> Column:
    """Return true where ``value_kind`` equals ``kind``, using a single regex match for strings."""
    if kind == "null" or not is_text(field):
        return value_kind(field) == kind
    patterns = {**TEXT_TYPE_PATTERNS, "text": "(?s:.*)"}
    preceding_kinds = list(patterns)[: list(patterns).index(kind)]
    lookaheads = "".join(rf"(?!(?:{patterns[name]})\z)" for name in preceding_kinds)
    return isnotnull(field.name) & is_full_match(
        col(field.name), lookaheads + patterns[kind]
    )


def content_hash(columns: Iterable[str]) -> Column:
    """Compute a deterministic hash of the columns that is stable across runs and sessions.

    Spark's hash functions skip nulls, so the columns are serialized to JSON, where the field names
    distinguish which ones are null.
    """
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return xxhash64(to_json(struct(*columns), options))
