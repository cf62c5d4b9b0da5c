"""Convert results to numbers and strings for tools that support only primitive types."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    timestamp_add,
    to_json,
    unix_micros,
)
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tillwatch.functions.logic import NAME_SEPARATOR
from tillwatch.functions.values import is_nested, is_text, parse_number


def flatten_values(df: DataFrame, measures: Collection[str] = ()) -> DataFrame:
    """Convert decimals to doubles, and dates, timestamps (in UTC) and nested values to strings.

    String columns listed in ``measures`` are parsed as doubles, with null for unparseable values.
    Other strings are unchanged, so IDs keep their leading zeros. Nulls are always preserved.
    """
    return df.select(
        *[_flatten_field(field, measures).alias(field.name) for field in df.schema]
    )


def _flatten_field(field: StructField, measures: Collection[str]) -> Column:
    column = col(field.name)
    data_type = field.dataType
    if is_text(field):
        return parse_number(column) if field.name in measures else column
    if isinstance(data_type, DecimalType):
        return column.cast("double")
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return column.cast("string")
    if isinstance(data_type, TimestampType):
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        return timestamp_add("MICROSECOND", unix_micros(column), epoch).cast("string")
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StringType
    ):
        return array_join(column, NAME_SEPARATOR)
    return to_json(column, {"timeZone": "UTC"}) if is_nested(field) else column
