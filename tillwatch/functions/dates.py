"""Date parsing and calendar arithmetic that do not depend on the session's time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    current_timestamp,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    regexp_replace,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
    year,
)
from pyspark.sql.types import DateType, StructField, TimestampNTZType, TimestampType

from tillwatch.functions.values import is_text, is_full_match

DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy")

# Supported format fields, each mapped to the regex for its digits.
_FORMAT_FIELDS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "[0-9]{2}",
    "mm": "[0-9]{2}",
    "ss": "[0-5][0-9]",
}
_ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
_SECONDS_PER_DAY = 86_400
_EPOCH = date(1970, 1, 1)


def midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, tzinfo=timezone.utc)


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


def end_of_day(day: date) -> Column:
    """Return the start of the next day in UTC. Supports sentinel dates such as 9999-12-31."""
    return timestamp_seconds(lit(((day - _EPOCH).days + 1) * _SECONDS_PER_DAY))


def date_literal(day: date) -> Column:
    """Build a literal for a date read from data. ``F.lit`` fails on sentinels like 0001-01-01."""
    return expr(f"DATE '{day.isoformat()}'")


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_month(date_col: Column | str = "sales_date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def truncate_to_week(date_col: Column | str = "sales_date") -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def year_month(date_col: Column | str) -> Column:
    """Format a date as a year-month string, such as ``2024-03``."""
    return date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (year(date_col) - _EPOCH.year) * 12 + month(date_col) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert a ``month_number`` index back to the first day of that month."""
    return add_months(lit(_EPOCH), month_index)


def parse_datetime(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a string as ``timestamp_ntz``, returning null if no format matches.

    Formats are fixed-width and use ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and ``ss``. Parsing is
    strict: input is not trimmed and the date must exist, so ``2024-2-3`` and ``2024-02-30`` both
    return null.
    """
    return coalesce(*[_as_iso(text, fmt) for fmt in formats]).try_cast("timestamp_ntz")


def _as_iso(text: Column, fmt: str) -> Column:
    """Normalize a date string to ISO field order, returning null if it does not match ``fmt``."""
    if not all(field in fmt for field in ("yyyy", "MM", "dd")):
        raise ValueError(f"the date format {fmt!r} needs yyyy, MM and dd")
    field_regex = re.compile("|".join(_FORMAT_FIELDS))
    pattern = field_regex.sub(
        lambda m: f"(?<{m[0]}>{_FORMAT_FIELDS[m[0]]})", re.escape(fmt)
    )
    template = field_regex.sub(
        lambda m: f"${{{m[0]}}}" if m[0] in fmt else "00", _ISO_FORMAT
    )
    iso_text = (
        text if _ISO_FORMAT.startswith(fmt) else regexp_replace(text, pattern, template)
    )
    return when(is_full_match(text, pattern), iso_text)


def is_after(
    field: StructField, now: datetime | None, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Return true where the column's value is strictly after ``now``.

    Dates are compared as midnight, and naive timestamps (including ``now``) are treated as UTC.
    Unparseable strings and other column types never match. If ``now`` is ``None``, the cutoff is
    the start of the UTC day on which the query, or each streaming micro-batch, runs.
    """
    if now is None:
        cutoff_date = to_utc_date(current_timestamp())
        cutoff_ts = timestamp_seconds(
            unix_date(cutoff_date).cast("long") * _SECONDS_PER_DAY
        )
        cutoff_ntz = cutoff_date.cast("timestamp_ntz")
    else:
        cutoff_ts = (
            now.astimezone(timezone.utc)
            if now.tzinfo
            else now.replace(tzinfo=timezone.utc)
        )
        cutoff_date = cutoff_ts.date()
        cutoff_ntz = lit(cutoff_ts.replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        )
    cutoffs = {
        DateType: cutoff_date,
        TimestampType: cutoff_ts,
        TimestampNTZType: cutoff_ntz,
    }
    value = col(field.name)
    if type(field.dataType) in cutoffs:
        return value > cutoffs[type(field.dataType)]
    return parse_datetime(value, formats) > cutoff_ntz if is_text(field) else lit(False)
