"""Test column functions on individual values. The malformed strings are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from functools import partial
from math import inf, nan

import pytest
from pyspark.sql.functions import col, expr, lit, parse_json

from tests.builders import day, evaluate_column_function, frame, parse_utc_datetime
from tests.compare import collect_rows
from tillwatch.functions import amounts, dates, values
from tillwatch.functions.logic import any_of, is_true, lookup_literal_map
from tillwatch.runtime import session_settings


def holds(predicate):
    return lambda field: is_true(predicate(field))


def assert_column_results(spark, kind, function, cases):
    assert evaluate_column_function(
        spark, kind, [value for value, _ in cases], function
    ) == [expected for _, expected in cases]


def test_only_null_and_nan_are_missing(spark):
    doubles = [(None, True), (nan, True), (0.0, False), (inf, False)]
    assert_column_results(spark, "double", values.is_missing, doubles)
    assert_column_results(
        spark, "string", values.is_missing, [(None, True), ("", False), ("NaN", False)]
    )


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    valid = [
        ("12", 12),
        (" -4.5 ", -4.5),
        ("+.5", 0.5),
        ("5.", 5),
        ("1E3", 1000),
        ("2e-1", 0.2),
    ]
    invalid = [
        "",
        ".",
        "1,5",
        "1d",
        "0x1",
        "NaN",
        "Infinity",
        "1e999",
        "\t3",
        "3\n",
        "٣",
        "1 2",
    ]
    cases = valid + [(text, None) for text in invalid]
    assert_column_results(
        spark, "string", lambda field: values.parse_number(col(field.name)), cases
    )


def test_only_finite_numbers_below_zero_are_negative(spark):
    is_negative = holds(values.is_negative)
    doubles = [
        (-1e-300, True),
        (-0.0, False),
        (-inf, False),
        (nan, False),
        (None, False),
    ]
    assert_column_results(spark, "double", is_negative, doubles)
    assert_column_results(
        spark, "decimal(38,9)", is_negative, [("-0.000000001", True), (0, False)]
    )
    strings = [
        (" -3", True),
        ("1e-3", False),
        ("-1,5", False),
        ("-1e999", False),
        ("-0", False),
    ]
    assert_column_results(spark, "string", is_negative, strings)
    assert_column_results(spark, "date", is_negative, [("1960-01-01", False)])


def test_safe_number_is_finite_and_null_only_for_unparseable_strings(spark):
    doubles = [(None, 0), (nan, 0), (inf, 0), (-inf, 0), (-3.0, -3)]
    assert_column_results(spark, "double", values.safe_number, doubles)
    assert_column_results(
        spark, "string", values.safe_number, [(None, 0), ("x", None), ("-3", -3)]
    )
    epsilon = Decimal("0.000000001")
    assert_column_results(
        spark, "decimal(38,9)", values.safe_number, [(None, 0), (epsilon, epsilon)]
    )
    with pytest.raises(TypeError, match="not numbers or text"):
        evaluate_column_function(spark, "date", [], values.safe_number)


def test_control_characters_are_exactly_c0_del_and_c1(spark):
    code_points = [*range(0x100), 0x200B, 0x2028, 0xFEFF, 0x1F600]
    cases = [
        (f"a{chr(code_point)}", code_point < 0x20 or 0x7F <= code_point <= 0x9F)
        for code_point in code_points
    ]
    assert_column_results(spark, "string", values.has_control_character, cases)
    assert_column_results(spark, "string", values.control_character_count, cases)


def test_detects_and_counts_control_characters_in_entire_string(spark):
    long_text = "é" * 200_000 + "\x00"
    counts = [("a\r\nb", 2), (None, 0), ("", 0), (long_text, 1)]
    assert_column_results(spark, "string", values.control_character_count, counts)
    assert_column_results(
        spark, "string", values.has_control_character, [(long_text, True), ("", False)]
    )
    assert_column_results(spark, "bigint", values.control_character_count, [(9, 0)])


def test_value_kind_returns_first_type_that_fully_matches(spark):
    strings = [
        (None, "null"),
        ("-007", "integer"),
        ("1.", "decimal"),
        ("1e5", "decimal"),
    ]
    strings += [
        ("tRUE", "boolean"),
        ("2024-13-45", "date"),
        (" 1", "text"),
        ("1\n", "text"),
    ]
    assert_column_results(spark, "string", values.value_kind, strings)
    for kind in {kind for _, kind in strings}:
        cases = [(text, expected_kind == kind) for text, expected_kind in strings]
        assert_column_results(
            spark, "string", partial(values.is_of_kind, kind=kind), cases
        )
    assert_column_results(
        spark, "double", values.value_kind, [(None, "null"), (nan, "value")]
    )


def test_value_kind_returns_underlying_variant_type(spark):
    json_df = frame(
        spark, "text string", [("1",), ('"1"',), ("null",), (None,), ("[1]",)]
    )
    variant_df = json_df.select(parse_json("text").alias("cell"))
    kinds_df = variant_df.select(values.value_kind(variant_df.schema["cell"]))
    assert collect_rows(kinds_df) == [
        ("bigint",),
        ("string",),
        ("null",),
        ("null",),
        ("array",),
    ]


def test_parse_datetime_requires_exact_format_and_valid_date(spark):
    valid = [
        ("2024-02-29", datetime(2024, 2, 29)),
        ("0001-01-01", datetime(1, 1, 1)),
        ("1582-10-10", datetime(1582, 10, 10)),
        ("9999-12-31 23:59:59", datetime(9999, 12, 31, 23, 59, 59)),
        ("01/02/2024", datetime(2024, 1, 2)),
    ]
    invalid = ["", "2023-02-29", "2024-2-3", "0000-01-01", "13/01/2024", "2024-01-01\n"]
    invalid += [
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01T10:00:00",
        "today",
    ]
    cases = valid + [(text, None) for text in invalid]
    assert_column_results(
        spark, "string", lambda field: dates.parse_datetime(col(field.name)), cases
    )


def test_parse_datetime_accepts_custom_formats(spark):
    def parse(field):
        return dates.parse_datetime(col(field.name), ["dd.MM.yyyy HH:mm", "yyyyMMdd"])

    cases = [
        ("03.02.2024 10:30", datetime(2024, 2, 3, 10, 30)),
        ("03x02x2024 10:30", None),
    ]
    assert_column_results(
        spark, "string", parse, [*cases, ("20240203", datetime(2024, 2, 3))]
    )
    with pytest.raises(ValueError, match="needs yyyy, MM and dd"):
        dates.parse_datetime(lit(""), ["yyyy-MM"])


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Auckland"])
def test_is_after_and_to_utc_date_ignore_session_time_zone(spark, zone):
    is_future = holds(
        lambda field: dates.is_after(field, parse_utc_datetime("2025-01-15 00:00:00"))
    )
    timestamp_cases = [
        ("2025-01-15 00:00:00", False),
        ("2025-01-15 00:00:01", True),
        (None, False),
    ]
    utc_date_cases = [
        (text, day(text[:10]))
        for text in ("1969-12-31 23:59:59.500", "2024-03-10 00:00:00")
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_column_results(spark, "timestamp", is_future, timestamp_cases)
        assert_column_results(
            spark, "string", is_future, [*timestamp_cases, ("2099-02-30", False)]
        )
        assert_column_results(
            spark, "date", is_future, [("2025-01-15", False), ("2025-01-16", True)]
        )
        assert_column_results(spark, "bigint", is_future, [(20990101, False)])
        assert_column_results(
            spark,
            "timestamp",
            lambda field: dates.to_utc_date(field.name),
            utc_date_cases,
        )


def test_falls_below_mean_is_exact_at_threshold(spark):
    cases = [
        (10, 100, 1, False),
        ("9.999999999", 100, 1, True),
        ("0.07", "0.7", 1, False),
        ("0.033333333", 1, 3, True),
        ("0.033333334", 1, 3, False),
        (-10, -100, 1, False),
        ("-9.999999999", -100, 1, True),
        (-5, 0, 2, False),
        (10**27, 9 * 10**28, 10**6, False),
    ]
    schema = "amount decimal(38,9), total decimal(38,9), n bigint"
    df = frame(spark, schema, [case[:3] for case in cases])
    is_below = amounts.falls_below_mean(df.amount, df.total, df.n, 90)
    assert collect_rows(df.select(is_below)) == [case[3:] for case in cases]


def test_subtract_amounts_preserves_nine_decimal_places(spark):
    df = frame(
        spark, "a decimal(38,9), b decimal(38,9)", [("1.000000003", "0.000000001")]
    )
    assert collect_rows(df.select(amounts.subtract_amounts(df.a, df.b))) == [
        (Decimal("1.000000002"),)
    ]


def test_any_of_handles_zero_or_many_conditions(spark):
    def make_range_predicate(count):
        return lambda field: any_of(expr(f"{field.name} = {n}") for n in range(count))

    assert_column_results(spark, "int", make_range_predicate(0), [(0, False)])
    assert_column_results(
        spark, "int", make_range_predicate(600), [(599, True), (600, False)]
    )


def test_map_lookup_returns_null_for_unknown_key(spark):
    cases = [("a", "it's"), ("b", None), (None, None)]
    assert_column_results(
        spark,
        "string",
        lambda field: lookup_literal_map(field.name, {"a": "it's"}),
        cases,
    )
    assert_column_results(
        spark, "string", lambda field: lookup_literal_map(field.name, {}), [("a", None)]
    )
