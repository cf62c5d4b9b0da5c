"""Test missing-period detection and updates to the stored gap history."""

from __future__ import annotations

import random
from datetime import timedelta

import pandas as pd
import pytest

from tests.builders import day, frame
from tests.compare import assert_rows_equal, collect_rows
from tillwatch.functions.grains import HALF_WEEK, MONTH, QUARTER, WEEK, YEAR
from tillwatch.operators.gap_history import compact_ranges, extend_history
from tillwatch.operators.gaps import (
    Bounds,
    count_rows_per_period,
    find_missing_periods,
    find_outage_ranges,
)

GAP_SCHEMA = """name string, missing_period string, period_start_date date, period_end_date date,
    days_missing bigint"""
SERIES_KEYS = ["name", "missing_period"]


def make_dates_df(spark, rows):
    return frame(spark, "name string, sales_date date", rows)


def week(start, end, days=8):
    return ("a", "Week", day(f"2024-{start}"), day(f"2024-{end}"), days)


def random_days(seed, series=25):
    """Generate sparse series with duplicate dates, before and after the epoch used to number bins."""
    rng = random.Random(seed)
    return [
        (f"s{i}", day("1969-11-20") + timedelta(days=rng.randrange(span)))
        for i, span in enumerate(rng.choices([5, 90, 1200], k=series))
        for _ in range(rng.randint(1, 8))
    ]


@pytest.mark.parametrize(
    ("grain", "sold", "labelled", "true"),
    [
        (
            HALF_WEEK,
            "2024-01-01 2024-01-06",
            "2024-01-03 2024-01-06",
            "2024-01-03 2024-01-04",
        ),
        (
            WEEK,
            "2024-01-07 2024-01-15",
            "2024-01-14 2024-01-21",
            "2024-01-08 2024-01-14",
        ),
        (
            MONTH,
            "2024-01-15 2024-03-15",
            "2024-02-29 2024-03-31",
            "2024-02-01 2024-02-29",
        ),
        (
            MONTH,
            "2023-01-31 2023-03-01",
            "2023-02-28 2023-03-31",
            "2023-02-01 2023-02-28",
        ),
        (
            QUARTER,
            "2022-12-31 2023-04-01",
            "2023-03-31 2023-06-30",
            "2023-01-01 2023-03-31",
        ),
        (
            YEAR,
            "2022-12-31 2024-01-01",
            "2023-12-31 2024-12-31",
            "2023-01-01 2023-12-31",
        ),
    ],
)
def test_reports_missing_period_with_label_and_calendar_bounds(
    spark, grain, sold, labelled, true
):
    df = make_dates_df(spark, [("a", text) for text in sold.split()])
    for bounds, expected_range in [(Bounds.LABEL, labelled), (Bounds.CALENDAR, true)]:
        start, end = map(day, expected_range.split())
        gap = ("a", grain.name, start, end, (end - start).days + 1)
        assert_rows_equal(find_missing_periods(df, ["name"], [grain], bounds), [gap])


def test_single_sales_and_null_keys_or_dates_produce_no_gaps(spark):
    rows = [
        ("a", "2024-01-01"),
        ("a", None),
        (None, "2020-01-01"),
        (None, "2024-01-01"),
    ]
    assert find_missing_periods(make_dates_df(spark, rows), ["name"]).isEmpty()


def test_counts_and_gaps_match_full_date_spine(spark):
    rows, bins = random_days(seed=1), []
    for name in {name for name, _ in rows}:
        dates = sorted(
            sales_date for series_name, sales_date in rows if series_name == name
        )
        spans = [
            ("Half-Week", start.date(), start.date() + timedelta(days=1))
            for start in pd.date_range(dates[0], dates[-1], freq="2D")
        ] + [
            (grain, period.start_time.date(), period.end_time.date())
            for grain in ("Week", "Month", "Quarter", "Year")
            for period in pd.period_range(dates[0], dates[-1], freq=grain[0])
        ]
        bins += [
            (name, *span, sum(span[1] <= sales_date <= span[2] for sales_date in dates))
            for span in spans
        ]

    assert_rows_equal(count_rows_per_period(make_dates_df(spark, rows), ["name"]), bins)
    gaps_df = find_missing_periods(
        make_dates_df(spark, rows), ["name"], bounds=Bounds.CALENDAR
    )
    assert_rows_equal(
        gaps_df.drop("days_missing"), [row[:-1] for row in bins if row[-1] == 0]
    )


def test_outage_spans_first_monday_to_last_sunday(spark):
    df = make_dates_df(
        spark, [("a", f"2024-{text}") for text in ("01-07", "01-08", "01-29", "02-18")]
    )
    first = (day("2024-01-15"), day("2024-01-28"))
    second = (day("2024-02-05"), day("2024-02-11"))
    assert_rows_equal(
        find_outage_ranges(df, ["name"]), [("a", *first, 2, 14), ("a", *second, 1, 7)]
    )


def test_consecutive_gaps_merge_only_when_extending_a_history_row(spark):
    history_df = frame(spark, GAP_SCHEMA, [week("01-07", "01-14")] * 2)
    unmatched_gaps = [week("02-11", "02-18"), week("02-18", "02-25")]
    gaps_df = frame(
        spark,
        GAP_SCHEMA,
        [week("01-14", "01-21"), week("01-21", "01-28"), *unmatched_gaps],
    )
    assert_rows_equal(
        extend_history(history_df, gaps_df, SERIES_KEYS),
        [week("01-07", "01-28"), *unmatched_gaps],
    )


def test_calendar_bounds_merge_adjacent_gap_and_recompute_days_missing(spark):
    history_df = frame(spark, GAP_SCHEMA, [week("01-01", "01-07", 7)])
    gaps_df = frame(
        spark, GAP_SCHEMA, [week("01-01", "01-07", 7), week("01-08", "01-14", 7)]
    )
    merged_df = extend_history(history_df, gaps_df, SERIES_KEYS, Bounds.CALENDAR)
    assert_rows_equal(merged_df, [week("01-01", "01-14", 14)])


def reference_merge_gaps(history, gaps):
    """Extend each history row while a new gap starts on its end date, then add unmerged new gaps."""

    def is_covered(gap):
        return any(
            row[:2] == gap[:2] and row[2] <= gap[2] and gap[3] <= row[3]
            for row in history
        )

    new_gaps = {gap[:3]: gap for gap in gaps if not is_covered(gap)}
    merged, consumed_gaps = set(), set()
    for *series, start, end, days in history:
        while gap := new_gaps.get((*series, end)):
            consumed_gaps.add(gap)
            end = gap[3]
        merged.add((*series, start, end, days))
    return merged | (set(new_gaps.values()) - consumed_gaps)


@pytest.mark.parametrize("seed", [1, 2])
def test_extend_history_matches_reference_and_is_idempotent(spark, seed):
    rng = random.Random(seed)
    gaps = collect_rows(
        find_missing_periods(
            make_dates_df(spark, random_days(seed, series=12)), ["name"]
        )
    )
    history = []
    for name, grain, start, end, _ in rng.choices(gaps, k=500):
        range_end = rng.choice([start, start, end, end + timedelta(days=1)])
        range_start = range_end - timedelta(days=rng.choice([-3, 0, 3, 7, 14, 40]))
        history.append((name, grain, range_start, range_end, rng.choice([4, 8])))

    expected = reference_merge_gaps(history, gaps)
    gaps_df = frame(spark, GAP_SCHEMA, gaps)
    assert_rows_equal(
        extend_history(frame(spark, GAP_SCHEMA, history), gaps_df, SERIES_KEYS),
        expected,
    )

    valid_history = [row for row in history if row[2] <= row[3]]
    merged_once = reference_merge_gaps(valid_history, gaps)
    assert_rows_equal(
        extend_history(frame(spark, GAP_SCHEMA, merged_once), gaps_df, SERIES_KEYS),
        merged_once,
    )


def test_compaction_merges_overlapping_but_not_adjacent_ranges(spark):
    overlapping = [
        ("01-01", "01-20"),
        ("01-01", "01-20"),
        ("01-03", "01-04"),
        ("01-20", "01-22"),
    ]
    others = [("01-23", "01-23"), ("01-25", "01-21")]
    history_df = frame(
        spark, GAP_SCHEMA, [week(*span) for span in overlapping + others]
    )
    compacted_df = compact_ranges(history_df, SERIES_KEYS)
    assert_rows_equal(
        compacted_df,
        [(*week("01-01", "01-22", 22), 4), (*week("01-23", "01-23", 1), 1)],
    )
    recompacted_df = compact_ranges(compacted_df, SERIES_KEYS)
    assert_rows_equal(
        recompacted_df.drop("source_rows"),
        collect_rows(compacted_df.drop("source_rows")),
    )
