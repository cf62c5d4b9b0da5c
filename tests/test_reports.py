"""Test delivery, fault and column profiling reports against hand-computed results."""

from __future__ import annotations

from math import inf, nan

import pytest
from pyspark.sql.functions import lit

from tests.builders import TODAY, day, frame, retailers, make_sale, sales
from tests.compare import assert_rows_equal
from tillwatch.operators import coverage, duplicates, fault_reports, faults, profiling

CHECKPOINTS = {"XA": day("2024-03-10")}


def test_retailer_is_overdue_after_missing_a_full_month(spark):
    last_sales_dates = {
        1: "2024-12-01",
        2: "2024-11-30",
        3: "2025-01-16",
        4: "2025-01-15",
    }
    sales_df = sales(
        spark,
        [
            make_sale(retailer_id=retailer_id, day=sales_date)
            for retailer_id, sales_date in last_sales_dates.items()
        ],
    )
    retailers_df = retailers(
        spark, *[(retailer_id, "XA", "Shop", None) for retailer_id in last_sales_dates]
    )
    status_df = coverage.compute_delivery_status(sales_df, retailers_df, TODAY)
    assert_rows_equal(
        status_df.select("retailer_id", "days_silent", "missed_months", "status"),
        [
            (1, 45, 0, "current"),
            (2, 46, 1, "overdue"),
            (3, None, None, "never delivered"),
            (4, 0, 0, "current"),
        ],
    )


def test_store_churn_counts_lost_and_returning_stores_across_empty_month(spark):
    stores_by_month = {"01": "AAB", "02": "AC", "04": "BD"}
    rows = [
        make_sale(day=f"2024-{month}-09", store=s)
        for month in stores_by_month
        for s in stores_by_month[month]
    ]
    churn_df = coverage.compute_store_churn(sales(spark, rows), TODAY).drop(
        "market", "retailer_id"
    )
    counts = [(2, 2, 0, 0), (2, 1, 0, 1), (0, 0, 0, 2), (2, 1, 1, 0)]
    assert_rows_equal(
        churn_df,
        [(day(f"2024-0{n}-01"), *row) for n, row in enumerate(counts, start=1)],
    )


def test_row_is_late_only_if_loaded_after_checkpoint_date(spark):
    rows = [
        make_sale(day="2024-03-01", loaded="2024-03-11 00:00:00"),
        make_sale(day="2024-02-01", loaded="2024-03-10 23:59:59"),
        make_sale(day="2024-03-10", loaded="2024-09-01 00:00:00"),
        make_sale(day="2024-02-01", loaded=None),
        make_sale(day=None, amount=None),
        make_sale(day=None, market="XB"),
    ]
    summary_df = coverage.summarize_outside_lookback(sales(spark, rows), CHECKPOINTS)
    assert_rows_equal(
        summary_df, [("XA", 10, "late", 1, 10, 9), ("XA", 10, "no date", 1, 0, None)]
    )


def test_delay_percentiles_use_nearest_rank(spark):
    rows = [make_sale()] * 9 + [
        make_sale(loaded="2024-04-03 23:00:00"),
        make_sale(loaded=None),
    ]
    percentiles_df = coverage.compute_delay_percentiles(
        sales(spark, rows), ["market"], [50, 90, 91]
    )
    assert_rows_equal(percentiles_df, [("XA", 10, 1, 1, 30)])


@pytest.mark.usefixtures("at_both_sizes")
def test_feed_overlap_is_per_retailer_month_and_shared_pairs_exclude_null_keys(spark):
    daily = [
        make_sale(),
        make_sale(),
        make_sale(store=None),
        make_sale(day="2024-04-01"),
    ]
    monthly = [
        make_sale(day="2024-03-01", amount=None, store=store)
        for store in ("S1", "S2", None)
    ]
    feeds_df = sales(spark, daily).selectExpr("*", "'d' AS feed")
    feeds_df = feeds_df.unionByName(
        sales(spark, monthly).selectExpr("*", "'m' AS feed")
    )
    overlaps_df = coverage.find_overlapping_months(feeds_df, "d", "m", TODAY)
    assert_rows_equal(overlaps_df, [("XA", 10, day("2024-03-01"), 3, 3, 30, 0, 1)])


@pytest.mark.usefixtures("at_both_sizes")
def test_lists_all_faults_per_row_in_order(spark):
    all_faults_row = make_sale(
        id=2, store=None, amount=0, units=-1, country_code=None, retailer_name="?"
    )
    df = sales(spark, [make_sale(id=1), all_faults_row, make_sale(id=3, store=None)])
    assert_rows_equal(
        faults.list_faults(df, retailers(spark), ["transaction_key"]),
        [(1, []), (2, list(faults.FAULTS)), (3, ["missing", "duplicate"])],
    )


def test_scorecard_distinguishes_null_groups_from_rollup_totals(spark):
    df = sales(
        spark, [make_sale(), make_sale(retailer_id=None, retailer_name=None, day=None)]
    )
    scorecard_df = fault_reports.build_scorecard(df, retailers(spark))
    assert_rows_equal(
        scorecard_df.select("level", "retailer_id", "month", "row_count", "pass_rate"),
        [
            ("month", 10, day("2024-03-01"), 1, 1.0),
            ("month", None, None, 1, 0.0),
            ("retailer", 10, None, 1, 1.0),
            ("retailer", None, None, 1, 0.0),
            ("market", None, None, 2, 0.5),
        ],
    )


def test_stores_rank_by_faulty_rows_and_then_by_code_point(spark):
    faulty_rows = [
        make_sale(store=store, amount=-2)
        for store in ("z", "z", "a", "B", None, None, None)
    ]
    df = sales(spark, [*faulty_rows, make_sale(store="z"), make_sale(store="A")])
    ranked_df = fault_reports.rank_stores_by_faults(df, top=2)
    assert_rows_equal(ranked_df, [("XA", 1, "z", 3, 2, 4), ("XA", 2, "B", 1, 1, 2)])


def test_spike_must_exceed_three_times_trailing_three_calendar_month_rate(spark):
    counts_by_month = {"01": (1, 9), "02": (3, 7), "03": (7, 3), "07": (9, 1)}
    rows = [
        make_sale(day=f"2024-{month}-01", amount=amount)
        for month, (faulty_count, valid_count) in counts_by_month.items()
        for amount in [-1] * faulty_count + [1] * valid_count
    ]
    rates_df = fault_reports.detect_error_rate_spikes(sales(spark, rows), ["market"])
    assert_rows_equal(
        rates_df.select("error_rate", "baseline_rate", "is_spike"),
        [(0.1, None, False), (0.3, 0.1, False), (0.7, 0.2, True), (0.9, None, False)],
    )


def test_fault_resolution_uses_only_earliest_and_latest_versions(spark):
    first, middle, last = (f"2024-03-0{n} 08:00:00" for n in (5, 6, 7))
    rows = [
        make_sale(loaded=first),
        make_sale(loaded=first, amount=-1, country_code="ZZ"),
        make_sale(loaded=middle, amount=0),
        make_sale(loaded=last, store=None, country_code=None),
        make_sale(loaded=None, amount=0),
    ]
    assert_rows_equal(
        fault_reports.classify_fault_resolutions(sales(spark, rows)).select(
            "fault", "status"
        ),
        [("negative", "resolved"), ("country", "open"), ("missing", "introduced")],
    )


def test_duplicate_summary_counts_all_but_latest_version(spark):
    rows = [
        make_sale(store="single"),
        *[make_sale(store="copied")] * 3,
        make_sale(store="corrected", amount=1000),
        make_sale(store="corrected", updated="2024-04-01 00:00:00"),
        make_sale(store="resent", id=None, amount=7),
        make_sale(store="resent", amount=None),
        *[make_sale(store=None)] * 2,
    ]
    assert_rows_equal(
        duplicates.summarize_duplicates_by_cause(sales(spark, rows)).drop(
            "market", "month"
        ),
        [
            ("copy", 1, 2, 20),
            ("correction", 1, 1, 1000),
            ("resend", 1, 1, 7),
            ("incomplete key", 1, 1, 10),
        ],
    )


@pytest.mark.parametrize("families", [[], [["discount", "mfgr_name"]]])
def test_profile_reports_exact_counts_and_code_point_lengths(spark, families):
    values = [(0.0, ""), (-0.0, "😀 "), (nan, None), (None, "😀 "), (inf, "a")]
    df = sales(
        spark,
        [make_sale(discount=discount, mfgr_name=name) for discount, name in values],
    )
    assert_rows_equal(
        profiling.profile_columns(
            df, ["discount", "mfgr_name", "store_id"], [], families
        ),
        [
            ("discount", 5, 2, 2, None, None),
            ("mfgr_name", 5, 1, 3, 0, 2),
            ("store_id", 5, 5, 0, None, None),
        ],
    )


def test_row_is_empty_only_if_all_selected_values_are_missing(spark):
    values = [(None, None), (nan, None), (0.0, None), (None, "")]
    df = sales(
        spark, [make_sale(discount=discount, store=store) for discount, store in values]
    )
    assert_rows_equal(
        profiling.count_empty_rows(df, ["discount", "store_key"], []), [(4, 2)]
    )


def test_reports_absent_wrong_case_and_unpopulated_columns(spark):
    expected_columns = ["prod_key", "PROD_KEY", "basket", "basket", None, "store_id"]
    profiles_df = frame(
        spark,
        "market string, expected_columns array<string>",
        [("XA", expected_columns)],
    )
    sales_df = sales(
        spark,
        [
            make_sale(),
            make_sale(),
            make_sale(retailer_id=11),
            make_sale(retailer_id=11, store_id=""),
        ],
    )
    assert_rows_equal(
        profiling.find_unpopulated_columns(
            sales_df, profiles_df, lit(sales_df.columns)
        ).drop("market"),
        [
            (None, "PROD_KEY", "wrong case", None),
            (None, "basket", "absent", None),
            (10, "store_id", "empty", 2),
        ],
    )


def test_suggests_rule_when_historical_violation_rate_is_at_most_one_percent(spark):
    history = [make_sale()] * 97 + [make_sale(amount=None)] + [make_sale(amount=-1)] * 2
    df = sales(
        spark,
        [
            *history,
            *[make_sale(day="2024-03-10", amount=None)] * 3,
            make_sale(day=None),
        ],
    )
    suggestions_df = profiling.suggest_rules(df, ["pos_sales_amt"], CHECKPOINTS)
    assert_rows_equal(
        suggestions_df, [("XA", "null_check", "pos_sales_amt", 100, 1, 3)]
    )
