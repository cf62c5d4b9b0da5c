"""Test approximations and samples against exact results, and models against held-out data."""

from __future__ import annotations

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.awkward import write_edge_case_warehouse
from tests.builders import day, retailers, make_sale, sales, write_warehouse
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
)
from tillwatch.jobs import estimates, faults, profiles
from tillwatch.jobs.shared_sql import FAILS_ROW_CHECKS, FEEDS, MONTH, WEEK_START
from tillwatch.models.amount_estimates import AmountModel
from tillwatch.models.delivery_volumes import forecast_weekly_rows
from tillwatch.models.dormancy_risk import score_dormancy_risk
from tillwatch.models.trimmed_baseline import compute_trimmed_baselines
from tillwatch.operators import profiling
from tillwatch.sources.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.1", "sf0.001", "awkward"])
def tables(request, sample_data, tmp_path_factory) -> str:
    if request.param == "awkward":
        return write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))
    return str(sample_data / request.param)


def run_reference_query(tables: str, query: str) -> list[tuple]:
    with connect_duckdb(tables) as connection:
        return connection.sql(query).fetchall()


def test_distinct_estimates_are_within_five_percent(spark, tables):
    query = f"""
    SELECT market, coalesce(month, 'all'), count(*), count(DISTINCT store_key),
        count(DISTINCT prod_key), count(DISTINCT transaction_key)
    FROM (SELECT *, strftime(sales_date, '%Y-%m') AS month FROM {FEEDS}) WHERE month IS NOT NULL
    GROUP BY market, ROLLUP (month)
    """
    expected = {row[:2]: row[2:] for row in run_reference_query(tables, query)}
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(profiles.approx_distinct_profile(spark, tables))
    }
    assert actual.keys() == expected.keys()
    for key, (row_count, *counts) in expected.items():
        assert actual[key][0] == row_count
        for estimate, count in zip(actual[key][1:], counts, strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_quantile_estimates_are_observed_amounts_within_rank_tolerance(spark, tables):
    query = f"""
    SELECT market, retailer_id, data_grain, list_sort(list(pos_sales_amt)) FROM {FEEDS}
    WHERE pos_sales_amt IS NOT NULL GROUP BY ALL
    """
    groups = {row[:3]: row[3] for row in run_reference_query(tables, query)}
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(profiles.approx_amount_quantiles(spark, tables))
    }
    assert actual.keys() == groups.keys()
    for key, (count, *values) in actual.items():
        amounts = groups[key]
        tolerance = 0.001 * count + 1
        assert count == len(amounts) and values == sorted(values)
        for quantile, value in zip([0.01, 0.25, 0.5, 0.75, 0.99], values, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_quantiles_preserve_decimal_precision(spark):
    amount = Decimal("-123456789012345678.123456789")
    df = sales(spark, [make_sale(amount=amount)])
    result_df = profiling.estimate_quantiles(
        df, "pos_sales_amt", {"middle": 0.5}, ["market"]
    )
    assert_rows_equal(result_df, [("XA", 1, amount)])


def test_audit_sample_is_written_and_approximates_exact_error_rate(
    spark, tables, tmp_path
):
    query = f"SELECT market, count(*), avg({FAILS_ROW_CHECKS}::INT) FROM {FEEDS} GROUP BY ALL"
    expected = {row[0]: row[1:] for row in run_reference_query(tables, query)}
    actual = collect_rows(
        faults.sampled_error_rates(spark, tables, output=str(tmp_path))
    )
    assert {row[0] for row in actual} == expected.keys()
    for market, count, sample_size, rate in actual:
        total, exact_rate = expected[market]
        assert (
            count == total
            and abs(sample_size - total / 10) <= 1.5 * math.sqrt(total) + 3
        )
        assert (
            abs(rate - exact_rate)
            <= 5 * math.sqrt(exact_rate * (1 - exact_rate) / sample_size)
            + 3 / sample_size
        )
    sample_df = spark.read.parquet(f"{tmp_path}/audit_sample", recursiveFileLookup=True)
    assert sample_df.count() == sum(row[2] for row in actual)


def reference_trimmed_stats(amounts: list[Fraction]) -> tuple:
    remaining, passes = amounts, 0
    while passes < 10 and len(remaining) > 1:
        mean, variance = statistics.mean(remaining), statistics.variance(remaining)
        inliers = [
            amount for amount in remaining if (amount - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(remaining):
            break
        remaining, passes = inliers, passes + 1
    stddev = statistics.stdev(remaining) if len(remaining) > 1 else None
    return (
        len(amounts),
        len(amounts) - len(remaining),
        passes,
        float(statistics.mean(remaining)),
        stddev,
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_trimmed_baselines_match_exact_reference(spark):
    rng = random.Random(2)
    groups = {
        "lone": ["7"],
        "equal": ["0.1"] * 30,
        "on the limit": ["0.7", "1.3"] + ["1"] * 17,
        "just past the limit": ["0.7", "1.3"] + ["1"] * 18,
        "never settles": ["1"] * 60 + [str(10**power) for power in range(1, 20)],
        "far from zero": [f"1000000.{cents:02d}" for cents in range(50)] + ["1"],
        "skewed": [f"{rng.lognormvariate(2, 1.2) + 0.01:.2f}" for _ in range(300)],
    }
    rows = [
        make_sale(product=name, amount=amount)
        for name in groups
        for amount in groups[name]
    ]
    rows += [make_sale(product="lone", amount=amount) for amount in (0, -1, None)] + [
        make_sale(product=None)
    ]
    expected = [
        (name, *reference_trimmed_stats(list(map(Fraction, groups[name]))))
        for name in groups
    ]
    assert_rows_equal(
        compute_trimmed_baselines(sales(spark, rows), ["prod_key"]), expected
    )


def test_volume_forecast_is_competitive_with_mean_baseline(spark, tables):
    query = f"""
    WITH weekly AS (
        SELECT market, retailer_id, {WEEK_START} AS week_start, count(*) AS n
        FROM pos_daily SEMI JOIN retailer_lookup USING (market, retailer_id) GROUP BY ALL
    ), means AS (
        SELECT market, retailer_id, sum(n) / ((DATE '2024-07-01' - min(week_start)) / 7) AS mean
        FROM weekly WHERE week_start BETWEEN '2021-10-04' AND '2024-06-30' GROUP BY ALL
    )
    SELECT market, retailer_id, week_start, coalesce(n, 0), mean
    FROM (SELECT *, DATE '2024-07-01' + 7 * unnest(range(26))::INT AS week_start FROM means)
    LEFT JOIN weekly USING (market, retailer_id, week_start)
    """
    baseline = run_reference_query(tables, query)
    forecast = collect_rows(estimates.delivery_volume_forecast(spark, tables))
    assert sorted(row[:4] for row in forecast) == sorted(row[:4] for row in baseline)
    for *_, actual, expected, is_short in forecast:
        assert 0 <= expected < math.inf and is_short == (actual < expected / 2)
    error, baseline_error = (
        sum(abs(row[3] - row[4]) for row in rows) for rows in (forecast, baseline)
    )
    assert error < baseline_error * (
        1 if sum(row[3] for row in baseline) >= 20_000 else 1.3
    )


def test_low_volume_week_is_flagged_without_lowering_its_forecast(spark):
    start = day("2024-01-01")
    weekly_counts = [10] * 8 + [0] + [10] * 11 + [10, 4, 0]
    rows = [
        make_sale(day=start + timedelta(weeks=n))
        for n, count in enumerate(weekly_counts)
        for _ in range(count)
    ]
    forecast_start = start + timedelta(weeks=20)
    forecast_df = forecast_weekly_rows(
        sales(spark, rows), retailers(spark), start, forecast_start, weeks=3
    )
    assert_rows_equal(
        forecast_df.select("actual_rows", "expected_rows", "is_short"),
        [(10, 10.0, False), (4, 10.0, True), (0, 10.0, True)],
    )


POSITIVE_UNIT_SALES = (
    f"(SELECT * FROM {FEEDS} WHERE sales_date IS NOT NULL AND pos_unit_sales_qty > 0)"
)


def test_missing_amounts_and_holdout_rows_get_finite_non_negative_estimates(
    spark, tables
):
    query = f"""
    SELECT market, transaction_key, sales_date, pos_unit_sales_qty, pos_sales_amt,
        if(pos_sales_amt > 0, 'test', 'estimate') AS role
    FROM {POSITIVE_UNIT_SALES}
    WHERE coalesce(pos_sales_amt, 0) = 0 OR (pos_sales_amt > 0 AND sales_date >= '2024-07-01')
    """
    result = estimates.missing_amount_estimates(spark, tables).toArrow()
    assert_matches_sql(result.drop_columns("estimated_amount"), query, tables)
    assert all(
        0 <= estimate < math.inf for estimate in result["estimated_amount"].to_pylist()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_amount_estimates_outperform_market_median_price_baseline(
    spark, sample_data, scale
):
    query = f"""
    SELECT median(abs(pos_unit_sales_qty * price - pos_sales_amt) / pos_sales_amt)
    FROM {POSITIVE_UNIT_SALES} JOIN (
        SELECT market, median(pos_sales_amt / pos_unit_sales_qty) AS price FROM {POSITIVE_UNIT_SALES}
        WHERE pos_sales_amt > 0 AND sales_date < '2024-07-01' GROUP BY ALL
    ) USING (market) WHERE pos_sales_amt > 0 AND sales_date >= '2024-07-01'
    """
    [(baseline_error,)] = run_reference_query(sample_data / scale, query)
    holdout_df = estimates.missing_amount_estimates(spark, sample_data / scale).where(
        "role = 'test'"
    )
    error = holdout_df.selectExpr(
        "median(abs(estimated_amount / pos_sales_amt - 1))"
    ).first()[0]
    assert error <= 0.7 * baseline_error


def test_estimate_falls_back_from_shelf_price_to_product_to_market(spark):
    model = AmountModel.fit(sales(spark, [make_sale()] * 3 + [make_sale(amount=1000)]))
    rows = [
        make_sale(id=1, shelf_price_amt="8", discount=0.5),
        make_sale(id=2, shelf_price_amt="n/a", discount=math.nan),
        make_sale(id=3, shelf_price_amt="-1", product="new"),
        make_sale(id=4, shelf_price_amt=None, market="XB"),
    ]
    features_df = sales(spark, rows).drop("pos_sales_amt", "pos_sales_online_amt")
    actual = dict(collect_rows(model.estimate(features_df, ["transaction_key"])))
    assert actual == pytest.approx({1: 8, 2: 10, 3: 10, 4: 0}, rel=0.005)


def test_stores_that_become_dormant_get_higher_risk_scores(spark, tables):
    query = f"""
    WITH active AS (
        SELECT DISTINCT market, store_key, {MONTH} AS month FROM {FEEDS}
        WHERE store_key IS NOT NULL AND pos_sales_amt > 0
    )
    SELECT *, NOT EXISTS (
        SELECT 1 FROM active later WHERE later.market = active.market
            AND later.store_key = active.store_key AND later.month = active.month + INTERVAL 1 MONTH
    ) AS went_silent
    FROM active WHERE month BETWEEN '2024-01-01' AND '2024-11-01'
    """
    scored = estimates.store_dormancy_risk(spark, tables).toArrow()
    assert_matches_sql(scored.drop_columns("risk"), query, tables)
    risk, is_dormant = (
        pd.Series(scored[name].to_pylist()) for name in ("risk", "went_silent")
    )
    assert risk.between(0, 1).all()
    if len(risk) >= 500:
        u_statistic = (
            risk.rank()[is_dormant].sum()
            - is_dormant.sum() * (is_dormant.sum() + 1) / 2
        )
        assert u_statistic / (is_dormant.sum() * (~is_dormant).sum()) >= 0.6


def test_dormancy_risk_does_not_leak_future_data(spark, sample_data):
    df = Warehouse(spark, sample_data / "sf0.01").sales()
    month = day("2024-01-01")
    with_future_df = score_dormancy_risk(df, month, month)
    without_future_df = score_dormancy_risk(
        df.where(col("sales_date") <= "2024-01-31"), month, month
    )
    assert_rows_equal(
        without_future_df.drop("went_silent"),
        collect_rows(with_future_df.drop("went_silent")),
    )


def test_mistyped_amount_ranks_first_unless_already_flagged_by_rule(spark, tmp_path):
    rng = random.Random(4)
    wholesale = {
        "retailer_id": 11,
        "sales_store_key_reference": "XA_11_05",
        "sales_prod_key_reference": "XA_11_Maker_77",
    }
    normal_rows = []
    for i in range(200):
        units = rng.randint(2, 6)
        normal_rows.append(make_sale(store=f"S{i}", units=units, amount=units * 5))
        normal_rows.append(
            make_sale(store=f"W{i}", units=units * 100, amount=units * 500, **wholesale)
        )
    outliers = [
        make_sale(id=2, store="mistyped", units=4, amount=2000),
        make_sale(id=3, store="bulk", units=400, amount=2000),
        make_sale(id=4, store="breaks a rule", amount=9000, country_code="ZZ"),
        *[make_sale(id=5, store="duplicate", amount=9000)] * 2,
    ]
    ranked_df = estimates.unusual_row_scores(
        spark, write_warehouse(tmp_path, normal_rows + outliers)
    )
    assert_rows_equal(
        ranked_df.select("transaction_key", "unusual_rank"), [(2, 1), (3, 2)]
    )
    assert ranked_df.where("transaction_key = 3").first().oddest_trait == "quantity"


def test_ranks_all_outliers_for_a_retailer(spark, tmp_path):
    normal_rows = [make_sale(id=-n, store=f"U{n}") for n in range(1, 2_000)]
    outliers = [make_sale(id=n, store=f"O{n}", amount=1_000 - n) for n in range(1, 151)]
    ranked_df = estimates.unusual_row_scores(
        spark, write_warehouse(tmp_path, normal_rows + outliers)
    )
    assert_rows_equal(
        ranked_df.select("transaction_key", "unusual_rank"),
        [(n, n) for n in range(1, 151)],
    )
