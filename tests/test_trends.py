"""Tests for sales drops, dormancy and growth against hand-calculated results."""

from __future__ import annotations

import pytest

from tests.builders import TODAY, day, make_sale, sales
from tests.compare import assert_rows_equal
from tillwatch.operators import dormancy, trends

PRODUCT_KEYS = ["prod_key"]


def history(spark, **sales_by_product):
    """Build a DataFrame of 2024 sales from ``("MM-DD", amount)`` pairs for each product."""
    rows = [
        make_sale(product=product, day=f"2024-{month_day}", amount=amount)
        for product, daily_amounts in sales_by_product.items()
        for month_day, amount in daily_amounts
    ]
    return sales(spark, rows)


def test_previous_month_is_latest_month_with_rows_even_if_amounts_are_null(spark):
    daily_amounts = [
        ("01-05", 10),
        ("01-06", -4),
        ("01-07", None),
        ("04-01", None),
        ("05-01", 0),
    ]
    assert_rows_equal(
        dormancy.compute_monthly_averages(
            history(spark, a=daily_amounts), PRODUCT_KEYS
        ),
        [
            ("a", "2024-01", 3.0, None, None),
            ("a", "2024-04", None, "2024-01", 3.0),
            ("a", "2024-05", 0.0, "2024-04", None),
        ],
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_sales_drop_must_exceed_threshold_and_requires_nonzero_mean(spark):
    sales_df = history(
        spark,
        plain=[
            ("01-05", 100),
            ("02-01", 10),
            ("02-02", 9),
            ("02-02", 9),
            ("02-03", None),
        ],
        zero=[("01-05", 5), ("01-06", -5), ("02-01", -1)],
        negative=[("01-05", -100), ("02-01", -10), ("02-02", 50)],
    )
    assert_rows_equal(
        dormancy.sales_drops(sales_df, PRODUCT_KEYS).select(
            "prod_key", "sales_amount", "drop_percentage"
        ),
        [("plain", 9, 91.0), ("plain", 9, 91.0), ("negative", 50, 150.0)],
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_dormancy_starts_at_first_drop_with_zero_sale_in_next_month(spark):
    sales_df = history(
        spark,
        tied=[
            ("01-05", 100),
            ("02-10", 5),
            ("02-10", 4),
            ("02-11", 1),
            ("03-01", 0),
            ("03-02", 8),
        ],
        no_rows=[("01-05", 100), ("02-10", 5), ("04-01", 0)],
        paused=[("01-05", 100), ("04-10", 5), ("05-31", 0)],
        nearly_zero=[
            ("01-05", 100),
            ("02-10", 5),
            ("03-01", "0.000000001"),
            ("03-01", None),
        ],
    )
    assert_rows_equal(
        dormancy.dormant_series(sales_df, PRODUCT_KEYS),
        [
            ("tied", day("2024-02-10"), 4, 100.0, 96.0),
            ("paused", day("2024-04-10"), 5, 100.0, 95.0),
        ],
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_store_drop_can_be_confirmed_by_same_product_in_any_store(spark):
    rows = [
        make_sale(store="A", day="2024-01-05", amount=100),
        make_sale(store="A", day="2024-02-01", amount=1, product="unconfirmed"),
        make_sale(store="A", day="2024-02-09", amount=5, product=None),
        make_sale(store=None, day="2024-03-05", amount=0, product=None),
    ]
    confirmed_df = dormancy.dormant_series(
        sales(spark, rows), ["store_key"], confirm_by=PRODUCT_KEYS
    )
    assert_rows_equal(confirmed_df, [("A", day("2024-02-09"), 5, 100.0, 95.0)])
    assert dormancy.dormant_series(sales(spark, rows), ["store_key"]).isEmpty()


def test_inactivity_requires_completed_month_without_nonzero_sales(spark):
    sales_drop = [("01-05", 100), ("02-10", 5)]
    sales_df = history(
        spark,
        absent=sales_drop,
        zeros=[*sales_drop, ("03-01", 0), ("03-02", None)],
        alive=[*sales_drop, ("03-01", 0), ("03-02", -1)],
    )
    inactive_df = dormancy.find_inactive_series(
        sales_df, PRODUCT_KEYS, today=day("2024-04-01")
    )
    assert_rows_equal(
        inactive_df.select("prod_key", "next_month_rows"), [("absent", 0), ("zeros", 2)]
    )
    assert dormancy.find_inactive_series(
        sales_df, PRODUCT_KEYS, today=day("2024-03-31")
    ).isEmpty()


def test_monthly_totals_span_start_date_to_today_and_are_null_without_amounts(spark):
    dates = ["2021-12-31", "2022-01-01", "2022-01-31", "2025-01-16", None]
    sales_df = sales(
        spark,
        [*(make_sale(day=d) for d in dates), make_sale(day="2025-01-15", amount=None)],
    )
    totals_df = trends.compute_monthly_totals(sales_df, [], TODAY)
    assert_rows_equal(
        totals_df, [(day("2022-01-01"), 2, 20, 4), (day("2025-01-01"), 1, None, 2)]
    )


def test_mom_growth_is_null_for_missing_or_zero_baseline_and_totals_round_half_even(
    spark,
):
    amounts = ["1000.125", "1500.1875", None, "-1234567.135"]
    sales_df = history(
        spark, a=zip(["01-05", "02-05", "05-05", "06-05"], amounts, strict=True)
    )
    assert_rows_equal(
        trends.compute_mom_growth(sales_df, PRODUCT_KEYS),
        [
            ("a", "2024-01", "1,000.12", None, "January, 2024"),
            ("a", "2024-02", "1,500.19", 50.0, "February, 2024"),
            ("a", "2024-05", "0.00", -100.0, "May, 2024"),
            ("a", "2024-06", "-1,234,567.14", None, "June, 2024"),
        ],
    )


def test_yoy_growth_compares_with_same_month_of_prior_year(spark):
    amounts_by_date = {
        "2023-02-01": 7,
        "2023-03-01": 100,
        "2024-01-01": 5,
        "2024-03-31": 125,
    }
    sales_df = sales(
        spark,
        [
            make_sale(retailer_id=None, day=d, amount=a)
            for d, a in amounts_by_date.items()
        ],
    )
    growth_df = trends.compute_yoy_growth(sales_df, ["retailer_id"], TODAY)
    assert_rows_equal(
        growth_df.filter("year(month) = 2024"),
        [
            (None, day("2024-01-01"), 5, None, None),
            (None, day("2024-03-01"), 125, 100, 25.0),
        ],
    )
