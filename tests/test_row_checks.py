"""Tests for row and key checks against hand-computed results. Corrupted text is synthetic."""

from __future__ import annotations

from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql.functions import isnull, lit, udf

from tests.builders import TODAY, day, frame, retailers, make_sale, sales
from tests.compare import assert_rows_equal, collect_rows
from tillwatch.jobs.defaults import build_single_row_checks
from tillwatch.operators import key_checks, row_checks
from tillwatch.operators.findings import RECORD_SCHEMA, Check, apply_checks, check_rows
from tillwatch.operators.flatten import flatten_values
from tillwatch.runtime import union_all
from tillwatch.sources.schemas import FEED_SCHEMA
from tillwatch.sources.warehouse import Warehouse


def blamed(df, checks):
    return apply_checks(df, checks).select("transaction_key", "columns")


def get_failing_ids(df, checks):
    return sorted(row[0] for row in collect_rows(blamed(df, checks)))


def test_finding_record_copies_source_fields_and_maps_market_to_country(spark):
    df = sales(
        spark, [make_sale(amount="-0.000000001"), make_sale(market="XZ", amount=-1)]
    )
    records_df = check_rows(
        df, row_checks.negatives(FEED_SCHEMA, ["pos_sales_amt"]), {"XA": "Aland"}
    )
    finding = (1, "Aland", day("2024-03-04"), "Negative Values", "pos_sales_amt")
    context = ("S1", "Maker", "P1", "Corner Shop", 10, "XA_10_05", "XA", "05")
    assert_rows_equal(records_df, [(*finding, Decimal("-0.000000001"), 2, *context)])


def test_valid_rows_or_no_checks_return_empty_result_with_schema(spark):
    for row, checks in [
        (make_sale(), build_single_row_checks(TODAY)),
        (make_sale(amount=None), []),
    ]:
        records_df = check_rows(sales(spark, [row]), checks, {"XA": "Aland"})
        assert records_df.schema.toNullable() == RECORD_SCHEMA
        assert records_df.isEmpty()


def test_missing_values_produce_one_finding_per_row_in_checked_column_order(spark):
    df = sales(
        spark,
        [
            make_sale(id=1, discount=nan, store=None),
            make_sale(id=2, store="", discount=inf),
        ],
    )
    columns = ["store_key", "prod_key", "discount"]
    for check in (row_checks.nulls, row_checks.nans):
        assert_rows_equal(
            blamed(df, check(FEED_SCHEMA, columns)), [(1, "store_key, discount")]
        )
    assert_rows_equal(
        blamed(df, row_checks.nulls(FEED_SCHEMA, columns, strict=True)),
        [(1, "store_key")],
    )
    assert_rows_equal(
        blamed(df, row_checks.nans(FEED_SCHEMA, columns, strict=True)),
        [(1, "discount")],
    )


def test_negative_values_produce_one_finding_per_cell(spark):
    df = sales(
        spark,
        [make_sale(id=1, amount=-1, discount=-2.0), make_sale(id=2, discount=-inf)],
    )
    checks = row_checks.negatives(FEED_SCHEMA, ["pos_sales_amt", "discount"])
    assert_rows_equal(blamed(df, checks), [(1, "pos_sales_amt"), (1, "discount")])


def test_zero_mismatch_requires_exactly_one_zero_in_first_two_columns(spark):
    pairs = [
        (0, 5.0),
        (-5, -0.0),
        (0, inf),
        ("0.000000001", 0.0),
        (0, 0.0),
        (0, None),
        (0, nan),
    ]
    df = sales(
        spark, [make_sale(id=n, amount=a, discount=b) for n, (a, b) in enumerate(pairs)]
    )

    def get_mismatch_ids(*columns):
        return get_failing_ids(df, row_checks.zero_mismatch(FEED_SCHEMA, columns))

    assert get_mismatch_ids("pos_sales_amt", "discount", "retailer_id") == [0, 1, 2, 3]
    assert get_mismatch_ids("pos_sales_amt", "shelf_price_amt") == []
    assert get_mismatch_ids("pos_sales_amt") == []


def test_country_code_must_match_market_exactly(spark):
    codes = ["XA", "xa", "XA ", "XB", None]
    df = sales(
        spark, [make_sale(id=n, country_code=code) for n, code in enumerate(codes)]
    )
    assert get_failing_ids(
        df, row_checks.wrong_country(FEED_SCHEMA, ["country_code"])
    ) == [1, 2, 3, 4]
    assert get_failing_ids(df, row_checks.wrong_country(FEED_SCHEMA, ["no_such"])) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_checks_with_shared_condition_keep_separate_market_filters(spark):
    df = sales(
        spark, [make_sale(market=code, store=None) for code in ("XA", "XB", "XC")]
    )
    conditions = {"store_key": isnull("store_key")}
    market_filters = [("a", ["XA"]), ("a", ["XB"]), ("b", ["XB"]), ("c", [])]
    findings_df = apply_checks(
        df, [Check(name, conditions).only_in(codes) for name, codes in market_filters]
    )
    assert_rows_equal(
        findings_df.select("market", "error_type"),
        [("XA", "a"), ("XB", "a"), ("XB", "b")],
    )


def test_custom_checks_with_identical_expression_strings_are_both_applied(spark):
    def make_id_check(target_id):
        condition = udf(lambda key: key == target_id, "boolean")("transaction_key")
        return Check.on(f"id {target_id}", condition, ["transaction_key"])

    df = sales(spark, [make_sale(id=sale_id) for sale_id in (1, 2, 3)])
    assert get_failing_ids(df, [make_id_check(1), make_id_check(2)]) == [1, 2]


def test_combined_checks_match_individual_check_results(spark, sample_data):
    df = Warehouse(spark, sample_data / "sf0.001").sales()
    checks = build_single_row_checks(TODAY)
    expected = collect_rows(union_all(blamed(df, [check]) for check in checks))
    assert expected
    assert_rows_equal(blamed(df.repartition(5), checks), expected)


@pytest.mark.usefixtures("at_both_sizes")
def test_reports_all_duplicate_rows_using_per_market_keys(spark):
    rows = [
        make_sale(id=1, store=None),
        make_sale(id=2, store=None),
        make_sale(id=3, store="s1"),
        make_sale(id=3, store="S1"),
        make_sale(id=4, market="XB", store=None),
        make_sale(id=5, market="XB", store="S8"),
        make_sale(id=5, market="XB", store="S9"),
        *[make_sale(id=6, market="XC")] * 2,
    ]
    keys_by_market = {
        "XA": ["prod_key", "store_key"],
        "XB": ["transaction_key"],
        "XC": [],
    }
    findings_df = row_checks.duplicate_findings(sales(spark, rows), keys_by_market)
    expected = [
        (1, "prod_key, store_key"),
        (2, "prod_key, store_key"),
        *[(5, "transaction_key")] * 2,
    ]
    assert_rows_equal(findings_df.select("transaction_key", "columns"), expected)


def test_dominant_type_is_inferred_per_market_with_alphabetical_tiebreak(spark):
    values = {
        "XA": ["1", "2", "3", "x", None],
        "XB": ["x", "1.5"],
        "XC": [None, None, "1"],
    }
    df = sales(
        spark,
        [make_sale(market=m, ean_code=value) for m in values for value in values[m]],
    )
    checks = row_checks.type_mismatch_checks(df, ["ean_code"])
    mismatches_df = apply_checks(df, checks).select("market", "ean_code")
    assert_rows_equal(
        mismatches_df, [("XA", "x"), ("XA", None), ("XB", "x"), ("XC", "1")]
    )
    assert row_checks.type_mismatch_checks(df, []) == []


def test_non_numeric_check_uses_only_schema_types(spark):
    columns = [
        "is_promo",
        "discount",
        "pos_sales_amt",
        "shelf_price_amt",
        "sales_date",
        "no_such",
    ]
    selected_df = frame(
        spark, "country string, column_name string", [("Aland", c) for c in columns]
    )
    findings_df = row_checks.build_non_numeric_findings(
        selected_df, lit(row_checks.non_numeric(FEED_SCHEMA))
    )
    assert_rows_equal(
        findings_df, [("Aland", "Column not Numeric", name) for name in columns[3:5]]
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_confirm_findings_does_not_fan_out_or_match_null_keys(spark):
    findings = [
        make_sale(id=1),
        make_sale(id=1),
        make_sale(id=2, mfgr_name=None),
        make_sale(id=3, amount=11),
    ]
    run_rows = [make_sale(id=7), make_sale(id=8), make_sale(id=2, mfgr_name=None)]
    confirmed_df = row_checks.confirm_findings(
        sales(spark, findings), sales(spark, run_rows)
    )
    assert_rows_equal(confirmed_df.select("transaction_key"), [(1,), (1,)])


def test_counts_control_characters_per_cell(spark):
    df = sales(
        spark,
        [
            make_sale(id=1, mfgr_name="a\r\nb", store="\x00", product=None),
            make_sale(id=2),
        ],
    )
    counts_df = row_checks.count_control_characters(
        df, FEED_SCHEMA.names, ["transaction_key"]
    )
    assert_rows_equal(counts_df, [(1, "mfgr_name", 2), (1, "store_key", 1)])


def test_counts_unparseable_dates_by_raw_value(spark):
    date_strings = ["soon", "soon", "Soon", "", None, "2099-01-01"]
    df = sales(
        spark, [make_sale(price_start_date=date_str) for date_str in date_strings]
    )
    counts_df = row_checks.find_unparseable_dates(df, "price_start_date", [])
    assert_rows_equal(counts_df, [("soon", 2), ("Soon", 1), ("", 1)])


def test_retailer_name_must_match_lookup_by_market_and_id(spark):
    rows = [
        make_sale(id=0),
        make_sale(id=1, retailer_name="corner shop"),
        make_sale(id=2, retailer_name=None),
        make_sale(id=3, retailer_id=99),
        make_sale(id=4, market="XB"),
        make_sale(id=5, retailer_id=99, retailer_name=None),
    ]
    joined_df = key_checks.with_listed_retailer(sales(spark, rows), retailers(spark))
    assert get_failing_ids(joined_df, [key_checks.retailer_name()]) == [1, 2, 3, 4]


def test_store_key_allows_only_suffixes_configured_for_retailer(spark):
    keys = ["XA_10_05", "XA_10_05_web_shop", "XA_10_05_web", "XA_10_5", None]
    rows = [
        make_sale(id=n, sales_store_key_reference=key) for n, key in enumerate(keys)
    ]
    rows.append(
        make_sale(id=5, retailer_id=11, sales_store_key_reference="XA_11_05_web_shop")
    )
    lookup_df = retailers(
        spark, (10, "XA", "Corner Shop", ["web_shop", None]), (11, "XA", "B", None)
    )
    joined_df = key_checks.with_listed_retailer(sales(spark, rows), lookup_df)
    assert get_failing_ids(joined_df, [key_checks.store_key()]) == [1, 2, 3, 4, 5]
    assert get_failing_ids(joined_df, [key_checks.store_key(allow_suffixes=True)]) == [
        2,
        3,
        4,
        5,
    ]


def test_product_key_with_null_component_always_fails(spark):
    cases = [
        ("A_B", "XA_10_A_B_77"),
        ("", "XA_10__77"),
        (None, "XA_10_77"),
        (None, "XA_10__77"),
    ]
    rows = [
        make_sale(id=n, mfgr_name=m, sales_prod_key_reference=k)
        for n, (m, k) in enumerate(cases)
    ]
    assert get_failing_ids(sales(spark, rows), [key_checks.product_key()]) == [2, 3]


def test_flatten_preserves_nulls_zeros_and_leading_zeros(spark):
    schema = """id string, price string, amount decimal(38,9), sold date, loaded timestamp,
        names array<string>, extra map<string, int>"""
    populated_row = (
        "007",
        "1.50",
        0,
        "2024-03-04",
        "2024-03-04 10:00:00.5",
        ["a", "b"],
        {"k": 1},
    )
    blank_row = (None, "n/a", None, None, None, None, None)
    flattened_df = flatten_values(
        frame(spark, schema, [populated_row, blank_row]), measures=["price"]
    )
    expected = (
        "007",
        1.5,
        0.0,
        "2024-03-04",
        "2024-03-04 10:00:00.5",
        "a, b",
        '{"k":1}',
    )
    assert_rows_equal(flattened_df, [expected, (None,) * 7])
