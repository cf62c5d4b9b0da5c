"""Tests for reading feeds in various formats and for manually maintained configuration."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.builders import (
    day,
    deliver,
    parse_utc_datetime,
    make_rule_sheet,
    make_sale,
    sales,
    write_warehouse,
)
from tests.compare import assert_rows_equal, collect_rows
from tillwatch.jobs import coverage, logs, profiles, runs, settings
from tillwatch.jobs.rows import numeric_column_check
from tillwatch.operators.rule_sheets import list_enabled_rules
from tillwatch.plans.results import read_results
from tillwatch.runtime import session_settings
from tillwatch.sources import schemas
from tillwatch.sources.feeds import Feed, read_feeds, stream_feeds
from tillwatch.sources.imports import read_checkpoint_file, read_rule_sheet
from tillwatch.sources.markets import load_markets
from tillwatch.sources.warehouse import DAILY, FEED_CONFIG_FILE, Warehouse
from tillwatch.streaming.sinks import Destination


def test_read_feeds_unions_all_formats_and_keeps_duplicates(spark, tmp_path):
    sales_df = sales(spark, [make_sale(), make_sale()])
    feeds = []
    for file_format in ("parquet", "orc", "json", "csv"):
        sales_df.write.save(str(tmp_path / file_format), file_format)
        feeds.append(Feed(file_format, str(tmp_path / file_format), file_format))
    union_df = read_feeds(spark, feeds)
    assert_rows_equal(
        union_df.groupBy("feed").count(), [(feed.name, 2) for feed in feeds]
    )
    assert union_df.drop("feed").subtract(sales_df).isEmpty()


@pytest.mark.parametrize(
    ("kind", "lacking"), [("parquet", 0), ("parquet", 1), ("orc", 0)]
)
def test_merges_schemas_when_a_file_is_missing_columns(spark, tmp_path, kind, lacking):
    columns = ["transaction_key", "pos_sales_amt", "note"]
    sales_df = sales(
        spark, [make_sale(transaction_key=7, pos_sales_amt=-5)]
    ).withColumn("note", lit("x"))
    for index in range(2):
        file_df = sales_df.drop(*columns) if index == lacking else sales_df
        file_df.coalesce(1).write.save(str(tmp_path / f"delivery-{index}"), kind)
    feed = Feed("feed", str(tmp_path), kind, {"recursiveFileLookup": "true"})
    result_df = feed.read(spark, extras={"note": sales_df.schema["note"]})
    assert_rows_equal(
        result_df.select(columns), [(7, Decimal(-5), "x"), (None, None, None)]
    )
    assert set(feed.delivered_schema(spark).names) == set(sales_df.columns)


def test_reads_all_columns_from_files_with_conflicting_types(spark, tmp_path):
    file_exprs = [
        ["1L AS transaction_key", "1 AS note"],
        ["2 AS transaction_key", "'x' AS note"],
    ]
    for index, exprs in enumerate(
        [*file_exprs, ["3L AS transaction_key", "0.5D AS discount"]]
    ):
        spark.range(1).selectExpr(*exprs).coalesce(1).write.parquet(
            f"{tmp_path}/market=X{index}"
        )
    result_df = (
        Feed("feed", str(tmp_path))
        .read(spark)
        .select("transaction_key", "market", "discount")
    )
    assert_rows_equal(result_df, [(1, "X0", None), (2, "X1", None), (3, "X2", 0.5)])


def test_supports_per_market_views_with_different_schemas(spark, tmp_path):
    sales_df = sales(spark, [make_sale(store=None)]).drop("market")
    sales_df.createOrReplaceTempView("sales_of_XA")
    sales_df.drop("mfgr_name").createOrReplaceTempView("sales_of_XB")
    markets = ["XA", "XB"]
    required = ["mfgr_name", "store_key"]
    sheets = [
        make_rule_sheet(m, ["check_all_columns_exist"], null_check=required)
        for m in markets
    ]
    root = write_warehouse(
        tmp_path,
        market_profiles=[
            dict(market=m, country=m, expected_columns=required) for m in markets
        ],
        run_checkpoints=[dict(market=m, latest_date="2024-01-01") for m in markets],
        rule_matrix=sum(sheets, []),
    )
    feeds = [
        dict(name=DAILY, source=f"sales_of_{m}", format="table", market=m)
        for m in markets
    ]
    (tmp_path / FEED_CONFIG_FILE).write_text(json.dumps(feeds))

    summary_df = logs.table_summary(spark, root).select("country", "missing_columns")
    assert_rows_equal(summary_df, [("XA", ""), ("XB", "mfgr_name")])
    violations_df = logs.row_violation_log(spark, root).select(
        "country", "columns", "manufacturer_name"
    )
    assert_rows_equal(
        violations_df, [("XA", "store_key", "Maker"), ("XB", "store_key", None)]
    )


def test_derived_ids_depend_only_on_row_values(spark, tmp_path):
    rows = [
        make_sale(),
        make_sale(),
        make_sale(store="a", product=None),
        make_sale(store=None, product="a"),
    ]
    forward_df, reversed_df = (
        Feed(DAILY, str(deliver(tmp_path, ordered_rows)), derive_ids=True).read(spark)
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_df.select("transaction_key").distinct().count() == 3
    assert_rows_equal(forward_df, collect_rows(reversed_df))


def test_streams_from_catalog_table(spark, tmp_path):
    sales(spark, [make_sale(), make_sale()]).drop("market").write.saveAsTable(
        "arriving_sales"
    )
    stream_df = stream_feeds(
        spark, [Feed(DAILY, "arriving_sales", "table", market="XB")]
    )
    log_df = Destination(str(tmp_path)).log(stream_df.select("market", "feed")).finish()
    assert_rows_equal(log_df, [("XB", DAILY)] * 2)


def test_rejects_duplicate_normalized_paths_and_empty_feed_list(spark, tmp_path):
    with pytest.raises(ValueError, match="more than once"):
        read_feeds(
            spark, [Feed("a", f"{tmp_path}/x"), Feed("b", f"file:{tmp_path}/y/../x/")]
        )
    with pytest.raises(ValueError, match="at least one feed"):
        read_feeds(spark, [])


def test_column_missing_from_one_feed_is_reported_and_stays_in_schema(spark, tmp_path):
    sheet = make_rule_sheet("XA", ["check_all_columns_exist", "get_total_columns"])
    profile = {
        "market": "XA",
        "country": "Aland",
        "expected_columns": ["store_id", "Prod_Key"],
    }
    root = write_warehouse(tmp_path, market_profiles=[profile], rule_matrix=sheet)
    incomplete_df = sales(spark, [make_sale()]).drop("store_id")
    summaries = {
        "pos_monthly": ("Prod_Key", None, 49),
        DAILY: ("Prod_Key, store_id", None, 48),
    }
    for feed, expected in summaries.items():
        incomplete_df.write.mode("overwrite").parquet(f"{root}/{feed}.parquet")
        assert_rows_equal(
            logs.table_summary(spark, root), [("Aland", *expected, None, None, None)]
        )
        problems_df = profiles.missing_columns(spark, root).select(
            "column_name", "problem"
        )
        assert_rows_equal(
            problems_df, [("store_id", "absent"), ("Prod_Key", "wrong case")]
        )


@pytest.mark.parametrize("feed", [DAILY, "pos_monthly"])
def test_string_typed_amount_is_reported_and_still_validated(spark, tmp_path, feed):
    amount_col = "pos_sales_amt"
    output = str(tmp_path / "out")
    sheet = make_rule_sheet(
        "XA",
        schemas.CHECK_FLAGS,
        numeric_check=[amount_col],
        check_negatives=[amount_col],
    )
    root = write_warehouse(tmp_path / "in", rule_matrix=sheet)
    string_columns = {
        amount_col: col(amount_col).cast("string"),
        "retailer_id": lit("10.0"),
    }
    sales_df = sales(
        spark, [make_sale(amount="-0.000000001"), make_sale()]
    ).withColumns(string_columns)
    sales_df.write.mode("overwrite").parquet(f"{root}/{feed}.parquet")

    assert_rows_equal(
        numeric_column_check(spark, root), [("Aland", "Column not Numeric", amount_col)]
    )
    runs.market_quality_run(spark, root, output=output)
    log_df = read_results(spark, output)["row_violation_log"]
    assert_rows_equal(
        log_df.select("error_type", "sales_amount", "retailer_id"),
        [("Column not Numeric", None, None), ("Negative Values", Decimal("-1e-9"), 10)],
    )


def test_ntz_load_timestamps_are_read_as_utc_in_any_session_time_zone(spark, tmp_path):
    ntz_timestamp = expr("TIMESTAMP_NTZ '2024-03-05 08:00:00'")
    feed = Feed(DAILY, str(tmp_path / "naive"))
    sales(spark, [make_sale()]).withColumn(
        "bq_insert_timestamp", ntz_timestamp
    ).write.parquet(feed.source)
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        result_df = feed.read(spark, with_files=True).filter("file LIKE '%/naive/%'")
        assert_rows_equal(
            result_df.select("bq_insert_timestamp"),
            [(parse_utc_datetime("2024-03-05 08:00:00"),)],
        )


def test_rule_on_undeclared_column_uses_per_market_feed_schema(spark, tmp_path):
    extra_col = "loyalty.id"
    markets = {"XA": lit(0), "XB": lit(None).cast("date"), "XC": None}
    rules = {
        "null_check": ["store_key", extra_col],
        "sales_mismatch": [extra_col, "pos_sales_amt"],
    }
    root = write_warehouse(
        tmp_path,
        market_profiles=[
            dict(market=m, country=m, expected_columns=[extra_col]) for m in markets
        ],
        run_checkpoints=[dict(market=m, latest_date="2024-01-01") for m in markets],
        rule_matrix=[row for m in markets for row in make_rule_sheet(m, **rules)],
    )
    for market, value in markets.items():
        sales_df = sales(spark, [make_sale(store=None)])
        (
            sales_df if value is None else sales_df.withColumn(extra_col, value)
        ).write.parquet(f"{root}/{market}")
    feeds = [dict(name=DAILY, source=f"{root}/{m}", market=m) for m in markets]
    (tmp_path / FEED_CONFIG_FILE).write_text(json.dumps(feeds))

    expected = [
        ("XA", "store_key"),
        ("XA", f"{extra_col}, pos_sales_amt"),
        ("XB", f"store_key, {extra_col}"),
    ]
    violations_df = logs.row_violation_log(spark, root).select("country", "columns")
    assert_rows_equal(violations_df, [*expected, ("XC", "store_key")])
    assert_rows_equal(
        profiles.missing_columns(spark, root), [("XC", None, extra_col, "absent", None)]
    )
    problems_df = settings.configuration_check(spark, root).select("market", "problem")
    assert_rows_equal(problems_df, [("XC", "unknown column")] * 2)


def test_named_table_refresh_uses_storage_modification_time(spark, tmp_path):
    def make_sheet_row(market, table, dataset="d", flag="Yes"):
        fields = dict(
            project_id="p", dataset_id=dataset, table_id=table, check_last_refresh=flag
        )
        return {"market": market, "sheet_row": 1, **fields}

    sheets = [
        make_sheet_row("A", DAILY),
        make_sheet_row("B", "POS_DAILY"),
        make_sheet_row("C", DAILY, dataset="NO"),
    ]
    sheets += [
        make_sheet_row("D", None),
        make_sheet_row("E", DAILY, flag="yes "),
        make_sheet_row("F", "never_filled"),
    ]
    root = write_warehouse(tmp_path, rule_matrix=sheets)
    mtime = parse_utc_datetime("2031-05-01 10:00:00")
    os.utime(deliver(root, [make_sale()]), (mtime.timestamp(), mtime.timestamp()))
    spark.sql("CREATE TABLE never_filled (Location int) USING parquet")

    known_tables = [f"{root}/{DAILY}.parquet", "default.never_filled"]
    *other_rows, empty_table_row = sorted(
        collect_rows(coverage.named_table_refresh(spark, root, tables=known_tables))
    )
    assert (
        empty_table_row[:3] == ("F", "p.d.never_filled", "found")
        and empty_table_row[3] < mtime
    )
    assert other_rows == [
        ("A", "p.d.pos_daily", "found", mtime),
        ("B", "p.d.POS_DAILY", "not found", None),
        ("C", None, "not named", None),
        ("D", None, "not named", None),
    ]


def test_last_refresh_uses_latest_file_per_market(spark, tmp_path):
    root = write_warehouse(tmp_path)
    earlier = parse_utc_datetime("2024-05-01 10:00:00")
    later = parse_utc_datetime("2024-06-01 10:00:00")
    for mtime, rows in [
        (earlier, [make_sale(), make_sale(market="XB")]),
        (later, [make_sale(), make_sale()]),
    ]:
        os.utime(deliver(root, rows), (mtime.timestamp(), mtime.timestamp()))
    assert_rows_equal(
        coverage.last_refresh(spark, root),
        [("XA", "pos_daily", 3, 2, later), ("XB", "pos_daily", 1, 1, earlier)],
    )


def test_missing_state_tables_read_as_empty(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.checkpoints().isEmpty()
    assert warehouse.gap_history("product").isEmpty()


SHEET = [
    {
        "sheet_row": 7,
        "column_name": "prod_key",
        "null_check": "Yes",
        "check_store_key": "yes",
    },
    {
        "sheet_row": 3,
        "column_name": "store_key",
        "null_check": "YES",
        "get_total_rows": "yEs",
    },
    {"sheet_row": 4, "column_name": "discount", "null_check": "yes ", "nan_check": "y"},
    {
        "sheet_row": 5,
        "column_name": "Prod_Key",
        "null_check": "yes",
        "sales_mismatch": "yes",
    },
    {
        "sheet_row": 9,
        "column_name": "store_key",
        "null_check": "yes",
        "nan_check": "yes\n",
    },
]


@pytest.fixture
def hand_kept(tmp_path):
    return write_warehouse(
        tmp_path,
        daily=[make_sale(market="xa")],
        rule_matrix=[{"market": "XA", **row} for row in SHEET],
        market_profiles=[
            {"market": m, "country": m, "expected_columns": []} for m in ("XA", "XB")
        ],
        run_checkpoints=[
            {"market": "XA", "latest_date": "2024-01-01"},
            {"market": "XB"},
        ],
    )


def test_rules_require_unpadded_yes_and_check_flags_use_first_row_only(
    spark, hand_kept
):
    warehouse = Warehouse(spark, hand_kept)
    [market] = load_markets(
        warehouse.profiles(), warehouse.checkpoints(), warehouse.rule_matrix()
    )
    assert market.rules.switches == {"get_total_rows"}
    assert market.rules.columns_for("null_check", schemas.FEED_SCHEMA.names) == (
        "store_key",
        "prod_key",
    )
    assert market.rules.columns_for("nan_check", schemas.FEED_SCHEMA.names) == ()


def test_configuration_check_reports_problems(spark, hand_kept):
    assert_rows_equal(
        settings.configuration_check(spark, hand_kept),
        [
            ("xa", "no profile", None, None, None),
            ("XB", "no checkpoint", None, None, None),
            ("XB", "no rules", None, None, None),
            ("XA", "unknown column", "null_check", 5, "Prod_Key"),
            ("XA", "unknown column", "sales_mismatch", 5, "Prod_Key"),
            ("XA", "needs two columns", "sales_mismatch", 5, "Prod_Key"),
        ],
    )


def test_configuration_check_passes_for_valid_config(spark, tmp_path):
    sheet = make_rule_sheet("XA", null_check=["prod_key"])
    root = write_warehouse(tmp_path, [make_sale()], rule_matrix=sheet)
    assert settings.configuration_check(spark, root).isEmpty()


def test_rule_sheet_csv_import_preserves_row_order(spark, tmp_path):
    lines = [
        "Index,Table ID *,Null Check,Get Total Rows,Notes",
        'store_key,pos_daily,Yes,yes,"two\nlines, ""quoted"""',
        "discount,,no,,",
        "prod_key,,yes,yes,",
    ]
    (tmp_path / "rules.csv").write_text("\n".join(lines))
    sheet_df = read_rule_sheet(spark, str(tmp_path / "rules.csv"), "XA")
    assert sheet_df.columns == schemas.RULE_MATRIX_SCHEMA.names
    assert sheet_df.first().table_id == "pos_daily"
    assert_rows_equal(
        list_enabled_rules(sheet_df),
        [
            ("XA", "get_total_rows", 1, None, None),
            ("XA", "null_check", 1, "store_key", 1),
            ("XA", "null_check", 3, "prod_key", 2),
        ],
    )
    (tmp_path / "more.csv").write_text("\n".join(lines))
    with pytest.raises(ValueError, match="single file"):
        read_rule_sheet(spark, str(tmp_path), "XA")


def test_checkpoints_are_imported_from_json(spark, tmp_path):
    (tmp_path / "state.json").write_text(
        '{"Latest Date": {\n"XA": "2024-03-01", "XB": null}}'
    )
    checkpoints_df = read_checkpoint_file(spark, str(tmp_path / "state.json"))
    assert checkpoints_df.schema.toNullable() == schemas.CHECKPOINTS_SCHEMA
    assert_rows_equal(checkpoints_df, [("XA", day("2024-03-01")), ("XB", None)])
