"""End-to-end tests for reruns, failure recovery and per-market runs."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from tests.builders import (
    TODAY,
    day,
    deliver,
    frame,
    make_rule_sheet,
    make_sale,
    write_warehouse,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tillwatch.jobs import logs, logs_sql, runs
from tillwatch.operators.gaps import Bounds
from tillwatch.plans import results
from tillwatch.plans.checkpoints import CheckpointStore
from tillwatch.plans.results import ALL_RESULTS, read_results
from tillwatch.plans.run import QualityRun
from tillwatch.plans.suite import RunOptions
from tillwatch.sources import schemas
from tillwatch.sources.warehouse import Warehouse

NEGATIVE_AMOUNT_RULES = make_rule_sheet("XA", check_negatives=["pos_sales_amt"])


@pytest.fixture(scope="module")
def warehouse(spark, sample_data):
    return Warehouse(spark, sample_data / "sf0.001")


@pytest.fixture(scope="module")
def finished(warehouse, tmp_path_factory):
    """Return the output path of an uninterrupted run over all markets."""
    output = str(tmp_path_factory.mktemp("finished"))
    QualityRun(warehouse, output, TODAY).execute()
    return output


def assert_same_state(warehouse, output, expected_output):
    expected_results = read_results(warehouse.spark, expected_output)
    for name, stored_df in read_results(warehouse.spark, output).items():
        assert_rows_equal(stored_df, collect_rows(expected_results[name]))
    expected_checkpoints = collect_rows(
        CheckpointStore(warehouse, expected_output).read()
    )
    assert_rows_equal(CheckpointStore(warehouse, output).read(), expected_checkpoints)


def get_logged_ids(spark, output):
    return sorted(
        row[0] for row in collect_rows(read_results(spark, output)["row_violation_log"])
    )


def test_stored_results_match_reference_sql(spark, warehouse, finished):
    for name, stored_df in read_results(spark, finished).items():
        assert (
            assert_matches_sql(
                stored_df, getattr(logs_sql, name.upper()), warehouse.root
            )
            > 0
        )


def test_failed_run_leaves_checkpoints_unchanged_and_rerun_recovers(
    warehouse, finished, tmp_path
):
    def fail(suite):
        raise OSError("cluster went away")

    failing_results = [
        replace(r, compute=fail) if r is results.KEY_LOG else r for r in ALL_RESULTS
    ]
    run = QualityRun(warehouse, str(tmp_path), TODAY, results=failing_results)
    with pytest.raises(OSError, match="cluster went away"):
        run.execute()
    assert run.tables["row_violation_log"].exists()
    assert_rows_equal(run.checkpoints.read(), collect_rows(warehouse.checkpoints()))

    QualityRun(warehouse, str(tmp_path), TODAY).execute()
    assert_same_state(warehouse, str(tmp_path), finished)


def test_separate_market_runs_match_combined_run(warehouse, finished, tmp_path):
    markets = sorted(row.market for row in warehouse.profiles().collect())
    first_run = QualityRun(warehouse, str(tmp_path), TODAY, markets[2:])
    first_run.execute()
    pending_filter = f"market < '{markets[2]}'"
    assert_rows_equal(
        first_run.checkpoints.read().filter(pending_filter),
        collect_rows(warehouse.checkpoints().filter(pending_filter)),
    )
    QualityRun(warehouse, str(tmp_path), TODAY, markets[:2]).execute()
    assert_same_state(warehouse, str(tmp_path), finished)
    first_run.compact()
    assert_same_state(warehouse, str(tmp_path), finished)


def test_stored_results_round_trip_through_text_report(spark, finished, tmp_path):
    stored_results = read_results(spark, finished)
    report = results.open_report(spark, str(tmp_path))
    report.export(stored_results)
    for name, stored_df in stored_results.items():
        assert_rows_equal(report.read(name), collect_rows(stored_df))


@pytest.mark.parametrize(
    "job",
    [
        runs.market_quality_run,
        runs.report_folder_export,
        runs.quality_run_restart,
        runs.lookback_quality_run,
    ],
)
def test_unconfigured_market_returns_no_rows_and_writes_nothing(spark, tmp_path, job):
    root = write_warehouse(tmp_path / "in", [make_sale(market="XZ")])
    assert job(spark, root, market="XZ", output=str(tmp_path / "out")).isEmpty()
    assert not (tmp_path / "out").exists()


def test_incremental_run_reprocesses_checkpoint_date_and_needs_lookback_for_late_rows(
    spark, tmp_path
):
    boundary_sale = make_sale(id=1, amount=-1, day="2024-03-04")
    future_sale = make_sale(id=2, amount=-1, day="2031-01-01")
    sales = [boundary_sale, boundary_sale, future_sale]
    root = write_warehouse(tmp_path / "in", sales, rule_matrix=NEGATIVE_AMOUNT_RULES)
    output = str(tmp_path / "out")

    status_df = runs.market_quality_run(spark, root, output=output)
    assert_rows_equal(status_df.select("checkpoint").distinct(), [(day("2024-03-04"),)])
    deliver(
        root,
        [
            {**boundary_sale, "transaction_key": 3},
            make_sale(id=4, amount=-1, day="2024-03-03"),
        ],
    )
    runs.market_quality_run(spark, root, output=output)
    assert get_logged_ids(spark, output) == [1, 1, 2, 3]
    runs.market_quality_run(spark, root, output=output, lookback_days=1)
    assert get_logged_ids(spark, output) == [1, 1, 2, 3, 4]


def test_incremental_run_extends_gaps_in_window_and_preserves_older_gaps(
    spark, tmp_path
):
    def make_gap(start, end):
        dates = {"period_start_date": start, "period_end_date": end, "days_missing": 8}
        labels = {
            "error_type": "Missing Product Error",
            "error_columns": "product_name",
        }
        return (
            {"country": "Aland", "product_name": "P1", "missing_period": "Week"}
            | dates
            | labels
        )

    root = write_warehouse(
        tmp_path / "in",
        [make_sale(day="2024-01-01")],
        rule_matrix=make_rule_sheet("XA", ["check_missing_product"]),
        product_gap_history=[
            make_gap("2023-05-07", "2023-05-14"),
            make_gap("2023-12-31", "2024-01-14"),
        ]
        * 2,
    )
    logs.missing_product_log(spark, root, output=str(tmp_path / "out"))
    deliver(root, [make_sale(day="2024-01-22")])
    for _ in range(2):
        log_df = logs.missing_product_log(spark, root, output=str(tmp_path / "out"))
        assert_rows_equal(
            log_df.filter("missing_period = 'Week'").select(
                "period_start_date", "period_end_date"
            ),
            [
                (day("2023-05-07"), day("2023-05-14")),
                (day("2023-12-31"), day("2024-01-28")),
            ],
        )


def test_late_log_captures_pre_checkpoint_and_null_date_rows(spark, tmp_path):
    sale_dates = ["2023-12-31", None, "2024-01-01"]
    sales = [
        make_sale(id=i, amount=-1, day=date_str)
        for i, date_str in enumerate(sale_dates)
    ]
    root = write_warehouse(tmp_path / "in", sales, rule_matrix=NEGATIVE_AMOUNT_RULES)
    for _ in range(2):
        log_df = logs.late_violation_log(spark, root, output=str(tmp_path / "out"))
        assert_rows_equal(log_df.select("record_id"), [(0,), (1,)])


@pytest.mark.parametrize(
    "steps", ["run deliver run late", "late run deliver late run late back"]
)
def test_each_violation_is_written_to_exactly_one_log(spark, tmp_path, steps):
    """All rows share a load timestamp, so it cannot identify which were already processed."""
    sale_dates = [
        "2023-12-31",
        None,
        "2024-02-01",
        "2024-03-04",
        "2024-02-02",
        "2024-03-09",
        None,
    ]
    sales = [
        make_sale(id=i, amount=-1, day=date_str)
        for i, date_str in enumerate(sale_dates)
    ]
    root = write_warehouse(
        tmp_path / "in", sales[:4], rule_matrix=NEGATIVE_AMOUNT_RULES
    )
    output = str(tmp_path / "out")
    actions = {
        "deliver": lambda: deliver(root, sales[4:]),
        "run": lambda: runs.market_quality_run(spark, root, output=output),
        "back": lambda: runs.market_quality_run(
            spark, root, output=output, lookback_days=400
        ),
        "late": lambda: logs.late_violation_log(spark, root, output=output),
    }
    for step in steps.split():
        actions[step]()
    assert get_logged_ids(spark, output) == [2, 3, 5]
    assert_rows_equal(actions["late"]().select("record_id"), [(0,), (1,), (4,), (6,)])


def test_calendar_log_merges_adjacent_gaps_and_recomputes_days_missing(spark, tmp_path):
    january_gap = {"period_start_date": "2024-01-31", "period_end_date": "2024-02-29"}
    series_key = {"country": "Aland", "product_name": "P1", "missing_period": "Month"}
    root = write_warehouse(
        tmp_path / "in",
        [make_sale(day="2023-12-31")],
        run_checkpoints=[{"market": "XA", "latest_date": "2023-12-01"}],
        rule_matrix=make_rule_sheet("XA", ["check_missing_product"]),
        product_gap_history=[series_key | january_gap],
    )

    def compute_monthly_gaps():
        log_df = logs.calendar_gap_log(spark, root, output=str(tmp_path / "out"))
        return log_df.filter("missing_period = 'Month'").select(*log_df.columns[-3:])

    assert_rows_equal(
        compute_monthly_gaps(), [(day("2024-01-01"), day("2024-01-31"), 31)]
    )
    deliver(root, [make_sale(day="2024-04-02")])
    for _ in range(2):
        assert_rows_equal(
            compute_monthly_gaps(), [(day("2024-01-01"), day("2024-03-31"), 91)]
        )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["calendar_gap_log"]


def test_every_check_can_be_enabled_for_every_column(spark, tmp_path):
    all_rules = make_rule_sheet(
        "XA", **dict.fromkeys(schemas.COLUMN_CHECKS, schemas.FEED_SCHEMA.names)
    )
    sales = [make_sale(), make_sale(), make_sale(amount=-1, store=None, is_promo=True)]
    root = write_warehouse(tmp_path, sales, rule_matrix=all_rules)
    assert_matches_sql(
        logs.row_violation_log(spark, root), logs_sql.ROW_VIOLATION_LOG, root
    )


def test_run_options_control_key_validation_and_gap_bounds(spark, tmp_path):
    retailer = {
        "market": "XA",
        "retailer_id": 10,
        "retailer_name": "A",
        "key_suffixes": ["web"],
    }
    root = write_warehouse(
        tmp_path,
        [
            make_sale(day="2024-01-15"),
            make_sale(day="2024-03-15", sales_store_key_reference="XA_10_05_web"),
        ],
        rule_matrix=make_rule_sheet("XA", ["check_store_key", "check_missing_product"]),
        retailer_lookup=[retailer],
    )

    def make_suite(options):
        return QualityRun(Warehouse(spark, root), root, TODAY, options=options).suite

    custom_suite = make_suite(
        RunOptions(allow_store_suffixes=True, gap_bounds=Bounds.CALENDAR)
    )
    assert make_suite(RunOptions()).key_findings().count() == 1
    assert custom_suite.key_findings().isEmpty()
    monthly_gaps_df = results.PRODUCT_GAPS.rows(custom_suite).filter(
        "missing_period = 'Month'"
    )
    assert_rows_equal(
        monthly_gaps_df.select("period_start_date", "days_missing"),
        [(day("2024-02-01"), 29)],
    )


def test_checkpoint_advance_is_monotonic_and_preserves_other_markets(spark, tmp_path):
    def dates(**by_market):
        return frame(spark, "market string, latest_date date", by_market.items())

    store = CheckpointStore(Warehouse(spark, tmp_path / "no warehouse"), str(tmp_path))
    store.advance(dates(A="2024-01-05", B="2024-01-05", C="2024-01-05"))
    store.advance(dates(A="2024-01-04", B="2024-01-06", D=None))
    assert_rows_equal(
        store.read(),
        collect_rows(dates(A="2024-01-05", B="2024-01-06", C="2024-01-05")),
    )


def test_new_market_starts_from_warehouse_checkpoint(spark, tmp_path):
    def store(version, **dates):
        checkpoints = [
            {"market": market, "latest_date": date_str}
            for market, date_str in dates.items()
        ]
        root = write_warehouse(tmp_path / version, run_checkpoints=checkpoints)
        return CheckpointStore(Warehouse(spark, root), str(tmp_path / "out"))

    store("before", A="2024-01-05", B=None).reset("A", day("2024-01-01"))
    updated_store = store("after", A="2024-01-05", B="2024-01-02", C="2024-01-03")
    updated_store.advance(
        frame(spark, "market string, latest_date date", [("C", "2023-01-01")])
    )
    assert_rows_equal(
        updated_store.read(),
        [(m, day(f"2024-01-0{n}")) for n, m in enumerate("ABC", start=1)],
    )


def test_corrupt_checkpoint_store_raises_instead_of_reinitializing(
    spark, warehouse, tmp_path
):
    CheckpointStore(warehouse, str(tmp_path)).seed()
    [commit_file] = (tmp_path / "run_checkpoints" / "_commits").glob("*.json")
    # Simulate a partially written commit file.
    (commit_file.parent / "000000000002-torn.json").write_text('{"folder": ')
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(json.JSONDecodeError):
        CheckpointStore(warehouse, str(tmp_path)).advance(warehouse.checkpoints())
    assert set(tmp_path.rglob("*")) == files_before
