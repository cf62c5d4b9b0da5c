"""Test the command-line interface."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException

from tests.builders import day, deliver, make_rule_sheet, make_sale, write_warehouse
from tests.compare import assert_rows_equal
from tillwatch import cli
from tillwatch.operators.gaps import Bounds
from tillwatch.plans.results import ROW_LOG, open_report


def parse_command_line(command_line: str) -> dict:
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_options_are_parsed_as_declared_types():
    args = parse_command_line(
        "market_quality_run in --market XB --today 2024-05-06 --lookback-days 3"
    )
    assert (args["market"], args["today"], args["lookback_days"]) == (
        "XB",
        day("2024-05-06"),
        3,
    )
    assert (
        parse_command_line("missing_product_periods in --bounds calendar")["bounds"]
        is Bounds.CALENDAR
    )
    assert parse_command_line("significant_drops in --percent 99.5")["percent"] == 99.5


def test_today_defaults_to_current_date():
    today = parse_command_line("overdue_retailers in")["today"]
    assert datetime.now(timezone.utc).date() - today <= timedelta(days=1)


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.all_jobs())


def test_prints_or_saves_result_without_overwriting_existing_output(
    spark, tmp_path, capsys
):
    input_dir = write_warehouse(
        tmp_path / "in", [make_sale(id=1, store=None), make_sale(id=2, product=None)]
    )
    command = ["null_check", input_dir, "--columns", "store_key", "mfgr_name"]
    cli.main(command)
    assert "Null Value Error" in capsys.readouterr().out

    output_dir = str(tmp_path / "saved")
    cli.main([*command, "--save", output_dir])
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(["empty_rows", input_dir, "--save", output_dir])
    assert_rows_equal(
        spark.read.parquet(output_dir).select("record_id", "columns"),
        [(1, "store_key")],
    )


def test_quality_run_can_write_report_and_compact_tables(spark, tmp_path):
    rule_sheet = make_rule_sheet("XA", check_negatives=["pos_sales_amt"])
    input_dir = write_warehouse(
        tmp_path / "in", [make_sale(id=1, amount=-1)], rule_matrix=rule_sheet
    )
    output_dir = str(tmp_path / "out")
    report_dir = str(tmp_path / "report")
    cli.main(
        [
            "market_quality_run",
            input_dir,
            "--output",
            output_dir,
            "--report",
            report_dir,
        ]
    )
    assert_rows_equal(
        open_report(spark, report_dir).read(ROW_LOG.name).select("record_id"), [(1,)]
    )

    deliver(input_dir, [make_sale(id=2, amount=-1)])
    cli.main(
        ["all_markets_quality_run", input_dir, "--output", output_dir, "--compact"]
    )
    log_table = ROW_LOG.table(spark, output_dir)
    assert len(log_table.folders()) == 1
    assert_rows_equal(log_table.read().select("record_id"), [(1,), (2,)])
