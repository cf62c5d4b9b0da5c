"""Tests for streaming jobs with incremental input, restarts and micro-batch replay."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import write_edge_case_warehouse
from tests.builders import TODAY, day, deliver, make_sale, write_warehouse
from tests.compare import assert_matches_sql, assert_rows_equal
from tillwatch.cli import all_jobs
from tillwatch.functions.dates import utc_today
from tillwatch.jobs import streams, streams_sql
from tillwatch.jobs.defaults import build_single_row_checks
from tillwatch.sources.feeds import stream_feeds
from tillwatch.sources.warehouse import DAILY, Warehouse
from tillwatch.storage.table import Table
from tillwatch.streaming.dormant_products import track_dormant_products
from tillwatch.streaming.monitors import (
    log_row_violations,
    track_duplicate_groups,
    track_monthly_totals,
)
from tillwatch.streaming.sinks import Destination

STREAMS = {
    name: job for name, job in all_jobs().items() if job.__module__ == streams.__name__
}
LOGS = ("stream_row_violations", "stream_key_violations")


def append_edge_case_rows(root: str, scratch_dir: Path) -> None:
    """Append rows spanning all dates, so most arrive late, plus duplicates of existing rows."""
    new_rows = pq.read_table(
        f"{write_edge_case_warehouse(scratch_dir, seed=8)}/pos_daily.parquet"
    )
    duplicate_rows = pq.read_table(f"{root}/pos_daily.parquet").slice(0, 50)
    deliver(root, new_rows.slice(0, 700).to_pylist() + duplicate_rows.to_pylist())


@pytest.mark.parametrize("name", LOGS)
def test_log_processes_each_file_exactly_once_across_restarts(spark, tmp_path, name):
    root = write_edge_case_warehouse(tmp_path / "in")
    output = str(tmp_path / "out")
    STREAMS[name](spark, root, output=output)
    append_edge_case_rows(root, tmp_path / "scratch")
    STREAMS[name](spark, root, output=output)
    result_df = STREAMS[name](spark, root, output=output)
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), root)


@pytest.mark.parametrize("name", [name for name in STREAMS if name not in LOGS])
def test_replaying_written_but_unacknowledged_batch_is_idempotent(
    spark, tmp_path, monkeypatch, name
):
    root = write_edge_case_warehouse(tmp_path / "in")
    output = str(tmp_path / "out")
    STREAMS[name](spark, root, output=output)
    append_edge_case_rows(root, tmp_path / "scratch")

    original_replace = Table.replace

    def replace_then_fail(*args, **kwargs):
        original_replace(*args, **kwargs)
        raise OSError("cluster went away")

    with monkeypatch.context() as patch:
        patch.setattr(Table, "replace", replace_then_fail)
        with pytest.raises(StreamingQueryException, match="cluster went away"):
            STREAMS[name](spark, root, output=output)
    result_df = STREAMS[name](spark, root, output=output)
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), root)


def test_late_rows_fill_gaps_and_can_create_earlier_gaps(spark, tmp_path):
    root = write_warehouse(
        tmp_path / "in", [make_sale(day="2024-01-15"), make_sale(day="2024-01-29")]
    )

    def refresh_gap_weeks():
        gaps_df = streams.stream_retailer_gaps(
            spark, root, output=str(tmp_path / "out")
        )
        return gaps_df.select("week_start")

    assert_rows_equal(refresh_gap_weeks(), [(day("2024-01-22"),)])
    deliver(root, [make_sale(day="2024-01-28"), make_sale(day="2024-01-07")])
    assert_rows_equal(refresh_gap_weeks(), [(day("2024-01-08"),)])


@pytest.mark.parametrize("name", ["stream_monthly_totals", "stream_retailer_gaps"])
def test_resuming_on_later_date_matches_fresh_run(spark, tmp_path, name):
    root = write_edge_case_warehouse(tmp_path / "in")
    output = str(tmp_path / "out")
    initial_count = STREAMS[name](
        spark, root, today=day("2024-06-26"), output=output
    ).count()
    resumed_df = STREAMS[name](spark, root, today=TODAY, output=output)
    assert (
        assert_matches_sql(resumed_df, getattr(streams_sql, name.upper()), root)
        > initial_count
    )


def test_batches_use_current_date_when_today_is_none(spark, tmp_path):
    dates = [utc_today() - timedelta(days=1), utc_today() + timedelta(days=40)]
    rows = [
        make_sale(id=i, day=sale_date, price_start_date=str(sale_date))
        for i, sale_date in enumerate(dates)
    ]
    stream_df = Warehouse(spark, write_warehouse(tmp_path / "in", rows)).arriving_sales(
        DAILY
    )
    checks = build_single_row_checks(None)
    sink = Destination(str(tmp_path / "log"))
    log_df = log_row_violations(stream_df, checks, {"XA": "Aland"}, sink).finish()
    assert_rows_equal(
        log_df.select("record_id", "error_type"), [(1, "Invalid Date error")]
    )
    totals_df = track_monthly_totals(
        stream_df, None, Destination(str(tmp_path / "totals"))
    ).finish()
    assert_rows_equal(totals_df.select("month"), [(dates[0].replace(day=1),)])


def test_batch_reads_only_affected_month_partitions(spark, tmp_path, monkeypatch):
    rows = [
        make_sale(day=date(2024, month, 3), amount=a)
        for month in range(1, 13)
        for a in (0, 50)
    ]
    root = write_warehouse(tmp_path / "in", rows)
    output = str(tmp_path / "out")
    streams.stream_dormant_products(spark, root, output=output)
    deliver(root, [make_sale(day="2024-06-01")])
    months_read, original_folders = [], Table.folders

    def spy_folders(table, scope=None):
        months_read.extend(
            re.findall(r"by_month=2024-(..)", " ".join(original_folders(table, scope)))
        )
        return original_folders(table, scope)

    monkeypatch.setattr(Table, "folders", spy_folders)
    alerts_df = streams.stream_dormant_products(spark, root, output=output)
    assert set(months_read) == {"05", "06", "07"}
    assert_matches_sql(alerts_df, streams_sql.STREAM_DORMANT_PRODUCTS, root)


def test_alert_is_raised_updated_and_retracted_as_late_rows_change_mean(
    spark, tmp_path
):
    daily_amounts = [("01-05", 100), ("02-01", 15), ("02-09", 5), ("03-01", 0)]
    root = write_warehouse(
        tmp_path / "in",
        [make_sale(day=f"2024-{d}", amount=a) for d, a in daily_amounts],
    )

    def refresh_alerts():
        alerts_df = streams.stream_dormant_products(
            spark, root, output=str(tmp_path / "out")
        )
        return alerts_df.select("sales_amount", "previous_average_sale")

    assert_rows_equal(refresh_alerts(), [(5, 100.0)])
    deliver(root, [make_sale(market="XB"), make_sale(product=None)])
    assert_rows_equal(refresh_alerts(), [(5, 100.0)])
    deliver(root, [make_sale(day="2024-01-06", amount=300)])
    assert_rows_equal(refresh_alerts(), [(15, 200.0)])
    deliver(root, [make_sale(day="2024-01-07", amount=-340)])
    assert_rows_equal(refresh_alerts(), [])


@pytest.mark.parametrize(
    ("track", "statement"),
    [
        pytest.param(
            track_dormant_products, streams_sql.STREAM_DORMANT_PRODUCTS, id="alerts"
        ),
        pytest.param(
            track_duplicate_groups, streams_sql.STREAM_DUPLICATE_GROUPS, id="duplicates"
        ),
    ],
)
def test_small_batches_and_compaction_do_not_change_results(
    spark, tmp_path, track, statement
):
    root = write_warehouse(tmp_path / "in")
    rng = random.Random(5)
    for _ in range(4):
        rows = [
            make_sale(
                product=f"P{rng.randrange(40)}",
                day=f"2024-0{rng.randint(1, 4)}-0{rng.randint(1, 2)}",
                amount=rng.choice([None, 0, 1, 2, 90, -1, -2, -3, -90, -200]),
            )
            for _ in range(250)
        ]
        deliver(root, rows)
    stream_df = stream_feeds(
        spark, Warehouse(spark, root).feeds[:1], {"maxFilesPerTrigger": "1"}
    )
    sink = Destination(str(tmp_path / "out"), batches_per_compaction=2, retire=True)
    assert assert_matches_sql(track(stream_df, sink).finish(), statement, root) > 10
    assert len(list((tmp_path / "out" / "table").glob("write-*"))) <= 2


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    root = write_warehouse(tmp_path / "in", [make_sale()])
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    sink = Destination(str(tmp_path / "out"), interval="200 milliseconds")
    stream = track_monthly_totals(
        Warehouse(spark, root).arriving_sales(DAILY), TODAY, sink
    )
    try:
        stream.query.processAllAvailable()
        staged_file = deliver(tmp_path / "staging", [make_sale(amount=5)])
        staged_file.rename(f"{root}/pos_daily.parquet/second.parquet")
        stream.query.processAllAvailable()
        stream.query.processAllAvailable()
        assert_rows_equal(stream.read().select("row_count", "total_sales"), [(2, 15)])
        assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
    finally:
        stream.query.stop()
