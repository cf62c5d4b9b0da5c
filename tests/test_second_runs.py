"""Compare jobs run twice on the same output against single-run reference SQL applied twice."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.builders import TODAY, frame
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows
from tillwatch.jobs import logs_sql, runs, shared_sql
from tillwatch.plans.results import ALL_RESULTS, AppendOnlyLog
from tillwatch.storage import location
from tillwatch.storage.publication import PublicationStore
from tillwatch.storage.table import Table

FIRST_RUN_DATE = "2024-11-01"

NEXT_CHECKPOINTS = f"""
SELECT market, greatest(latest_date, max(sales_date) FILTER (sales_date <= {shared_sql.TODAY}))
FROM run_checkpoints LEFT JOIN {shared_sql.INCREMENTAL_ROWS} USING (market) GROUP BY market, latest_date
"""


def run_once(
    data_dir: str, run_date: str, overrides: dict[str, pa.Table]
) -> tuple[dict, dict]:
    """Run the reference SQL with input table overrides and return the results and new checkpoints."""
    with connect_duckdb(data_dir) as conn:
        for name, table in overrides.items():
            conn.execute(f"DROP VIEW {name}")
            conn.register(name, table)

        def run_query(query: str) -> pa.Table:
            return conn.sql(query.replace(str(TODAY), run_date)).to_arrow_table()

        results = {
            result.name: run_query(getattr(logs_sql, result.name.upper()))
            for result in ALL_RESULTS
        }
        return results, dict(collect_rows(run_query(NEXT_CHECKPOINTS)))


def run_twice(data_dir: str, lookback: timedelta) -> list[tuple[dict, dict]]:
    """Return the expected state after each run as (rows by result, checkpoints by market)."""
    with connect_duckdb(data_dir) as conn:
        load_filter = f"WHERE {shared_sql.LOAD_DATE} < DATE '{FIRST_RUN_DATE}'"
        feeds = ("pos_daily", "pos_monthly")
        snapshots = {
            feed: conn.sql(f"SELECT * FROM {feed} {load_filter}").to_arrow_table()
            for feed in feeds
        }
    first_results, first_checkpoints = run_once(data_dir, FIRST_RUN_DATE, snapshots)

    start_dates = [
        checkpoint and checkpoint - lookback
        for checkpoint in first_checkpoints.values()
    ]
    state = {
        "run_checkpoints": pa.table(
            {"market": list(first_checkpoints), "latest_date": start_dates}
        )
    }
    for entity in ("retailer", "product"):
        log = first_results[f"missing_{entity}_log"]
        state[f"{entity}_gap_history"] = log.rename_columns(
            {"columns": "error_columns"}
        )
    second_results, second_checkpoints = run_once(data_dir, str(TODAY), state)

    def get_dedup_key(row: dict) -> tuple:
        return tuple(value for value in row.values() if not isinstance(value, float))

    before = {name: table.to_pylist() for name, table in first_results.items()}
    after = {name: table.to_pylist() for name, table in second_results.items()}
    for name in (
        result.name for result in ALL_RESULTS if isinstance(result, AppendOnlyLog)
    ):
        existing_keys = set(map(get_dedup_key, before[name]))
        after[name] = before[name] + [
            row for row in after[name] if get_dedup_key(row) not in existing_keys
        ]
    return [(before, first_checkpoints), (after, second_checkpoints)]


def test_lookback_run_appends_only_new_rows(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    lookback = timedelta(days=92)
    (before, first_checkpoints), (after, second_checkpoints) = run_twice(
        data_dir, lookback
    )
    profiles = pq.read_table(
        f"{data_dir}/market_profiles.parquet", columns=["market", "country"]
    )
    country = dict(collect_rows(profiles))["XA"]
    checkpoint = first_checkpoints["XA"]
    expected = []
    for name in before:
        old, new = (
            [r for r in run[name] if r["country"] == country] for run in (before, after)
        )
        late_count = sum(
            (row.get("sales_date") or checkpoint) < checkpoint
            for row in new[len(old) :]
        )
        expected.append(
            (
                "XA",
                name,
                checkpoint - lookback,
                len(old),
                len(new),
                late_count,
                second_checkpoints["XA"],
            )
        )
    assert sum(row[5] for row in expected) > 0
    assert_rows_equal(runs.lookback_quality_run(spark, data_dir), expected)


def test_published_parquet_contains_exactly_the_current_results(
    spark, sample_data, tmp_path
):
    data_dir = str(sample_data / "sf0.001")
    counts = Counter()
    last_dates = {}
    results_by_run = [results for results, _ in run_twice(data_dir, timedelta(0))]
    for run_number, results in enumerate(results_by_run, start=1):
        for name, row in (
            (name, row) for name, rows in results.items() for row in rows
        ):
            key = run_number, name, row["country"]
            dates = [
                last_dates.get(key),
                *map(row.get, ["sales_date", "period_end_date", "month"]),
            ]
            counts[key], last_dates[key] = counts[key] + 1, max(
                filter(None, dates), default=None
            )
    summary_df = runs.published_results(
        spark, data_dir, output=str(tmp_path), retire=True
    )
    assert_rows_equal(
        summary_df, [(*key, count, last_dates[key]) for key, count in counts.items()]
    )
    for name, rows in results_by_run[-1].items():
        assert_rows_equal(
            pq.read_table(tmp_path / "published" / name), [row.values() for row in rows]
        )
    assert len(list((tmp_path / "monthly_totals").glob("write-*"))) == 1
    assert not list((tmp_path / "published" / "_editions").iterdir())


def test_publication_changes_only_after_new_version_is_fully_written(
    spark, tmp_path, monkeypatch
):
    df = frame(spark, "n int", [(1,), (1,)])
    table = Table(spark, f"{tmp_path}/table", df.schema)
    published_dir = tmp_path / "out" / "numbers"
    store = PublicationStore(spark, str(published_dir.parent))
    store.publish({"numbers": table})
    assert pq.read_table(published_dir).to_pydict() == {"n": []}

    table.append(df)
    store.publish({"numbers": table})
    files_before = set(published_dir.iterdir())
    store.publish({"numbers": table})
    table.append(df)
    monkeypatch.setattr(
        table, "read", lambda: df.filter(raise_error("disk full").isNull())
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.publish({"numbers": table})
    assert set(published_dir.iterdir()) == files_before
    assert pq.read_table(published_dir).to_pydict() == {"n": [1, 1]}


def test_retire_deletes_only_superseded_writes_from_current_process(
    spark, tmp_path, monkeypatch
):
    df = frame(spark, "n int", [(1,)])
    table = Table(spark, str(tmp_path), df.schema)
    table.replace(df)
    other_process_dir = table.folders()[0].rstrip("/")
    monkeypatch.setattr(location, "_own_folders", set())
    for _ in range(2):
        table.replace(df)
    table.retire()
    assert table.stale_folders() == [other_process_dir]
    assert_rows_equal(table.read(), [(1,)])
