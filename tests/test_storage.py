"""Tests for table and report storage, especially after failures. Corrupted text is synthetic."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import day, frame
from tests.compare import assert_rows_equal, collect_rows
from tillwatch.operators.merging import get_max_row_per_key, merge_keep_existing
from tillwatch.runtime import run_concurrently
from tillwatch.storage import updates
from tillwatch.storage.report import Report
from tillwatch.storage.table import Table


@pytest.fixture
def rows(spark):
    return lambda *pairs: frame(spark, "market string, value int", pairs)


@pytest.fixture
def open_table(spark, rows, tmp_path):
    """Return a factory that reopens the same table on each call, as a separate process would."""
    return lambda: Table(spark, str(tmp_path / "table"), rows().schema, ["market"])


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after other tasks have written their output."""
    value = when(col("id") < 7, col("id")).otherwise(raise_error("disk on fire"))
    return spark.range(8).select(
        lit("A").alias("market"), value.cast("int").alias("value")
    )


def test_missing_table_reads_as_empty_with_schema(open_table, rows):
    table = open_table()
    table.append(rows())
    assert not table.exists()
    assert table.read().dtypes == rows().dtypes
    assert table.read().isEmpty()


def test_replace_overwrites_exactly_the_partitions_in_scope(open_table, rows):
    open_table().append(rows(("A", 1), ("B", 2), ("C", 3)))
    open_table().append(rows(("A", 4), ("C", 5)))
    open_table().replace(rows(("A", 6)), {"market": ["A", "B"]})
    assert_rows_equal(open_table().read(), [("A", 6), ("C", 3), ("C", 5)])
    assert_rows_equal(open_table().read({"market": ["A"]}), [("A", 6)])


def test_arbitrary_partition_values_round_trip_with_ascii_paths(
    open_table, rows, tmp_path
):
    names = [
        "",
        "007",
        "a/b=c",
        "50%25",
        "Côte d'Or",
        "*[x]{y}",
        " ",
        "a\nb",
        "a+b",
        "2024-01-01",
    ]
    open_table().append(rows(*[(name, 1) for name in names]))
    open_table().replace(rows(*[(name, 2) for name in names]), {"market": names})
    assert_rows_equal(open_table().read(), [(name, 2) for name in names])
    assert all(path.name.isascii() for path in tmp_path.rglob("*"))


def test_read_returns_snapshot_usable_in_next_write(open_table, rows):
    table = open_table()
    table.append(rows(("A", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert_rows_equal(snapshot_df, [("A", 1)])
    assert_rows_equal(table.read(), [("A", 2)])


def test_failed_or_rejected_write_leaves_table_unchanged(spark, open_table, rows):
    table = open_table()
    table.append(rows(("A", 1)), labels=["first"])
    for write in (table.append, table.replace):
        with pytest.raises(SparkRuntimeException, match="disk on fire"):
            write(make_failing_df(spark), labels=["second"])
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace(rows(("B", 2)), {"market": ["A"]})
    with pytest.raises(ValueError, match="not partitioned by"):
        table.replace(rows(), {"value": [1]})
    with pytest.raises(TypeError, match="value:int"):
        table.append(frame(spark, "market string, value string", [("A", "1")]))
    assert_rows_equal(open_table().read(), [("A", 1)])
    assert open_table().labels() == {"first"}


def test_concurrent_writes_to_different_partitions_do_not_conflict(
    spark, open_table, rows
):
    open_table().append(rows(*[(market, 0) for market in "ABCD"]))
    writes = [
        partial(open_table().replace, rows((m, 1)), {"market": [m]}) for m in "ABC"
    ]
    run_concurrently(spark, writes)
    assert_rows_equal(open_table().read(), [("A", 1), ("B", 1), ("C", 1), ("D", 0)])


def test_compaction_preserves_rows_labels_and_old_files(open_table, rows, tmp_path):
    for index in range(3):
        open_table().append(rows(("A", 1)), labels=[f"load {index}"])
    original_files = set(tmp_path.rglob("*"))
    updates.compact(open_table())
    assert len(open_table().folders()) == 1
    assert len(open_table().stale_folders()) == len(open_table().labels()) == 3
    assert_rows_equal(open_table().read(), [("A", 1)] * 3)
    assert original_files <= set(tmp_path.rglob("*"))


@pytest.mark.usefixtures("at_both_sizes")
def test_append_new_rows_skips_existing_rows_and_keeps_batch_duplicates(
    open_table, rows
):
    updates.append_new_rows(open_table(), rows(("A", None), ("A", None)))
    for _ in range(2):
        updates.append_new_rows(open_table(), rows(*[("A", None), ("B", None)] * 20))
    assert_rows_equal(open_table().read(), [("A", None)] * 2 + [("B", None)] * 20)


@pytest.mark.usefixtures("at_both_sizes")
def test_append_if_no_overlap_skips_batch_only_for_overlapping_market(open_table, rows):
    first_counts_df = updates.append_if_no_overlap(
        open_table(), rows(("A", None), ("A", None))
    )
    second_counts_df = updates.append_if_no_overlap(
        open_table(), rows(("A", None), ("A", 2), ("B", None))
    )
    assert_rows_equal(first_counts_df, [("A", 2, 0, 2)])
    assert_rows_equal(second_counts_df, [("A", 2, 1, 0), ("B", 1, 0, 1)])
    assert_rows_equal(open_table().read(), [("A", None), ("A", None), ("B", None)])


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    make_monthly_df = partial(frame, spark, "month date, key string, value int")
    table = Table(spark, str(tmp_path), make_monthly_df([]).schema, ["month"])
    march, keys = day("2024-03-01"), ["month", "key"]
    updates.upsert(
        table, make_monthly_df([(march, "a", 1), (None, None, 1), (None, "b", 1)]), keys
    )
    march_folders = table.folders({"month": [march]})
    updates.upsert(table, make_monthly_df([(None, None, 2), (None, "c", 2)]), keys)
    updates.upsert(table, make_monthly_df([]), keys)
    assert_rows_equal(
        table.read(), [(march, "a", 1), (None, None, 2), (None, "b", 1), (None, "c", 2)]
    )
    assert table.folders({"month": [march]}) == march_folders


def test_merge_keeps_existing_array_when_scalar_columns_match(spark):
    make_report_df = partial(frame, spark, "id int, names array<string>")
    existing_df = make_report_df([(1, ["old"]), (1, ["old"]), (None, ["old"])])
    incoming_df = make_report_df([(1, ["z"]), (None, ["z"]), (2, ["z"])])
    expected = [(1, ["old"]), (None, ["old"]), (2, ["z"])]
    assert_rows_equal(merge_keep_existing(existing_df, incoming_df), expected)
    assert_rows_equal(
        merge_keep_existing(make_report_df(expected), incoming_df), expected
    )


def test_max_row_per_key_ranks_nulls_lowest(spark):
    versions = [("a", 9, None), ("a", None, -5), ("a", 1, -5), ("b", None, None)]
    versions_df = frame(spark, "key string, value int, age int", versions)
    assert_rows_equal(
        get_max_row_per_key(versions_df, ["key"], ["age"]),
        [("a", 1, -5), ("b", None, None)],
    )


def test_report_round_trip_is_lossless(spark, tmp_path):
    texts = [None, "", "null", ' "a",\\n ', "a\r\nb\x00\x85 ", "抹茶😀", "x" * 50_000]
    values = (
        f"{10**20}.000000001",
        0.1 + 0.2,
        "2024-02-29",
        "2024-03-04 10:00:00.000001",
    )
    schema = (
        "text string, amount decimal(38,9), share double, sold date, loaded timestamp"
    )
    input_df = frame(
        spark, schema, [(text, *values) for text in texts] + [(None,) * 5] * 2
    )
    report = Report(
        spark, str(tmp_path), {"all": input_df.schema, "none": input_df.schema}
    )
    report.export({"all": input_df, "none": input_df.limit(0)})
    assert sorted(map(repr, collect_rows(report.read("all")))) == sorted(
        map(repr, collect_rows(input_df))
    )
    assert_rows_equal(report.row_counts(), [("all", 9), ("none", 0)])


def test_export_merges_into_existing_report_atomically(spark, rows, tmp_path):
    def open_report():
        return Report(
            spark, str(tmp_path), dict.fromkeys(["one", "two"], rows().schema)
        )

    open_report().export({"one": rows(("A", None), ("A", None)), "two": rows()})
    with pytest.raises(SparkRuntimeException, match="disk on fire"):
        open_report().export({"one": rows(("lost", 1)), "two": make_failing_df(spark)})
    assert_rows_equal(open_report().read("one"), [("A", None)] * 2)

    open_report().export({"one": rows(("A", None), ("B", 1)), "two": rows()})
    assert_rows_equal(open_report().read("one"), [("A", None), ("B", 1)])
