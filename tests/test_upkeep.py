"""Tests for incremental table updates and monthly backfills."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    TODAY,
    day,
    deliver,
    retailers,
    make_sale,
    sales,
    write_table,
    write_warehouse,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tillwatch.jobs import faults, upkeep, upkeep_sql
from tillwatch.plans.backfill import FaultArchive
from tillwatch.plans.deliveries import LatestSales
from tillwatch.plans.quarantine import ValidatedSales

JANUARY, FEBRUARY, MARCH = (day(f"2024-0{month}-01") for month in (1, 2, 3))

LOADS = {
    "a": [
        make_sale(id=9, amount=1),
        make_sale(store="S2", id=None, amount=5),
        make_sale(store=None),
    ],
    "b": [
        make_sale(id=1, amount=2, updated="2024-04-01 00:00:00"),
        make_sale(id=99, amount=3, updated=None),
        make_sale(store="S2", id=-1, amount=None),
        make_sale(day="2023-01-01"),
    ],
}


@pytest.mark.parametrize("order", ["aba", "ba"])
def test_keeps_latest_version_regardless_of_load_order(spark, tmp_path, order):
    for load_name in order:
        latest_sales = LatestSales(spark, str(tmp_path))
        latest_sales.load(sales(spark, LOADS[load_name]))
    latest_df = latest_sales.read().select(
        "store_key", "transaction_key", "pos_sales_amt"
    )
    assert_rows_equal(latest_df, [("S1", 1, 2), ("S2", -1, None), ("S1", 1, 10)])
    assert latest_sales.rejects.read().count() == 1


def test_rerun_upserts_new_files_without_rewriting_other_months(spark, tmp_path):
    root = write_warehouse(tmp_path / "in", LOADS["b"])
    output = str(tmp_path / "out")
    latest_sales = LatestSales(spark, output)
    old_partition = {"month": [day("2023-01-01")]}
    upkeep.newest_version_upsert(spark, root, output=output)
    [original_folder] = latest_sales.table.folders(old_partition)

    deliver(
        root,
        [*LOADS["a"], make_sale(id=7, store="S2", loaded=None), make_sale(store="S3")],
    )
    for cutoff in (day("2024-07-01"), day("2024-07-01"), JANUARY):
        result_df = upkeep.newest_version_upsert(
            spark, root, cutoff=cutoff, output=output
        )
        assert (
            assert_matches_sql(result_df, upkeep_sql.NEWEST_VERSION_UPSERT, root) == 4
        )
    assert latest_sales.table.folders(old_partition) == [original_folder]
    assert latest_sales.rejects.read().count() == 1


def test_totals_refresh_is_idempotent_and_updates_only_affected_months(spark, tmp_path):
    root = write_warehouse(
        tmp_path / "in", [make_sale(day=JANUARY), make_sale(day=FEBRUARY)]
    )

    def refresh(**options):
        totals_df = upkeep.monthly_totals_refresh(
            spark, root, output=str(tmp_path / "out"), **options
        )
        return totals_df.toArrow()

    refresh(today=day("2024-01-31"))
    late_fields = {"amount": None, "loaded": "2024-10-20 08:00:00"}
    deliver(
        root,
        [make_sale(day=FEBRUARY, **late_fields), make_sale(day=MARCH, **late_fields)],
    )
    for _ in range(2):
        assert_rows_equal(
            refresh(today=TODAY).select(["month", "total_sales", "total_quantity"]),
            [(JANUARY, 10, 2), (FEBRUARY, 10, 4), (MARCH, None, 2)],
        )
        assert_rows_equal(
            refresh(cutoff=day("2024-10-02")).drop_columns("market"),
            [
                (JANUARY, 10, 2, 10, "kept"),
                (FEBRUARY, 10, 4, 10, "updated"),
                (MARCH, None, 2, None, "inserted"),
            ],
        )

    # A file may have old or null load timestamps, and may be overwritten with different rows.
    redelivered_file = deliver(
        root, [make_sale(day=JANUARY, loaded=None), make_sale(day=JANUARY, amount=3)]
    )
    refresh()
    write_table(redelivered_file, [make_sale(day=MARCH, amount=4)])
    later_cutoff = {"cutoff": day("2024-11-01")}
    assert_rows_equal(
        refresh(**later_cutoff),
        collect_rows(upkeep.monthly_totals_refresh(spark, root, **later_cutoff)),
    )


def test_each_row_is_written_unchanged_to_either_clean_or_quarantine(spark, tmp_path):
    valid_rows = [make_sale(store="S2")]
    invalid_rows = [make_sale(), make_sale(), make_sale(store="S3", amount=-1)]
    tables = ValidatedSales(spark, str(tmp_path))
    for _ in range(2):
        tables.rebuild(sales(spark, valid_rows + invalid_rows), retailers(spark))
    assert_rows_equal(tables.clean(), collect_rows(sales(spark, valid_rows)))
    assert_rows_equal(
        tables.quarantine().drop("faults"), collect_rows(sales(spark, invalid_rows))
    )
    assert [
        len(pq.read_table(tmp_path / name)) for name in ("clean", "quarantine")
    ] == [1, 3]


def test_reprocessing_a_month_replaces_only_its_violations(spark, tmp_path):
    archive = FaultArchive(spark, str(tmp_path))
    invalid_rows = [
        make_sale(day=JANUARY, amount=-1),
        make_sale(day="2024-02-29", amount=-2),
        make_sale(day=None),
    ]
    archive.backfill(sales(spark, invalid_rows), retailers(spark), "first")
    archive.redo(
        sales(spark, [make_sale(day=JANUARY)]), retailers(spark), [JANUARY], "second"
    )
    expected = [("XA", FEBRUARY, "negative", 1, 2), ("XA", None, "missing", 1, 10)]
    assert_rows_equal(archive.counts(), expected)

    archive.backfill(sales(spark, [make_sale()]), retailers(spark), "third")
    assert archive.counts().isEmpty()


def test_interrupted_backfill_resumes_with_remaining_months(spark, tmp_path):
    attempted_months = []

    class FailOnceArchive(FaultArchive):
        def redo(self, sales, retailers, months, revision):
            attempted_months.extend(months)
            if len(attempted_months) == 2:
                raise OSError("cluster went away")
            super().redo(sales, retailers, months, revision)

    months = [JANUARY, FEBRUARY, MARCH]
    sales_df = sales(spark, [make_sale(day=month, amount=-1) for month in months])
    with pytest.raises(OSError, match="cluster went away"):
        FailOnceArchive(spark, str(tmp_path)).backfill(
            sales_df, retailers(spark), "one", rows_per_step=1
        )
    archive = FailOnceArchive(spark, str(tmp_path))
    archive.backfill(sales_df, retailers(spark), "one", rows_per_step=2)
    assert attempted_months == [JANUARY, FEBRUARY, FEBRUARY, MARCH]
    assert_rows_equal(
        archive.counts(), [("XA", month, "negative", 1, 1) for month in months]
    )


def test_supports_sentinel_dates_in_sales_and_checkpoints(spark, tmp_path):
    root = write_warehouse(
        tmp_path,
        [make_sale(day=date.min, amount=-1), make_sale(day=date.max, amount=-1)],
        run_checkpoints=[{"market": "XA", "latest_date": date.min}],
    )
    months_df = faults.history_backfill(spark, root).select("month")
    assert_rows_equal(months_df, [(date.min,), (day("9999-12-01"),)])
    assert upkeep.incremental_slice(spark, root).count() == 2
