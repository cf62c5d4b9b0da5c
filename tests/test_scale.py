"""Scalability tests covering query plans and data skew handling."""

from __future__ import annotations

import contextlib
import io
import math
import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from tests.builders import LARGE_DATA_CONF, TODAY, frame
from tests.compare import assert_rows_equal, collect_rows
from tillwatch import runtime, tuning
from tillwatch.jobs import coverage, faults, keys, rows
from tillwatch.jobs.defaults import build_single_row_checks
from tillwatch.models.unusual_rows import rank_by_score
from tillwatch.operators import joins
from tillwatch.operators.dormancy import dormant_series, sales_drops
from tillwatch.operators.duplicates import duplicate_rows, flag_duplicates
from tillwatch.operators.findings import check_rows
from tillwatch.operators.joins import join_null_safe, lookup_join, sparse_join
from tillwatch.operators.running import with_running_total
from tillwatch.plans.run import QualityRun
from tillwatch.runtime import session_settings
from tillwatch.sources.feeds import Feed
from tillwatch.sources.warehouse import DAILY, Warehouse

# The JVM interprets larger methods instead of JIT-compiling them, which is many times slower.
MAX_JIT_METHOD_BYTES = 8000

NO_AQE_CONF = {
    **LARGE_DATA_CONF,
    tuning.HOT_GROUP_ROWS.setting: "200",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def warehouse(spark, sample_data):
    return Warehouse(spark, sample_data / "sf0.001")


def get_query_plan(df, mode="formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_max_partition_share(df) -> float:
    sizes = [row[1] for row in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.fixture
def shuffled(monkeypatch) -> list:
    """Capture the left input of each shuffle join, partitioned the same way as in the join."""
    join_inputs = []

    def spy_join(left, right, keys, how, large=False):
        if large:
            join_inputs.append(left.repartition(xxhash64(*keys), *keys))
        return join_null_safe(left, right, keys, how, large=large)

    monkeypatch.setattr(joins, "join_null_safe", spy_join)
    return join_inputs


def test_row_checks_use_single_column_pruned_scan_without_shuffle(warehouse):
    plan = get_query_plan(
        check_rows(
            warehouse.sales(DAILY), build_single_row_checks(TODAY), {"XA": "Aland"}
        )
    )
    [read_schema] = re.findall("ReadSchema: .*", plan)
    assert "bq_job_name" not in read_schema
    assert "Exchange" not in plan and "Python" not in plan


def test_market_and_checkpoint_filters_are_pushed_down_to_both_scans(
    warehouse, tmp_path
):
    suite = QualityRun(warehouse, str(tmp_path), TODAY, ["XA"]).suite
    pushed_filters = re.findall("PushedFilters: .*", get_query_plan(suite.slice))
    assert len(pushed_filters) == 2
    for filters in pushed_filters:
        assert (
            "EqualTo(market,XA)" in filters
            and "GreaterThanOrEqual(sales_date" in filters
        )


def test_late_row_filters_are_pushed_down_to_both_scans(spark, warehouse, tmp_path):
    suite = QualityRun(warehouse, str(tmp_path), TODAY).suite
    late_dfs = suite.findings_out_of_reach(suite.sales), coverage.unscanned_rows(
        spark, warehouse.root
    )
    for df in late_dfs:
        pushed_filters = re.findall("PushedFilters: .*sales_date.*", get_query_plan(df))
        assert len(pushed_filters) == 2
        for filters in pushed_filters:
            assert "LessThan(sales_date" in filters
            assert "GreaterThanOrEqual(bq_insert_timestamp" in filters


def test_feed_partitions_are_pruned_by_market_and_date(spark, warehouse, tmp_path):
    feed = warehouse.feeds[0]
    partitioned_feed = Feed(feed.name, str(tmp_path / "split"))
    feed.read(spark).limit(5).write.partitionBy("market", "sales_date").parquet(
        partitioned_feed.source
    )
    run = QualityRun(
        Warehouse(spark, warehouse.root, [partitioned_feed]),
        str(tmp_path),
        TODAY,
        ["XA"],
    )
    assert re.search(
        r"PartitionFilters: .*market.*sales_date", get_query_plan(run.suite.slice)
    )


def test_codegen_for_all_market_rules_stays_within_jit_limit(
    spark, warehouse, tmp_path
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        findings_df = QualityRun(warehouse, str(tmp_path), TODAY).suite.row_findings()
        for df in (findings_df, rows.control_char_count(spark, warehouse.root)):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
            )
            assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES


def test_ranking_applies_partial_limit_before_shuffle(spark, warehouse):
    assert "row_number(), 20, Partial" in get_query_plan(
        faults.worst_stores(spark, warehouse.root)
    )


def test_lookup_join_broadcasts_only_within_size_threshold(spark):
    left_df = frame(spark, "key int", [(1,)])
    conf = {**LARGE_DATA_CONF, tuning.MAX_BROADCAST_BYTES.setting: "1000"}
    with session_settings(spark, conf):
        for length, is_broadcast in [(900, True), (1100, False)]:
            right_df = frame(spark, "key int, text string", [(1, "x" * length)])
            assert (
                "Broadcast" in get_query_plan(lookup_join(left_df, right_df, ["key"]))
            ) == is_broadcast


def test_retailer_lookup_is_broadcast_only_when_files_are_small(spark, warehouse):
    assert "Broadcast" in get_query_plan(
        keys.retailer_lookup_check(spark, warehouse.root)
    )
    with session_settings(spark, LARGE_DATA_CONF):
        assert "Broadcast" not in get_query_plan(
            keys.retailer_lookup_check(spark, warehouse.root)
        )


@pytest.mark.parametrize("join", [lookup_join, sparse_join])
@pytest.mark.parametrize("size", ["size", None])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("as_if_large")
def test_salted_join_matches_unsalted_join(spark, how, size, join):
    skewed_rows = [
        (key, n % 3) for key in ("hot", None, "hot but unmatched") for n in range(40)
    ]
    left_df = frame(
        spark, "key string, n int", [*skewed_rows, ("cold", 0), ("unmatched", 0)]
    )
    right_df = frame(
        spark, "key string, size int", [("hot", 40), (None, 40), ("cold", 1), ("x", 99)]
    )
    expected = collect_rows(join_null_safe(left_df, right_df, ["key"], how))
    assert_rows_equal(join(left_df, right_df, ["key"], how, size=size), expected)


@pytest.mark.parametrize("join", [lookup_join, sparse_join])
@pytest.mark.usefixtures("at_both_sizes")
def test_join_keys_match_across_numeric_types_and_signed_zeros(spark, join):
    left_df = frame(spark, "id int, share double", [(1, -0.0), (2, math.nan), (3, 1.0)])
    right_df = frame(
        spark, "id bigint, share double", [(1, 0.0), (2, math.nan), (2**40, 1.0)]
    )
    assert_rows_equal(
        join(left_df, right_df, ["id", "share"]).select("id"), [(1,), (2,)]
    )


def test_skewed_exact_duplicates_are_distributed_across_partitions(spark):
    skewed_df = spark.range(0, 60_000, 1, 64).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    with session_settings(spark, NO_AQE_CONF):
        salted_by_count_df = duplicate_rows(skewed_df, ["key"])
        salted_by_sample_df = lookup_join(
            skewed_df, skewed_df.filter("key > 0"), ["key"], "left_anti"
        )
        for df in (salted_by_count_df, salted_by_sample_df):
            assert df.count() == 20_000
            assert get_max_partition_share(df) < 0.3


def test_skewed_sales_series_is_distributed_across_partitions(spark):
    sales_df = spark.range(0, 40_000, 1, 64).selectExpr(
        "'hot' AS prod_key",
        "make_date(2024, 1 + id % 2, 1 + id % 27) AS sales_date",
        "cast(if(id % 2 = 0, 100, 1) AS decimal(38,9)) AS pos_sales_amt",
    )
    with session_settings(spark, NO_AQE_CONF):
        drops_df = sales_drops(sales_df, ["prod_key"])
        assert drops_df.count() == 20_000
        assert get_max_partition_share(drops_df) < 0.3


@pytest.mark.parametrize("operator", [sales_drops, dormant_series])
@pytest.mark.parametrize("filter_keys", ["1", "100000"])
def test_high_volume_month_without_baseline_does_not_skew_join(
    spark, shuffled, operator, filter_keys
):
    """An undersized filter fails to exclude the month, so salting distributes its rows instead."""
    sales_df = spark.range(0, 40_000, 1, 16).selectExpr(
        "if(id < 3000, string(id DIV 3), 'hot') AS prod_key",
        "make_date(2024, 1 + id % 3, 1 + id % 28) AS sales_date",
        "cast(array(100 + id, 1 + id / 1e6, id DIV 3000)[int(id % 3)] AS decimal(38,9)) AS amount",
    )
    with session_settings(
        spark, {**NO_AQE_CONF, tuning.MAX_FILTER_KEYS.setting: filter_keys}
    ):
        assert operator(
            sales_df.withColumnRenamed("amount", "pos_sales_amt"), ["prod_key"]
        ).count()
        [join_input_df] = shuffled
        assert get_max_partition_share(join_input_df) < 0.3
        assert (join_input_df.count() == 40_000) == (filter_keys == "1")


@pytest.mark.parametrize(("filter_keys", "passes"), [("100000", 1), ("80", 3)])
def test_full_rows_are_shuffled_only_for_duplicate_candidates(
    spark, shuffled, filter_keys, passes
):
    keys_df = spark.range(20_000).selectExpr(
        "id", "if(id % 100 = 1, id - 1, id) AS key"
    )
    date_expr = "if(key < 900, NULL, date_add(DATE '2024-01-01', int(key DIV 1000)))"
    sales_df = keys_df.withColumn("sales_date", expr(date_expr))
    key_columns = ["key", "sales_date"]
    with session_settings(
        spark, {**NO_AQE_CONF, tuning.MAX_FILTER_KEYS.setting: filter_keys}
    ):
        flagged_df = flag_duplicates(sales_df, key_columns).select("id", "duplicate")
        assert_rows_equal(flagged_df, [(n, n % 100 < 2) for n in range(20_000)])
        assert len(shuffled) == passes
        assert 400 <= sum(df.count() for df in shuffled) < 400 + 0.06 * 20_000


def test_running_total_accumulates_across_buckets(spark):
    data = [(key, n // 4, n, n % 3) for key in ("a", None) for n in range(20)]
    df = frame(spark, "key string, lane int, n int, value int", data)
    totals_df = with_running_total(df, col("value"), "before", ["key"], "lane", ["n"])
    assert_rows_equal(
        totals_df, [(*row, sum(n % 3 for n in range(row[2]))) for row in data]
    )


def test_single_retailer_ranking_is_distributed_across_partitions(spark):
    scored_df = spark.range(5_000).selectExpr(
        "'XA' market", "1 retailer_id", "3 + id / 1e3 AS score"
    )
    with session_settings(spark, NO_AQE_CONF):
        ranked_df = rank_by_score(scored_df)
        assert [row[-1] for row in sorted(collect_rows(ranked_df))] == list(
            range(5_000, 0, -1)
        )
        assert get_max_partition_share(ranked_df.filter("unusual_rank > 0")) < 0.3


def test_salted_partitioning_is_deterministic_after_shuffle_output_loss(spark):
    shuffled_df = (
        spark.range(3000).selectExpr("id % 3 AS key", "id % 700 AS n").repartition("n")
    )
    with session_settings(spark, NO_AQE_CONF):
        partitioned_df = duplicate_rows(shuffled_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        expected = sorted(partitioned_df.collect())
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert sorted(partitioned_df.collect()) == expected


def test_collect_small_raises_above_row_limit(spark):
    assert len(runtime.collect_small(spark.range(10), "markets", limit=10)) == 10
    with pytest.raises(ValueError, match="at most 10 markets"):
        runtime.collect_small(spark.range(11), "markets", limit=10)


def test_cached_if_small_respects_size_limit_and_unpersists_on_exit(spark):
    df = spark.range(3)
    with session_settings(spark, {tuning.MAX_CACHED_BYTES.setting: "3"}):
        for size, is_cached in [(3, True), (4, False)]:
            with runtime.cached_if_small(df, size):
                assert df.is_cached == is_cached
            assert not df.is_cached


def test_default_output_uses_session_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert spark.conf.get(runtime.CHECKPOINT_SETTING) in runtime.resolve_output_dir(
        spark, None
    )
    assert runtime.get_shared_dir(spark) == runtime.get_shared_dir(spark)


def test_cluster_never_falls_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
