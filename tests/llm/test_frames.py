"""Tests that the shared DataFrame helpers spread skewed keys across multiple tasks."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

from pyspark.sql.functions import spark_partition_id

from tests.builders import frame
from tests.compare import collect_rows
from tillwatch.llm import frames
from tillwatch.runtime import session_settings


def test_replicate_rows_spreads_copies_across_partitions(spark):
    counts_df = frame(spark, "times long", [(0,), (2,), (205_001,)])
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        replicated_df = frames.replicate_rows(counts_df, "times", "number").select(
            "*", spark_partition_id()
        )
        rows = collect_rows(replicated_df)
    assert sorted(row[:2] for row in rows) == [
        (t, n) for t in (2, 205_001) for n in range(t)
    ]
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 3


def test_block_pairs_are_bounded_and_cover_all_pairs_of_skewed_key(spark):
    nodes_df = spark.range(400).selectExpr("id AS node", "if(id < 300, -1, id) AS key")
    block_pairs = defaultdict(list)
    for node, key, _, low, high in sorted(
        collect_rows(frames.assign_block_pairs(nodes_df, ["key"], 30))
    ):
        block_pairs[key, low, high].append(node)
    assert max(map(len, block_pairs.values())) < 90
    node_pairs = {
        pair
        for nodes in block_pairs.values()
        for pair in itertools.combinations(nodes, 2)
    }
    assert node_pairs == set(itertools.combinations(range(300), 2))
