"""Near-duplicate detection using SimHash fingerprints and exact vantage-point tree search.

Each tree node splits fingerprints by their Hamming distance from a vantage point. By the triangle
inequality, two fingerprints that are ``reach`` bits apart differ in that distance by at most
``reach``. If the branches overlap by that margin, every close pair shares at least one branch, so
no cross-branch comparisons are needed.

A three-bit overlap would replicate nearly a third of the fingerprints at every level. However, two
fingerprints within three bits are within one bit on at least one of their halves, so each half
gets its own tree with a one-bit overlap. The upper levels are Spark expressions that route
fingerprints to overlapping shards, and each task builds the rest of its shard's tree. For n
distinct fingerprints, the number of routed rows grows roughly as n^1.25.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    flatten,
    isnull,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillwatch.llm import arrays, frames
from tillwatch.llm.workers import ship_library
from tillwatch.operators.joins import lookup_join
from tillwatch.runtime import checkpoint, checkpoint_with_metrics

HASH_SEED = 42

# Fraction of a node's fingerprints routed to each branch, including the overlap.
_MAX_BRANCH_FRACTION = 0.6
_MIN_LEVELS = 3
_LEAF_SIZE = 192
_MAX_VANTAGE_ATTEMPTS = 4
_COMPARISONS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class HammingMetric:
    """Hamming distance over a contiguous bit range, with ``reach`` as the search radius."""

    first_bit: int
    width: int
    reach: int

    def distances(self, points: np.ndarray, vantage_point: np.uint64) -> np.ndarray:
        mask = np.uint64((2**self.width - 1) << self.first_bit)
        return np.bitwise_count((points ^ vantage_point) & mask)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the text's shingle hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = 50_000,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Reads ``doc_id`` and ``text``. Returns one row per input row, including duplicates, with its
    ``fingerprint``, the smallest id in its component (``component_id``) and ``component_size``.
    Null texts and texts with no words have fingerprint 0 and are linked like any other.
    ``component_id`` ignores null ids, so it is null only if every id in the component is null.
    """
    grouped_df = _group_by_simhash(
        documents, [], shingle_words, max_distance, shard_rows
    )
    return grouped_df.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = 50_000,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component found by ``near_duplicates``.

    The row with the smallest id is kept. Null ids sort last, and a row hash breaks ties.
    """
    digest = frames.row_digest(documents).alias("digest")
    grouped_df = _group_by_simhash(
        documents, [digest], shingle_words, max_distance, shard_rows
    )
    duplicates_df = checkpoint(
        grouped_df.filter("component_size > 1")
        .groupBy("root", "doc_id", "digest")
        .agg(count("*").alias("copies"))
    )
    first_row = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
    canonical_df = (
        duplicates_df.groupBy("root")
        .agg(first_row)
        .selectExpr("first.doc_id", "first.digest", "1 times")
    )
    by_row_key = duplicates_df.unionByName(
        canonical_df, allowMissingColumns=True
    ).groupBy("doc_id", "digest")
    return frames.repeat_documents(
        documents,
        by_row_key.agg(F.sum("copies").alias("copies"), count("times").alias("times")),
    )


def link_fingerprints(
    nodes: DataFrame, node_count: int, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all close pairs.

    ``nodes`` holds ``node_count`` distinct fingerprints. Each task emits at most one edge per
    fingerprint, regardless of how many pairs it finds. Oversized shards caused by dense clusters
    are split into block pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    tree_metrics = build_forest_metrics(max_distance)
    levels = max(
        _MIN_LEVELS,
        math.ceil(math.log(shard_rows / max(node_count, 1), _MAX_BRANCH_FRACTION)),
    )
    shards = array(
        *[_assign_shards(col("node"), metric, levels) for metric in tree_metrics]
    )
    routed_df = nodes.select("node", posexplode(shards).alias("tree", "shards"))
    routed_df = routed_df.select("node", "tree", explode("shards").alias("shard"))

    def build_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["node"].to_numpy())
        roots = np.arange(len(points))
        metric = tree_metrics[shard["tree"][0].as_py()]
        for left, right in find_close_pairs(
            points.view(np.uint64), metric, max_distance
        ):
            arrays.union_sets(roots, left, right)
        is_non_root = roots != np.arange(len(points))
        return pa.table(
            {"node": points[is_non_root], "other": points[roots[is_non_root]]}
        )

    block_pairs_df = frames.assign_block_pairs(
        routed_df, ["tree", "shard"], 2 * shard_rows
    )
    return block_pairs_df.groupBy("tree", "shard", "low", "high").applyInArrow(
        build_edges, "node long, other long"
    )


def build_forest_metrics(max_distance: int) -> list[HammingMetric]:
    """Build one metric per tree, so every close pair is within ``reach`` in at least one tree."""
    num_trees = max_distance // 2 + 1
    bounds = [64 * i // num_trees for i in range(num_trees + 1)]
    return [
        HammingMetric(low, high - low, max_distance // num_trees)
        for low, high in zip(bounds, bounds[1:])
    ]


def find_close_pairs(
    points: np.ndarray, metric: HammingMetric, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within ``max_distance`` bits.

    Only pairs that are also within ``metric.reach`` under ``metric`` are guaranteed to be found.
    """
    # Fall back to the full fingerprint when the tree's bit range cannot separate the points.
    metrics = (metric, HammingMetric(0, 64, max_distance))
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        if len(node_points) > _LEAF_SIZE and (
            branches := _split_by_vantage_point(node_points, metrics)
        ):
            stack += [indices[branch] for branch in branches]
            continue
        batch_size = _COMPARISONS_PER_BATCH // (len(node_points) + 1) + 1
        for start in range(0, len(node_points), batch_size):
            distances = np.bitwise_count(
                node_points[start : start + batch_size, None] ^ node_points[start:]
            )
            left, right = np.divmod(
                np.flatnonzero(distances <= max_distance), len(node_points) - start
            )
            yield indices[start + left[left < right]], indices[
                start + right[left < right]
            ]


def _split_by_vantage_point(
    points: np.ndarray, metrics: tuple[HammingMetric, ...]
) -> tuple[np.ndarray, ...]:
    """Return inner and outer branch masks for the first split that saves comparisons, if any."""
    for metric in metrics:
        for vantage_point in points[:: len(points) // _MAX_VANTAGE_ATTEMPTS]:
            distances = metric.distances(points, vantage_point)
            cumulative_counts = arrays.lengths_to_offsets(
                np.bincount(distances, minlength=65 + metric.reach)
            )
            comparisons = (
                cumulative_counts[metric.reach :] ** 2
                + (len(points) - cumulative_counts[:66]) ** 2
            )
            radius = comparisons.argmin()
            if comparisons[radius] < 0.9 * len(points) ** 2:
                return distances < radius + metric.reach, distances >= radius
    return ()


def _assign_shards(point: Column, metric: HammingMetric, levels: int) -> Column:
    """Return a fingerprint's shard ids: the tree nodes it reaches at depth ``levels``.

    Node ``n`` has children ``2n`` and ``2n + 1`` and uses the hash of ``n`` as its vantage point.
    The median distance from a random point is half the bit width, so these levels need no fitting.
    """
    radius = metric.width // 2

    def route_to_children(node: Column) -> Column:
        differing_bits = shiftrightunsigned(
            point.bitwiseXOR(xxhash64(node)), metric.first_bit
        )
        distance = bit_count(shiftleft(differing_bits, 64 - metric.width))
        inner_child = when(distance < radius + metric.reach, 2 * node)
        return array(inner_child, when(distance >= radius, 2 * node + 1))

    return aggregate(
        sequence(lit(1), lit(levels)),
        array(lit(1)).cast("array<long>"),
        lambda nodes, _: F.filter(
            flatten(transform(nodes, route_to_children)), lambda n: n.isNotNull()
        ),
    )


def _group_by_simhash(
    documents: DataFrame,
    extra_columns: list[Column],
    shingle_words: int,
    max_distance: int,
    shard_rows: int,
) -> DataFrame:
    """Return each document's id, ``extra_columns``, fingerprint and connected component."""
    ship_library(documents.sparkSession)

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        text_bytes = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        return pa.array(
            [fingerprint(text, shingle_words) for text in text_bytes], pa.int64()
        )

    fingerprints_df = checkpoint(
        documents.select(
            "doc_id", compute_fingerprints("text").alias("node"), *extra_columns
        )
    )
    nodes_df, metrics = checkpoint_with_metrics(
        fingerprints_df.groupBy("node").agg(
            F.min("doc_id").alias("least_id"), count("*").alias("members")
        ),
        count=count("*"),
    )
    edges_df = link_fingerprints(nodes_df, metrics["count"], max_distance, shard_rows)
    components_df = (
        frames.label_components(nodes_df, edges_df)
        .filter("component_size > 1")
        .drop("least_id")
    )
    return lookup_join(
        fingerprints_df, components_df, ["node"], "left", size="members"
    ).withColumns(
        {
            "fingerprint": col("node"),
            "component_id": coalesce("component_id", "doc_id"),
            "component_size": coalesce("component_size", lit(1)),
        }
    )
