"""Test embedding near-duplicate detection against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.builders import frame
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import reference_connected_components
from tillwatch.llm.pivot_index import PivotIndex


def embeddings(spark, rows):
    extended_rows = [(*row, "clash", 1) for row in rows]
    return frame(
        spark,
        "vec_id long, embedding array<double>, node string, kept int",
        extended_rows,
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_neighbours(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def build_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    return (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def test_chains_duplicates_and_tiled_dense_cluster_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.normal(size=(300, 64)))
    chains = [base_vectors[:20]]
    for _ in range(4):
        chains.append(generate_neighbours(chains[-1], 0.94, rng))
    dense_cluster = [
        generate_neighbours(base_vectors[[50] * 100], cosine, rng)
        for cosine in (0.995, 0.96)
    ]
    vectors = rng.permutation(
        np.vstack([base_vectors, *chains, *dense_cluster, base_vectors[[50] * 30]])
    )
    adjacency = build_adjacency_matrix(vectors)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), min(members), n == min(members))
        for n, members in components.items()
    ]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    assert_rows_equal(
        PivotIndex(block_rows=80).near_duplicates(embeddings_df), expected
    )


def test_high_recall_and_no_false_positives_at_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.normal(size=(1_200, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            *[
                generate_neighbours(base_vectors, 0.9 + delta, rng)
                for delta in (1e-9, -1e-9)
            ],
        ]
    )
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = PivotIndex()
    result = index.near_duplicates(embeddings_df).toArrow()
    degrees = np.array([row[1] for row in sorted(collect_rows(result))])
    true_degrees = build_adjacency_matrix(vectors).sum(1)
    assert (degrees <= true_degrees).all()
    assert degrees.sum() / true_degrees.sum() >= 0.97
    assert (
        index.recall(embeddings_df, spark.createDataFrame(result))
        == degrees.sum() / true_degrees.sum()
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = list(enumerate(invalid_vectors, start=100))
    rows += [
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [1e300, -0.0]),
        (None, [1e-300, 0.0]),
    ]
    rows += [
        (3, [-3.0, 0.0]),
        (5, [3.0, 0.0, 0.0]),
        (4, [3.0, 0.0, 0.1]),
        (None, [0.0, 1.0]),
    ]
    expected = [(n, 0, n, True) for n in [3, *range(100, 112)]] + [
        (None, 0, None, False)
    ]
    expected += [(n, 3, 1, n == 1) for n in (1, 1, 2, None)] + [
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    assert_rows_equal(PivotIndex().near_duplicates(embeddings(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(PivotIndex().near_duplicates(embeddings(spark, [])), [])
