"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.builders import frame
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_connected_components,
    lower_ascii,
    generate_text,
    words_in,
)
from tillwatch.llm import simhash


def reference_fingerprint(text: str | None) -> int:
    words = words_in(lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = [
        2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(63) if bits[bit]) - (bits[63] << 63)


def brute_force_close_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    fingerprints = fingerprints.view(np.uint64)
    is_close = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    return set(map(tuple, np.argwhere(np.triu(is_close, 1)).tolist()))


def generate_skewed_fingerprints(count: int) -> np.ndarray:
    """Generate fingerprints: two thirds in pairs a few bits apart, a third in one dense cluster."""
    rng = np.random.default_rng(count)
    base = rng.integers(2**64, size=count // 3, dtype=np.uint64)

    def generate_flip_masks() -> np.ndarray:
        bits = np.uint64(1) << rng.integers(64, size=(len(base), 6), dtype=np.uint64)
        return np.bitwise_or.reduce(bits * (rng.random(bits.shape) < 0.6), axis=1)

    return np.unique(
        np.concatenate(
            [base, base ^ generate_flip_masks(), base[0] ^ generate_flip_masks()]
        )
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4, 7])
def test_forest_search_matches_brute_force(max_distance):
    fingerprints = generate_skewed_fingerprints(3_000)
    actual = {
        pair
        for metric in simhash.build_forest_metrics(max_distance)
        for left, right in simhash.find_close_pairs(fingerprints, metric, max_distance)
        for pair in zip(left.tolist(), right.tolist())
    }
    assert actual == brute_force_close_pairs(fingerprints, max_distance)


@pytest.mark.parametrize("max_distance", [3, 4])
def test_components_are_preserved_across_shards_and_in_oversized_shards(
    spark, max_distance
):
    fingerprints = generate_skewed_fingerprints(1_500).view(np.int64)
    nodes_df = frame(spark, "node long", zip(fingerprints.tolist()))
    edges = collect_rows(
        simhash.link_fingerprints(
            nodes_df, len(fingerprints), max_distance, shard_rows=80
        )
    )
    reference_edges = [
        fingerprints[list(pair)].tolist()
        for pair in brute_force_close_pairs(fingerprints, max_distance)
    ]
    assert reference_connected_components(
        fingerprints.tolist(), edges
    ) == reference_connected_components(fingerprints.tolist(), reference_edges)


@pytest.fixture(scope="module")
def grouped() -> list[tuple]:
    """Return each row with its fingerprint and the row indices in its connected component."""
    base_text = generate_text(1, 2_000)
    rows = [
        *EDGE_CASE_ROWS,
        (30, base_text, "a"),
        (29, base_text.upper(), "a"),
        (31, f"{base_text} more", "b"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text, _ in rows]
    groups = reference_connected_components(
        range(len(rows)), brute_force_close_pairs(np.array(fingerprints), 3)
    )
    assert len(groups[len(rows) - 1]) == 3
    return [(row, fingerprints[i], groups[i]) for i, row in enumerate(rows)]


def least_id(grouped: list[tuple], group: frozenset) -> int | None:
    return min({grouped[i][0][0] for i in group} - {None}, default=None)


def test_edge_case_document_groups_match_brute_force(spark, grouped):
    expected = [
        (row[0], fingerprint, least_id(grouped, group), len(group))
        for row, fingerprint, group in grouped
    ]
    assert_rows_equal(
        simhash.near_duplicates(documents(spark, [row for row, _, _ in grouped])),
        expected,
    )


@pytest.mark.usefixtures("at_both_sizes")
def test_deduplication_keeps_one_row_per_group(spark, grouped):
    rows = [row for row, _, _ in grouped]
    corpus_df = documents(spark, rows + [(10, generate_text(10, 80), "a")] * 30)
    deduplicated_df = simhash.drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    actual = deduplicated_df.select("doc_id", "text", "source").toArrow()
    assert set(collect_rows(actual)) <= set(rows)
    groups = {group for _, _, group in grouped}
    assert_rows_equal(
        actual.select(["doc_id"]), [(least_id(grouped, group),) for group in groups]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
