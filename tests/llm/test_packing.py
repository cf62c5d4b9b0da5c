"""Test that packing is lossless, gapless, and uses fewer sequences than best-fit decreasing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    collect_records,
)
from tillwatch.llm.genetic import Island, lower_bound
from tillwatch.llm.packing import Packer, assemble_sequences, chunk_documents
from tillwatch.llm.queries import PACKING_TOKENIZER
from tillwatch.llm.tokens import Encoder


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        tightest_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        if tightest_fit < capacity:
            free_space.remove(tightest_fit)
        free_space.append(tightest_fit - length)
    return len(free_space)


def fewest_bins(
    lengths: list[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    bins = enumerate((*free_space, capacity))
    next_states = [
        (*free_space[:n], space - first, *free_space[n + 1 :]) for n, space in bins
    ]
    return min(
        fewest_bins(rest, capacity, state) for state in next_states if min(state) >= 0
    )


def count_valid_sequences(chunks: list[dict], capacity: int) -> int:
    sequence_lengths: dict[int, int] = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 21), min_size=1, max_size=7))
def test_lower_bound_never_exceeds_optimal_bin_count(lengths):
    assert (
        sum(lengths) / 21
        <= lower_bound(np.array(lengths), 21)
        <= fewest_bins(lengths, 21)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=80))
def test_crossover_assigns_each_item_once_within_bin_capacity(lengths):
    island = Island(np.array(lengths), 50, [0])
    recipient, donor = island.founders(2)
    assert island.cost(recipient)[0] == best_fit_decreasing(lengths, 50)
    for parent in (recipient, np.arange(len(lengths))):
        bin_loads = np.bincount(island.cross(parent, donor), lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 50


def test_best_packing_migrates_to_next_island():
    packer = Packer(capacity=100, islands=3, population=2, children_per_epoch=5)
    counts = np.bincount(np.random.default_rng(0).integers(25, 50, 200))
    population = packer._breed(
        pa.table({"problem": [0], "island": [2], "counts": [counts]}), epoch=0
    )
    assert population["island"].to_pylist() == [2, 2, 0]
    assert population["packing"][2] == population["packing"][0]
    assert population["bins"][0].as_py() == min(population["bins"].to_pylist())


def test_genetic_packing_uses_fewer_sequences_than_best_fit_decreasing(spark):
    lengths = np.random.default_rng(0).integers(250, 500, 600).tolist()
    chunks_df = frame(
        spark, "length long, row long, offset string", [(n, 1, "old") for n in lengths]
    )
    packed_chunks = collect_records(Packer(problem_pieces=300).pack(chunks_df))
    assert Counter(
        (chunk["length"], chunk["row"]) for chunk in packed_chunks
    ) == Counter((length, 1) for length in lengths)
    assert count_valid_sequences(packed_chunks, 1_024) < 0.97 * best_fit_decreasing(
        lengths, 1_024
    )


def test_genetic_packing_savings_hold_at_full_problem_size(spark):
    lengths = np.random.default_rng(0).integers(250, 500, Packer().problem_pieces)
    packed_chunks = collect_records(
        Packer().pack(frame(spark, "length long", [(n,) for n in lengths.tolist()]))
    )
    assert Counter(chunk["length"] for chunk in packed_chunks) == Counter(
        lengths.tolist()
    )
    [best_fit] = Island(lengths, 1_024, [0]).founders(1)
    assert count_valid_sequences(packed_chunks, 1_024) < 0.97 * (best_fit.max() + 1)


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, " a" * 63, "a"),
        (21, " a" * 64, "a"),
        (22, " a" * 127, "a"),
    ]
    rows += [(n, generate_text(n, n % 30), "a") for n in range(100, 200)]
    expected = Counter()
    for doc_id, text, _ in rows:
        token_ids = np.array(reference_token_ids(PACKING_TOKENIZER, text, 2), "<u4")
        starts = [0, *range(len(token_ids) % 64 or 64, len(token_ids), 64)]
        for index, (start, chunk_tokens) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            token_bytes = chunk_tokens.astype("<u2").tobytes()
            expected[
                doc_id,
                index,
                start,
                len(chunk_tokens),
                zlib.crc32(chunk_tokens),
                token_bytes,
            ] += 1

    chunks_df = chunk_documents(
        documents(spark, rows), Encoder.load(PACKING_TOKENIZER, 2), 64
    )
    packed_table = Packer(capacity=64, problem_pieces=60).pack(chunks_df).toArrow()
    packed_chunks = collect_records(packed_table)
    assert Counter(tuple(chunk.values())[:6] for chunk in packed_chunks) == expected

    sequences = collect_records(assemble_sequences(spark.createDataFrame(packed_table)))
    assert len(sequences) == count_valid_sequences(packed_chunks, 64)
    bytes_by_sequence = {
        sequence["sequence_id"]: sequence["ids"] for sequence in sequences
    }
    for chunk in packed_chunks:
        assert bytes_by_sequence[chunk["sequence_id"]].startswith(
            chunk["ids"], 2 * chunk["offset"]
        )


def test_empty_corpus_produces_no_chunks(spark):
    chunks_df = chunk_documents(
        documents(spark, []), Encoder.load(PACKING_TOKENIZER, 2), 64
    )
    assert collect_records(Packer(capacity=64).pack(chunks_df)) == []


def test_pack_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        Packer(capacity=8).pack(
            frame(spark, "length long", [(9,), (0,), (None,), (8,)])
        )
