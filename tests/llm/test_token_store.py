"""Test write/read round trips through the token store and its index."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.builders import frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    collect_records,
)
from tillwatch.llm.perfect_hash import PerfectHash
from tillwatch.llm.queries import STORE_TOKENIZER
from tillwatch.llm.token_store import TokenStore, write_tokens
from tillwatch.llm.tokens import Encoder

# A third of the rows share one doc_id, so that key spans several shards.
ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (50 if n % 3 == 0 else 999 - n, generate_text(n, n % 9), "a")
        for n in range(600)
    ],
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> TokenStore:
    store_dir = str(tmp_path_factory.mktemp("stores") / "with space")
    write_tokens(
        documents(spark, ROWS), Encoder.load(STORE_TOKENIZER, 1), store_dir, shards=8
    )
    return TokenStore.open(store_dir)


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count, 2), dtype=np.uint64
    )
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) < 3.5 * count + 400


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_shards_store_all_tokens_in_key_order_and_index_covers_every_row(spark, store):
    records = sorted(
        collect_records(store.lookup(store.keys(spark))), key=lambda row: row["start"]
    )
    token_arrays = [np.frombuffer(row["ids"], "<u4") for row in records]
    expected = Counter(
        (doc_id, *reference_token_ids(STORE_TOKENIZER, text, 1))
        for doc_id, text, _ in ROWS
    )
    assert (
        Counter(
            (row["doc_id"], *token_ids.tolist())
            for row, token_ids in zip(records, token_arrays)
        )
        == expected
    )

    sort_keys = [(row["doc_id"] is None, row["doc_id"], row["copy"]) for row in records]
    assert sort_keys == sorted(set(sort_keys))
    assert [row["n_tokens"] for row in records] == list(map(len, token_arrays))
    assert [row["start"] for row in records] + [store.tokens] == [
        0,
        *np.cumsum(list(map(len, token_arrays))),
    ]
    shard_paths = sorted(Path(store.folder).glob("tokens-*.bin"))
    assert (
        b"".join(map(Path.read_bytes, shard_paths))
        == np.concatenate(token_arrays).astype("<u2").tobytes()
    )


def test_get_reads_document_without_spark_and_returns_none_for_missing_keys(store):
    assert store.get(5).tolist() == reference_token_ids(STORE_TOKENIZER, "oNE two", 1)
    assert store.get(1).tolist() == [1]
    assert store.get(50, copy=199) is not None
    assert store.get(50, copy=200) is None
    assert all(store.get(missing_id) is None for missing_id in range(2_000, 2_300))


def test_lookup_returns_each_stored_key_once(spark, store):
    keys_df = frame(spark, "doc_id int, shard int", [(4, 1), (4, 2), (998, 3), (-5, 4)])
    assert sorted(row["doc_id"] for row in collect_records(store.lookup(keys_df))) == [
        4,
        998,
    ]


def test_supports_string_keys_and_32_bit_token_ids(spark, tmp_path):
    corpus_df = frame(
        spark,
        "doc_id string, text string",
        [("é", "one"), ("", "two"), (None, "three")],
    )
    store = write_tokens(
        corpus_df, Encoder.load(STORE_TOKENIZER, 70_000), str(tmp_path)
    )
    for key, text in corpus_df.collect():
        assert store.get(key).tolist() == reference_token_ids(
            STORE_TOKENIZER, text, 70_000
        )


def test_empty_store_returns_no_results_and_rejects_overwrite(spark, tmp_path):
    empty_df = documents(spark, [])
    encoder = Encoder.load(STORE_TOKENIZER, 1)
    store = write_tokens(empty_df, encoder, str(tmp_path))
    assert store.get(1) is None
    assert collect_records(store.lookup(store.keys(spark))) == []
    with pytest.raises(FileExistsError):
        write_tokens(empty_df, encoder, str(tmp_path))
