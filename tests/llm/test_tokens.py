"""Test the word-by-word encoder against the reference tokenizers."""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    reference_token_ids,
    generate_text,
    words_in,
)
from tillwatch.llm import arrays, tokens
from tillwatch.llm.queries import PACKING_TOKENIZER, SCORING_TOKENIZER, STORE_TOKENIZER
from tillwatch.llm.tokens import Encoder

TEXT_FRAGMENTS = [*" \n\t\r,.!#*'aZ7é😀Σ", *"\x00\x1c\x85\xa0́    　"]
TEXT_FRAGMENTS += ["the", " of", "'s", "  ", "<|endoftext|>"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
)

load = cache(Encoder.load)
hypothesis_settings = settings(max_examples=300, deadline=None, database=None)


def encode_texts(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


@cache
def plain_ranks() -> tiktoken.Encoding:
    lines = map(str.split, load(SCORING_TOKENIZER, 2).definition.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = tokens.RANK_FILE_PATTERN
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORE_TOKENIZER])
@hypothesis_settings
@given(TEXTS)
def test_token_ids_match_full_text_tokenization(name, texts):
    assert encode_texts(load(name, 2), texts) == [
        reference_token_ids(name, text, 2) for text in texts
    ]


@hypothesis_settings
@given(TEXTS)
def test_rank_file_token_ids_match_tiktoken(texts):
    expected = [[*plain_ranks().encode_ordinary(text or ""), 2] for text in texts]
    assert encode_texts(load(SCORING_TOKENIZER, 2), texts) == expected


def test_rank_file_encodes_long_character_runs_losslessly():
    texts = [" " * 1_200_000 + "x", "ab" * 30_000]
    encoded_texts = encode_texts(load(SCORING_TOKENIZER, 2), texts)
    assert [
        plain_ranks().decode(token_ids[:-1]) for token_ids in encoded_texts
    ] == texts


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 20)
    for text in [generate_text(seed, 200) for seed in range(5)] + [
        row[1] for row in EDGE_CASE_ROWS
    ]:
        [token_ids] = encode_texts(load(PACKING_TOKENIZER, 2), [text])
        assert token_ids == reference_token_ids(PACKING_TOKENIZER, text, 2)


@pytest.mark.parametrize("splitter", [None, pre_tokenizers.WhitespaceSplit()])
def test_preserves_bpe_merges_across_word_boundaries(tmp_path, splitter):
    vocabulary = {token: n for n, token in enumerate(["a", " ", ",", "a ", "a,"])}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", " "), ("a", ",")]))
    tokenizer.pre_tokenizer = splitter
    tokenizer.save(str(tmp_path / "own.json"))
    encoder = Encoder.load("own.json", end_id=70_000, folder=str(tmp_path))
    assert encoder.dtype == "<u4"
    assert encode_texts(encoder, ["a a, a"]) == [
        [*tokenizer.encode("a a, a").ids, 70_000]
    ]


@hypothesis_settings
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words, offsets = arrays.split_words(pa.array(texts, pa.string()))
    decoded_words = [word.decode() for word in words.to_pylist()]
    assert [
        decoded_words[start:end] for start, end in zip(offsets, offsets[1:])
    ] == list(map(words_in, texts))
