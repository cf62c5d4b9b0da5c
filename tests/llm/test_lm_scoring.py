"""Test the attention model's numerics and compare document scores with reference counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    collect_records,
    words_in,
)
from tillwatch.llm import frames
from tillwatch.llm.attention import Architecture, Network, ContextWindows
from tillwatch.llm.lm_scoring import LanguageModel, score_documents, encode_subword_ids
from tillwatch.llm.queries import SCORING_TOKENIZER
from tillwatch.llm.tokens import Encoder

TINY_ARCHITECTURE = Architecture(width=4, hidden=3, context=5, stride=3, branches=3)


@pytest.fixture(scope="module")
def encoder():
    return Encoder.load(SCORING_TOKENIZER)


def random_parameters(architecture: Architecture = TINY_ARCHITECTURE) -> np.ndarray:
    size = len(architecture.initial_parameters(np.ones(architecture.symbols)))
    return np.random.default_rng(1).normal(0, 0.5, size)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    parameters = random_parameters()
    windows = rng.integers(
        TINY_ARCHITECTURE.symbols, size=(6, TINY_ARCHITECTURE.context + 1)
    )
    loss_mask = rng.random((6, TINY_ARCHITECTURE.stride)) < 0.8

    def loss(delta: np.ndarray) -> float:
        return (
            -Network(TINY_ARCHITECTURE, parameters + delta)
            .run(windows)
            .log_probabilities()[loss_mask]
            .sum()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in np.eye(len(parameters)) * 1e-6
    ]
    gradient = Network(TINY_ARCHITECTURE, parameters).run(windows).gradient(loss_mask)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def reference_log_probability(
    weights: dict[str, np.ndarray], context: np.ndarray, symbol: int
) -> float:
    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return logits - np.logaddexp.reduce(logits)

    keys = weights["symbol"][context] + weights["position"][: len(context)]
    attention = np.exp(log_softmax(keys @ (keys[-1] @ weights["query"])))
    attn_output = keys[-1] + attention @ keys @ weights["value"]
    state = (
        attn_output + np.maximum(attn_output @ weights["widen"], 0) @ weights["narrow"]
    )
    group, member = divmod(symbol, TINY_ARCHITECTURE.branches)
    group_logits = weights["group"] @ state + weights["group_bias"][:, 0]
    member_logits = (
        weights["member"] @ (state * weights["gate"][group])
        + weights["member_bias"].T[group]
    )
    return log_softmax(group_logits)[group] + log_softmax(member_logits)[member]


@pytest.mark.parametrize("extreme", [0, 35, -35, 1_000, -1_000])
def test_batch_predictions_match_reference_with_extreme_logits(extreme):
    network = Network(TINY_ARCHITECTURE, random_parameters())
    network.weights["query"] *= 1 + extreme
    network.weights["member_bias"][:, 1] += extreme
    windows = np.random.default_rng(4).integers(
        TINY_ARCHITECTURE.symbols, size=(40, TINY_ARCHITECTURE.context + 1)
    )
    positions = range(TINY_ARCHITECTURE.context + 1)[-TINY_ARCHITECTURE.stride :]
    expected = [
        [
            reference_log_probability(network.weights, window[:pos], window[pos])
            for pos in positions
        ]
        for window in windows
    ]
    assert network.run(windows).log_probabilities() == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_attention_is_causal_and_uses_full_context():
    window = np.arange(TINY_ARCHITECTURE.context + 1)
    network = Network(TINY_ARCHITECTURE, random_parameters())
    baseline = network.run(window[None]).log_probabilities()[0]
    target_positions = np.arange(TINY_ARCHITECTURE.context + 1)[
        -TINY_ARCHITECTURE.stride :
    ]
    for pos in window:
        perturbed = network.run(
            np.where(window == pos, 8, window)[None]
        ).log_probabilities()[0]
        assert ((baseline != perturbed) == (target_positions >= pos)).all()


def test_overlapping_windows_predict_each_token_once_within_document_boundaries():
    windows = ContextWindows(np.arange(1, 9), np.array([0, 7, 8]), 0, TINY_ARCHITECTURE)
    [(symbols, loss_mask)] = windows.batches(np.arange(len(windows)), 10)
    assert symbols[:, -TINY_ARCHITECTURE.stride :][loss_mask].tolist() == list(
        range(1, 9)
    )
    assert symbols[:, :4].tolist() == [
        [0, 0, 0, 1],
        [1, 2, 3, 4],
        [4, 5, 6, 7],
        [0, 0, 0, 8],
    ]
    assert windows.offsets.tolist() == [0, 3, 4]


def test_next_subword_probabilities_sum_to_one():
    untrained = LanguageModel.untrained(
        np.arange(20.0), Encoder("", 19, 20), TINY_ARCHITECTURE
    )
    model = replace(untrained, parameters=random_parameters(untrained.shape))
    context = [3, 18, 0, 7, 7, 12, 15]
    sequences = [context] + [[*context, next_id] for next_id in range(20)]
    scores = model.log_probabilities(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert (10 ** (scores[1:] - scores[0])).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences_with_rare_symbols():
    architecture = replace(TINY_ARCHITECTURE, vocabulary=40)
    rng = np.random.default_rng(2)
    parameters = random_parameters(architecture)
    windows = rng.integers(architecture.symbols, size=(6, architecture.context + 1))
    loss_mask = rng.random((6, architecture.stride)) < 0.8

    def loss(delta: np.ndarray) -> float:
        return (
            -Network(architecture, parameters + delta)
            .run(windows)
            .log_probabilities()[loss_mask]
            .sum()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in np.eye(len(parameters)) * 1e-6
    ]
    prediction = Network(architecture, parameters).run(windows)
    gradient = np.bincount(
        prediction.places(), prediction.gradient(loss_mask), len(parameters)
    )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("size", [9, 10, 11, 20, 101])
def test_untrained_model_matches_laplace_smoothed_unigram(size):
    counts = np.random.default_rng(5).integers(50, size=size)
    model = LanguageModel.untrained(
        counts, Encoder("", size - 1, size), TINY_ARCHITECTURE
    )
    scores = model.log_probabilities(np.arange(size), np.arange(size + 1))
    assert 10**scores == pytest.approx((counts + 1) / (counts + 1).sum(), rel=1e-5)


def test_subwords_are_distinguishable_as_context_and_target():
    untrained = LanguageModel.untrained(
        np.arange(20.0), Encoder("", 19, 20), TINY_ARCHITECTURE
    )
    model = replace(untrained, parameters=random_parameters(untrained.shape))
    pairs = np.array([(first, second) for first in range(20) for second in range(20)])
    scores = model.log_probabilities(pairs.ravel(), np.arange(0, 801, 2)).reshape(
        20, 20
    )
    # If the network could not distinguish two subwords, their scores would differ by a constant.
    for matrix in (scores, scores.T):
        assert (
            np.ptp(matrix[:, None] - matrix, axis=2)[np.triu_indices(20, 1)].min()
            > 1e-3
        )


@pytest.mark.parametrize("max_common_words", [3, 1_000])
def test_unigram_counts_all_words_in_edge_case_rows(spark, encoder, max_common_words):
    rows = [*EDGE_CASE_ROWS, (20, "X" * 20_000 + " " + "x" * 20_001, "a")]
    held_out_flags = [
        i is not None and zlib.crc32(str(i).encode()) % 3 == 2 for i, _, _ in rows
    ]
    doc_words = [[*words_in(lower_ascii(text)), None] for _, text, _ in rows]
    counts = Counter(
        word
        for words, is_held_out in zip(doc_words, held_out_flags)
        if not is_held_out
        for word in words
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            row[0],
            is_held_out,
            len(words),
            sum(word in counts for word in words),
            counts.total(),
        )
        + (
            math.fsum(
                math.log10((counts[word] + 1) / smoothed_total) for word in words
            ),
        )
        for row, words, is_held_out in zip(rows, doc_words, held_out_flags)
    ]
    held_out = frames.assign_fold("doc_id", 3) == 2
    scored, _ = score_documents(
        documents(spark, rows),
        encoder,
        held_out,
        rounds=1,
        max_common_words=max_common_words,
    )
    scored = scored.toArrow()
    assert any(held_out_flags)
    assert_rows_equal(scored.drop_columns("score"), expected)
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())


def test_model_learns_pattern_that_requires_attention(spark, encoder):
    """A word repeats the one two positions back, so the previous word alone cannot predict it."""
    rng = random.Random(3)
    words = "cat dog sun sea red old new big".split()

    def make_text(repeat: bool) -> str:
        pairs = [rng.sample(words, 2) for _ in range(150)]
        return "".join(
            f" {first} and {first if repeat else second}," for first, second in pairs
        )

    rows = [(n, make_text(repeat=n >= -10), "a") for n in range(-20, 2_400)]
    corpus = documents(spark, rows).select("doc_id", "text").coalesce(2)
    scored, model = score_documents(corpus, encoder, col("doc_id") < 0, rounds=2)
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_records(scored.filter("held_out"))
    }
    repeat_scores, control_scores = (
        [scores[n] for n in range(start, start + 10)] for start in (-10, -20)
    )
    # Without attention, both words of each pair would cost log10(8).
    assert min(repeat_scores) > -1.5 * 150 * math.log10(8) > max(control_scores)

    rescored_df = corpus.filter("doc_id < 0").select(
        "doc_id", model.score(encode_subword_ids("text", encoder))
    )
    assert dict(rescored_df.collect()) == pytest.approx(scores, rel=1e-5)


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_subword_distribution_is_uniform_without_training_rows(spark, encoder, rows):
    scored, _ = score_documents(documents(spark, rows), encoder, lit(True), rounds=1)
    expected = [
        1,
        True,
        1,
        0,
        0,
        0.0,
        pytest.approx(-math.log10(encoder.vocabulary_size), rel=1e-5),
    ]
    assert [list(row.values()) for row in collect_records(scored)] == [expected] * len(
        rows
    )
