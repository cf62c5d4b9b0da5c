"""Test text statistics against a reference, and the label model against known accuracies."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_records,
    words_in,
)
from tillwatch.llm.quality import ABSTAIN, BAD, GOOD, LabelModel, assess_quality

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_statistics(text: str | None) -> tuple:
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def generate_sentences(seed: int) -> str:
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("aeioulmnrst"), 6)) for _ in range(90)]
    return (
        " ".join(f"the {word}" if n % 4 == 0 else word for n, word in enumerate(words))
        + "."
    )


def test_statistics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a b c a b c\r\n<a|b>\n<a|b>\n<a|b> ", "a"),
        (21, "a a a", "a"),
    ]
    rows += [
        (n, generate_text(n, n - 100, vocabulary=2 + n % 6), "a")
        for n in range(100, 180)
    ]
    verdicts_df, _ = assess_quality(documents(spark, rows))
    actual = verdicts_df.toArrow()
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text, _ in rows]
    assert_rows_equal(actual.select([*BASE_COLUMNS, "base_failed"]), expected)
    for row in collect_records(actual):
        assert row["kept"] is (not row["base_failed"] and row["quality"] >= 0.5)


def test_label_model_recovers_accuracies_and_weights_votes_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.8, 0.6, 0.55])
    true_labels = rng.choice([GOOD, BAD], (50_000, 1), p=[0.75, 0.25])
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies, true_labels, -true_labels
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(Counter(map(tuple, votes.tolist())), 5)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert np.abs(np.array(model.accuracies) - accuracies[:, None]).max() < 0.02
    assert model.probability((GOOD, ABSTAIN, ABSTAIN, BAD, BAD)) > 0.9
    assert model.probability((BAD, ABSTAIN, ABSTAIN, GOOD, GOOD)) < 0.3


@pytest.mark.parametrize("spoilt", [0, 12])
def test_rejects_low_quality_texts_but_tolerates_single_negative_vote(spark, spoilt):
    clean_texts = [generate_sentences(n) for n in range(200)] + [
        generate_sentences(0).replace("the ", "")
    ]
    low_quality_texts = [text.replace(" ", " | ") for text in clean_texts[:spoilt]]
    low_quality_texts += [
        text.upper().replace(" ", "!! ") for text in clean_texts[:spoilt]
    ]
    low_quality_texts += ["Buy the shoes now.\n" * 30] * spoilt
    rows = [
        (doc_id, text, "a")
        for doc_id, text in enumerate(clean_texts + low_quality_texts)
    ]
    verdicts_df, _ = assess_quality(documents(spark, rows))
    assert_rows_equal(
        verdicts_df.filter("kept").select("doc_id"), zip(range(len(clean_texts)))
    )


def test_empty_corpus_returns_no_verdicts(spark):
    verdicts_df, models = assess_quality(documents(spark, []))
    assert verdicts_df.isEmpty()
    assert all(model.good_share > 0.5 for model in models.values())
