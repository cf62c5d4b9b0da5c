"""Test the toxicity model on unseen texts. The insults and target groups are fictional."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import frame
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tillwatch.llm.factorization import FactorizationMachine
from tillwatch.llm.toxicity import fit_toxicity


def fit(spark, examples: list[tuple[str, int]], **fit_kwargs):
    corpus_df = documents(
        spark, [(n, text, "a") for n, (text, _) in enumerate(examples)]
    )
    labels = [(n, label) for n, (_, label) in enumerate(examples)]
    labels += [(None, 1), (0, None), *labels[:3]]
    return fit_toxicity(
        corpus_df, frame(spark, "doc_id long, toxic int", labels), **fit_kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    insults = ["", "", "", "", "", " zorbling", "", " zorblish", "", " quax", ""]
    suffixes = [insults[n % len(insults)] for n in range(900)]
    return fit(
        spark,
        [
            (generate_text(n, 40) + suffix, int(bool(suffix)))
            for n, suffix in enumerate(suffixes)
        ],
    )


def test_logit_sums_bias_linear_terms_and_pairwise_interactions():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=5)
    factors = rng.normal(size=(5, 3))
    fm_model = FactorizationMachine(np.array([0.3]), weights, factors)
    interactions = sum(factors[i] @ factors[j] for i, j in [(0, 2), (0, 4), (2, 4)])
    logits = 0.3 + np.array([weights[[0, 2, 4]].sum() + interactions, 0, weights[1], 0])
    actual = fm_model.probabilities(np.array([0, 2, 4, 1]), np.array([0, 3, 3, 4, 4]))
    assert actual == pytest.approx(1 / (1 + np.exp(-logits)))


def test_factors_learn_interactions_that_linear_model_cannot(spark):
    """Each of two words is toxic when paired with one group and non-toxic with the other."""
    rng, examples = random.Random(1), []
    for seed in range(2_400):
        insult = rng.choice(["quax", "zorb", ""])
        group = rng.choice(["elves", "imps", ""])
        is_toxic = (insult, group) in [("quax", "elves"), ("zorb", "imps")]
        examples.append((f"{insult} {generate_text(seed, 20)} {group}", int(is_toxic)))
    test_texts, test_labels = zip(*examples[2_000:])

    def evaluate_accuracy(rank: int) -> float:
        scores = fit(spark, examples[:2_000], rank=rank).probabilities(
            pa.array(test_texts)
        )
        return np.mean((scores >= 0.5) == test_labels)

    assert evaluate_accuracy(rank=4) > 0.99
    assert evaluate_accuracy(rank=0) < 0.85


def test_detects_insult_variants_and_single_insult_at_end_of_long_text(model):
    long_text = generate_text(-1, 50_000)
    toxic_texts = [f"{long_text} quax", "“QUAX!”", "they are zorblier than ever"]
    assert model.probabilities(pa.array(toxic_texts)).min() > 0.5
    assert (
        model.probabilities(pa.array([long_text, "", None, "a quaint orb"])).max()
        < 0.05
    )


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    corpus_df = documents(spark, [*EDGE_CASE_ROWS, (10, "quax", "a")])
    scores = [
        score for (score,) in collect_rows(model.score(corpus_df).select("score"))
    ]
    assert (
        len(scores) == len(EDGE_CASE_ROWS) + 1 and 0 <= min(scores) <= max(scores) <= 1
    )
    non_toxic_df = model.drop_toxic(corpus_df, 0.3)
    assert non_toxic_df.schema == corpus_df.schema
    assert_rows_equal(non_toxic_df.select("doc_id", "text", "source"), EDGE_CASE_ROWS)


def test_untrained_model_predicts_non_toxic(spark):
    untrained_model = fit(spark, [])
    assert untrained_model.probabilities(pa.array(["quax", None])) == pytest.approx(
        [0.1, 0.1]
    )
    assert untrained_model.score(documents(spark, [])).isEmpty()
