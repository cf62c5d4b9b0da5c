"""Toxicity scoring with a factorization machine over hashed terms.

Terms are lowercased words and their stems (short byte prefixes), so unseen forms of a known insult
still match. Features are binary, so a term has the same weight regardless of frequency or document
length. Spark computes each term's document frequency per label, the terms most associated with the
label are selected as features, and the model learns their weights and pairwise interactions.
Scoring takes one pass over the corpus with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    try_divide,
    xxhash64,
)

from tillwatch.llm import arrays, frames
from tillwatch.llm.factorization import FactorizationMachine
from tillwatch.llm.workers import ship_library
from tillwatch.runtime import checkpoint_with_metrics

STEM_BYTES = (4, 5, 6, 7, 8)

# G-test critical value at p = 0.01: one term in a hundred reaches it by chance.
_MIN_G_STATISTIC = 6.63

# Roughly the largest G statistic expected by chance among millions of terms. Terms above it are
# penalised less and terms below it are penalised more, as in the adaptive lasso (Zou, 2006).
_REFERENCE_G_STATISTIC = 30

_SEPARATORS = arrays.make_byte_mask(bytes(range(33)) + string.punctuation.encode())
_WIDE_SEPARATORS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}\x{FF01}-\x{FF0F}]"


@dataclass(frozen=True)
class ToxicityModel:
    # Hashes of the terms selected as features.
    terms: np.ndarray
    machine: FactorizationMachine

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        feature_batches = (
            _extract_features(chunk, self.terms)
            for chunk in arrays.iter_array_slices(texts)
        )
        return np.concatenate(
            [self.machine.probabilities(*features) for features in feature_batches]
        )

    def score(self, documents: DataFrame, output_column: str = "score") -> DataFrame:
        """Add ``output_column`` with the probability that each row's full ``text`` is toxic.

        Texts that are null, empty or have no known terms get the model's base rate.
        """
        return documents.withColumn(output_column, self._score_of(documents))

    def drop_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return rows that score below ``threshold``, unchanged. Rows are scored independently."""
        return documents.filter(self._score_of(documents) < threshold)

    def _score_of(self, documents: DataFrame) -> Column:
        ship_library(documents.sparkSession)

        @arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return predict_toxicity("text")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 8_192,
    rank: int = 4,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Samples at most ``max_examples`` labelled texts by id hash and uses them in full. Only their
    features, at most ``max_terms`` per text, are collected to the driver. A ``rank`` of 0 disables
    interactions. Null ids and labels are ignored, an id with both labels counts as toxic, and
    identical examples are deduplicated. With no training examples, every text scores 0.1.
    """
    ship_library(documents.sparkSession)
    resolved_labels_df = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    )
    sample_df = frames.sample(
        resolved_labels_df, "doc_id", max_examples, resolved_labels_df.count()
    )
    labelled_df = documents.select("doc_id", "text").join(
        broadcast(sample_df), "doc_id"
    )
    examples_df, metrics = checkpoint_with_metrics(
        labelled_df.select("text", "toxic").distinct(),
        count=count("*"),
        toxic=count_if("toxic"),
    )
    terms, g_statistics = _select_informative_terms(
        examples_df, metrics["count"], metrics["toxic"], max_terms
    )

    @arrow_udf("binary")
    def encode_features(texts: pa.Array) -> pa.Array:
        feature_batches = [
            arrays.to_binary(*_extract_features(chunk, terms))
            for chunk in arrays.iter_array_slices(texts)
        ]
        return pa.concat_arrays(feature_batches).cast(pa.binary())

    training_data = examples_df.select(
        xxhash64("text").alias("rank"), "toxic", encode_features("text").alias("x")
    )
    training_data = (
        training_data.orderBy("rank", "toxic", "x").limit(max_examples).toArrow()
    )
    feature_indices, offsets = arrays.from_binary(
        training_data["x"].combine_chunks(), np.int32
    )
    penalties = (_REFERENCE_G_STATISTIC / g_statistics) ** 2
    model = FactorizationMachine.fit(
        feature_indices, offsets, training_data["toxic"].to_numpy(), penalties, rank
    )
    return ToxicityModel(terms, model)


def _select_informative_terms(
    examples: DataFrame, example_count: int, toxic_count: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most strongly associated with the label, and their G statistics."""
    partial_counts_df = examples.mapInArrow(
        _count_terms, "term long, toxic int, clean int"
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "clean")]
    )
    doc_freq = col("toxic") + col("clean")
    g_statistic = lit(0.0)
    for joint_count, label_total in (col("toxic"), toxic_count), (
        col("clean"),
        example_count - toxic_count,
    ):
        for observed, marginal in (joint_count, doc_freq), (
            label_total - joint_count,
            example_count - doc_freq,
        ):
            log_ratio = log(
                try_divide(observed * example_count, marginal * label_total)
            )
            g_statistic += coalesce(2 * observed * log_ratio, lit(0))
    significant_df = counts_df.withColumn("evidence", g_statistic).filter(
        col("evidence") >= _MIN_G_STATISTIC
    )
    top_terms = (
        significant_df.orderBy(desc("evidence"), "term").limit(max_terms).toArrow()
    )
    return top_terms["term"].to_numpy(), top_terms["evidence"].to_numpy()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_batch_slices(batches, "text"):
        terms, row_indices, term_indices = _find_term_occurrences(batch["text"])
        is_toxic = batch["toxic"].to_numpy(False)[row_indices]
        counts = {
            label: np.bincount(term_indices[mask], minlength=len(terms)).astype(
                np.int32
            )
            for label, mask in {"toxic": is_toxic, "clean": ~is_toxic}.items()
        }
        yield pa.record_batch({"term": terms, **counts})


def _extract_features(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    _, row_indices, term_indices = _find_term_occurrences(texts, terms)
    return term_indices.astype(np.int32), np.searchsorted(
        row_indices, np.arange(len(texts) + 1)
    )


def _find_term_occurrences(
    texts: pa.Array, terms: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the terms, and the row and term indices of each distinct (text, term) pair.

    ``terms`` defaults to all terms found in the texts.
    """
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_SEPARATORS, " ")
    words, offsets = arrays.split_words(normalized, _SEPARATORS)
    source_word_indices, hashes = _hash_terms(words.dictionary)
    if terms is None:
        terms, term_indices = np.unique(hashes, return_inverse=True)
    else:
        term_indices = (
            pc.index_in(hashes, value_set=pa.array(terms)).fill_null(-1).to_numpy()
        )
        source_word_indices = source_word_indices[term_indices >= 0]
        term_indices = term_indices[term_indices >= 0]
    counts = np.bincount(source_word_indices, minlength=len(words.dictionary))

    word_indices = words.indices.to_numpy()
    row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    occurrences = term_indices[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(counts)[word_indices], counts[word_indices]
        )
    ]
    pairs = np.sort(np.repeat(row_indices, counts[word_indices]) << 32 | occurrences)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return terms, pairs >> 32, pairs & 0xFFFFFFFF


def _hash_terms(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its stems. Return the source word indices and hashes, in word order."""
    word_bytes, offsets = arrays.from_binary(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    # A hash is the sum of one code per (position, byte), so a prefix sum gives every stem's hash.
    positions = arrays.concat_ranges(np.zeros_like(starts), lengths).view(np.uint64)
    prefix_sums = np.append(
        np.uint64(0), arrays.splitmix64(positions << 8 | word_bytes).cumsum()
    )
    term_lengths = np.column_stack([lengths, np.tile(STEM_BYTES, (len(words), 1))])
    word_indices, variants = np.nonzero(term_lengths <= lengths[:, None])
    hashes = (
        prefix_sums[starts[word_indices] + term_lengths[word_indices, variants]]
        - prefix_sums[starts[word_indices]]
    )
    return word_indices, (hashes + (variants == 0)).view(np.int64)
