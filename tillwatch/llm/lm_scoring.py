"""Score text with a causal self-attention model trained on the corpus itself.

The corpus is encoded into subword ids once. Training runs one epoch over all training tokens, in
rounds of federated averaging (McMahan et al., 2017): each task trains a replica on its partition of
the round's documents, and Spark averages the replicas. Only the average is collected to the driver.

The network (see ``attention``) treats each subword as a distinct symbol, as context and as target.
The probabilities of all subwords sum to 1, and a score is the log10 probability of the whole text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tillwatch.llm import arrays, frames
from tillwatch.llm.adam import Adam
from tillwatch.llm.attention import Architecture, Network, ContextWindows
from tillwatch.llm.tokens import Encoder
from tillwatch.llm.unigram import UnigramModel

_BATCH_TOKENS = 3_072
_FIRST_RATE, _LAST_RATE = 0.04, 0.004


@dataclass(frozen=True)
class LanguageModel:
    shape: Architecture
    parameters: np.ndarray
    # Maps each subword id to its symbol, which is its frequency rank.
    symbols: np.ndarray
    dtype: str
    end_id: int

    @classmethod
    def untrained(
        cls, counts: np.ndarray, encoder: Encoder, shape: Architecture
    ) -> LanguageModel:
        """Initialize a model equivalent to the add-one smoothed unigram of the subword counts."""
        if len(counts) < shape.symbols:
            raise ValueError("the network has more symbols than the tokenizer has ids")
        shape = replace(shape, vocabulary=len(counts))
        ids_by_rank = np.argsort(-counts, kind="stable")
        parameters = shape.initial_parameters(counts[ids_by_rank] + 1.0)
        symbols = np.argsort(ids_by_rank).astype(np.int32)
        return cls(shape, parameters, symbols, encoder.dtype, encoder.end_id)

    def trained_on(self, encoded_df: DataFrame, learning_rate: float) -> LanguageModel:
        """Train a replica per partition on ``ids`` and return their step-weighted average."""

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            network = Network(self.shape, self.parameters.copy())
            optimiser = Adam(network.parameters)
            rng = np.random.default_rng(0)
            for batch in arrays.iter_batch_slices(batches, "ids"):
                windows = self._windows(*arrays.from_binary(batch["ids"], self.dtype))
                for minibatch, mask in self._batches(
                    windows, rng.permutation(len(windows))
                ):
                    prediction = network.run(minibatch)
                    optimiser.step_at(
                        prediction.places(), prediction.gradient(mask), learning_rate
                    )
            # Emit only nonzero deltas, so subwords this task never saw add nothing to the shuffle.
            if steps := optimiser.steps:
                yield _as_rows(
                    np.append(network.parameters - self.parameters, 1.0) * steps
                )

        sums = _sum_partition_vectors(
            encoded_df, train_partition, len(self.parameters) + 1
        )
        mean_delta = sums[:-1] / max(sums[-1], 1)
        return replace(self, parameters=(self.parameters + mean_delta).astype("f4"))

    def score(self, ids: Column | str) -> Column:
        """Return the log10 probability of each document encoded by ``encode_subword_ids``."""

        @arrow_udf("double")
        def log_probability(batch: pa.Array) -> pa.Array:
            parts = (
                arrays.from_binary(part, self.dtype)
                for part in arrays.iter_array_slices(batch)
            )
            return pa.array(
                np.concatenate([self.log_probabilities(*part) for part in parts])
            )

        return log_probability(ids)

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        network = Network(self.shape, self.parameters)
        windows = self._windows(ids, offsets)
        window_log_probs = [
            (network.run(minibatch).log_probabilities() * mask).sum(
                axis=1, dtype=np.float64
            )
            for minibatch, mask in self._batches(windows, np.arange(len(windows)))
        ]
        return arrays.row_sums(
            np.concatenate(window_log_probs), windows.offsets
        ) / math.log(10)

    def _windows(self, ids: np.ndarray, offsets: np.ndarray) -> ContextWindows:
        return ContextWindows(
            self.symbols.take(ids), offsets, self.symbols[self.end_id], self.shape
        )

    def _batches(
        self, windows: ContextWindows, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        return windows.batches(order, _BATCH_TOKENS // self.shape.stride + 1)


def encode_subword_ids(text: Column | str, encoder: Encoder) -> Column:
    """Encode ASCII-lowercased text as model input: subword ids plus the end id, as raw bytes."""

    @arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        parts = (
            encoder.encode(pc.ascii_lower(part))
            for part in arrays.iter_array_slices(texts)
        )
        return pa.concat_arrays([arrays.to_binary(*part) for part in parts]).cast(
            pa.binary()
        )

    return token_ids(text)


def score_documents(
    documents: DataFrame,
    encoder: Encoder,
    held_out: Column,
    shape: Architecture = Architecture(),
    rounds: int = 4,
    max_common_words: int = 2**18,
) -> tuple[DataFrame, LanguageModel]:
    """Train on the rows that are not held out, then score the full ``text`` of every row.

    The output has ``doc_id``, ``held_out``, the model's ``score`` and the word unigram statistics:
    ``n_tokens`` (words plus an end token), ``n_known`` (those seen in training), ``train_tokens``
    and ``base_score``. The model is also returned, for scoring other texts.

    Null or empty text is scored as just the end token. Duplicate rows are each counted and
    returned. Rows with a null ``held_out`` are used for training. With no training rows, the
    subword distribution is uniform. The trained model depends on the input partitioning; the
    unigram does not.
    """
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = documents.select("doc_id", "text", held_out)
    unigram = UnigramModel.fit(texts, ~col("held_out"))
    encoded_df = texts.withColumns(
        {
            "words": unigram.look_up("text", max_common_words),
            "ids": encode_subword_ids("text", encoder),
            "row": monotonically_increasing_id(),
        }
    )
    train_round = when(col("held_out"), -1).otherwise(
        pmod(xxhash64("row"), lit(rounds))
    )
    encoded_df = encoded_df.select(
        "row", "doc_id", "held_out", "words.*", "ids", train_round.alias("turn")
    )
    encoded_df = frames.store(encoded_df, "turn")

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(encoder.vocabulary_size)
        for batch in arrays.iter_batch_slices(batches, "ids"):
            ids, _ = arrays.from_binary(batch["ids"], encoder.dtype)
            counts += np.bincount(ids, minlength=len(counts))
        yield _as_rows(counts)

    counts = _sum_partition_vectors(
        encoded_df.filter("turn >= 0"), count_subwords, encoder.vocabulary_size
    )
    model = LanguageModel.untrained(counts, encoder, shape)
    for round_index, learning_rate in enumerate(
        np.geomspace(_FIRST_RATE, _LAST_RATE, rounds).tolist()
    ):
        model = model.trained_on(
            encoded_df.filter(col("turn") == round_index), learning_rate
        )

    scored_df = unigram.complete(encoded_df.withColumn("score", model.score("ids")))
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored_df.select("doc_id", "held_out", *metric_cols), model


def _as_rows(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch({"place": indices, "value": vector[indices]})


def _sum_partition_vectors(
    encoded_df: DataFrame, partition_func, size: int
) -> np.ndarray:
    """Apply ``partition_func`` to each partition's ``ids`` and sum the resulting sparse vectors."""
    partial_sums = encoded_df.select("ids").mapInArrow(
        partition_func, "place long, value double"
    )
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["value"].to_numpy(), size)
