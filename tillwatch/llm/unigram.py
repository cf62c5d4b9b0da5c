"""A word unigram model with add-one smoothing, used as the baseline for language model scores.

Counts cover every training word and stay in a DataFrame, because the vocabulary grows with the
corpus. A bounded list of the most frequent words is also broadcast for map-side lookup. Only rare
words are joined against the full counts, which keeps the join small and free of hot keys.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log2,
    when,
)

from tillwatch.llm import arrays, frames
from tillwatch.llm.workers import ship_library
from tillwatch.runtime import collect_small

# Words are never empty, so the empty string is a safe end-of-document sentinel.
END_TOKEN = b""

# Longer words are replaced by a space followed by their digest, which bounds the broadcast size.
_MAX_WORD_BYTES = 32

_SLICES_PER_MERGE = 8


@dataclass(frozen=True)
class UnigramModel:
    # One row per word, with its frequency in the training texts ("count") and all texts ("uses").
    counts: DataFrame
    tokens: int
    distinct: int
    ends: int

    @classmethod
    def fit(cls, documents: DataFrame, is_training: Column) -> UnigramModel:
        """Count the ASCII-lowercased words in each ``text``, plus one end token per text."""
        ship_library(documents.sparkSession)
        texts_df = documents.select("text", is_training.alias("is_training"))
        partial_counts_df = texts_df.mapInArrow(
            _merge_word_counts, "word binary, count long, uses long"
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("count", "uses")]
        # The counts are already pre-aggregated, so another map-side combine would save little.
        counts_df = frames.store(
            partial_counts_df.repartition("word").groupBy("word").agg(*sum_exprs)
        )
        end_count = F.sum(when(col("word") == END_TOKEN, col("count")))
        totals = counts_df.select(
            F.sum("count"), count_if(col("count") > 0), end_count
        ).first()
        return cls(counts_df, *(total or 0 for total in totals))

    def look_up(self, text: Column | str, max_common_words: int) -> Column:
        """Aggregate a text's common-word statistics and list its ``rare`` words for ``complete``."""
        common_counts = (
            self._commonest(max_common_words).select("word", "count").toArrow()
        )
        vocabulary = common_counts["word"].combine_chunks().cast(pa.large_binary())
        # The trailing zero is the default count for words missing from the lookup table.
        lookup_table = vocabulary, np.append(common_counts["count"].to_numpy(), 0)
        broadcast_lookup = self.counts.sparkSession.sparkContext.broadcast(lookup_table)
        end_count = self.ends

        def compute_stats(texts: pa.Array) -> pa.Array:
            words, word_indices, offsets = _dictionary_encode_words(texts)
            lookup_indices = arrays.find_word_indices(broadcast_lookup.value[0], words)
            counts = broadcast_lookup.value[1][lookup_indices]
            rare_positions = np.flatnonzero((lookup_indices < 0).take(word_indices))
            stats = {
                "n_tokens": np.diff(offsets) + 1,
                "n_known": arrays.row_sums(np.sign(counts).take(word_indices), offsets)
                + (end_count > 0),
                "logs": arrays.row_sums(
                    np.log10(counts + 1).take(word_indices), offsets
                ),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_positions, offsets),
                    words.take(word_indices[rare_positions]).cast(pa.binary()),
                ),
            }
            return pa.StructArray.from_arrays(list(stats.values()), list(stats))

        @arrow_udf("n_tokens long, n_known long, logs double, rare array<binary>")
        def common_words(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [compute_stats(chunk) for chunk in arrays.iter_array_slices(texts)]
            )

        return common_words(text)

    def complete(self, df: DataFrame) -> DataFrame:
        """Join in the rare-word counts and add ``train_tokens`` and ``base_score``.

        ``df`` must have a ``row`` id column and the fields returned by ``look_up``.
        """
        rare_words_df = df.select("row", explode("rare").alias("word"))
        rare_stats_df = (
            rare_words_df.join(
                self.counts.filter("count > 0").hint("shuffle_hash"), "word"
            )
            .groupBy("row")
            .agg(
                F.count("*").alias("more_known"),
                expr("sum(log10(count + 1)) AS more_logs"),
            )
        )
        log_count_sum = expr("logs + nvl(more_logs, 0)") + math.log10(self.ends + 1)
        log_normalizer = math.log10(self.tokens + self.distinct + 1)
        return df.join(rare_stats_df, "row", "left").withColumns(
            {
                "n_known": expr("n_known + nvl(more_known, 0)"),
                "train_tokens": lit(self.tokens).cast("long"),
                "base_score": log_count_sum - col("n_tokens") * log_normalizer,
            }
        )

    def _commonest(self, limit: int) -> DataFrame:
        """Return at most ``limit`` of the most frequent words.

        The cutoff comes from a histogram, so no single task has to rank the whole vocabulary.
        """
        frequency_bin = floor(8 * log2("uses"))
        histogram = sorted(
            collect_small(self.counts.groupBy(frequency_bin).count(), "levels")
        )[::-1]
        cumulative_counts = accumulate(count for _, count in histogram)
        excluded_bins = [
            bin_id
            for (bin_id, _), total in zip(histogram, cumulative_counts)
            if total > limit
        ]
        return self.counts.filter(frequency_bin > max(excluded_bins, default=-1))


def _merge_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_counts = _count_words(batches)
    while batch_group := list(islice(partial_counts, _SLICES_PER_MERGE)):
        by_word = pa.Table.from_batches(batch_group).group_by("word", use_threads=False)
        merged = by_word.aggregate([("count", "sum"), ("uses", "sum")])
        yield from merged.rename_columns(["word", "count", "uses"]).to_batches()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_batch_slices(batches, "text"):
        words, word_indices, offsets = _dictionary_encode_words(batch["text"])
        is_training = batch["is_training"].to_numpy(False)
        training_indices = word_indices[np.repeat(is_training, np.diff(offsets))]
        counts = np.append(
            np.bincount(training_indices, minlength=len(words)), is_training.sum()
        )
        yield pa.record_batch(
            {
                "word": pa.concat_arrays(
                    [words.cast(pa.binary()), pa.array([END_TOKEN])]
                ),
                "count": counts,
                "uses": np.append(np.bincount(word_indices), len(batch)),
            }
        )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each occurrence's dictionary index, and the per-text offsets."""
    encoded, offsets = arrays.split_words(pc.ascii_lower(texts))
    words = encoded.dictionary
    is_long = pc.greater(pc.binary_length(words), _MAX_WORD_BYTES)
    digests = [
        b" " + hashlib.sha224(word).digest()
        for word in words.filter(is_long).to_pylist()
    ]
    if digests:
        words = pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
    return words, encoded.indices.to_numpy().astype(np.intp), offsets
