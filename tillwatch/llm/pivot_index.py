"""Near-duplicate detection for embeddings, using a pivot-permutation index and cosine similarity.

A vector's signature is its nearest pivots, ordered by distance, and the vector is added to the
posting list of each. Within a list, a second inverted index over the members' other pivots counts
the pivots shared by each pair, and only pairs that share enough are verified. A pair that appears
in several lists is counted once, by the first shared pivot in the earlier vector's signature.

Dense clusters need no pairwise comparisons. Identical vectors are deduplicated before indexing.
Vectors within half the threshold angle of a pivot form its core and are all linked by the triangle
inequality, so they are only counted. Tasks return link counts and one edge per vector, never the
full set of pairs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    lpad,
    size,
    when,
    xxhash64,
)

from tillwatch.llm import arrays, frames
from tillwatch.llm.workers import ship_library
from tillwatch.operators.joins import lookup_join
from tillwatch.runtime import checkpoint, checkpoint_with_metrics

# Using this multiple of sqrt(vector count) pivots keeps candidates per vector roughly constant.
_PIVOTS_PER_ROOT = 8
_MAX_BATCH_ELEMENTS = 2_000_000
_ROUNDING_MARGIN = 1e-9
_NO_CORE = -1


@dataclass(frozen=True)
class PivotIndex:
    """Similarity search settings. Longer signatures or a lower ``min_shared`` raise recall and cost."""

    threshold: float = 0.9
    signature_length: int = 10
    min_shared: int = 2
    # Maximum sample size for pivot selection. All vectors are still indexed.
    max_pivots: int = 32_768
    # Posting lists longer than this are split across multiple tasks.
    block_rows: int = 16_384

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")
        if not 2 <= self.min_shared <= self.signature_length:
            raise ValueError("min_shared must be from 2 to the length of a signature")

    def near_duplicates(self, embeddings: DataFrame) -> DataFrame:
        """Link rows whose ``embedding`` cosine similarity is at least the threshold.

        Returns each row's ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id``
        (minimum id in its connected component) and ``kept`` (whether it has that id). There are no
        false positives, but a few links near the threshold can be missed; ``recall`` measures that.

        Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
        Vectors of different dimensions never link. Duplicate rows link to each other, and all rows
        with a component's minimum id are kept. A row with a null id is linked but never kept.
        """
        ship_library(embeddings.sparkSession)
        vectors_df = embeddings.select(
            "vec_id", "embedding", _vector_node_id("embedding").alias("node")
        )
        distinct_df, metrics = checkpoint_with_metrics(
            vectors_df.filter(col("node").isNotNull())
            .groupBy("node", "embedding")
            .agg(F.min("vec_id").alias("least_id"), count("*").alias("members")),
            count=count("*"),
        )
        signature = self._signature(
            distinct_df, self._choose_pivots(distinct_df, metrics["count"])
        )
        nodes_df = checkpoint(
            distinct_df.withColumn("own", signature).select(
                *distinct_df.columns, "own.*"
            )
        )
        edges_df = checkpoint(self._search(nodes_df))

        core_nodes_df = nodes_df.filter(col("core") != _NO_CORE)
        core_sizes_df = core_nodes_df.groupBy("core").agg(
            F.sum("members").alias("core_size")
        )
        core_edges_df = core_nodes_df.select(
            "node", concat(lit("#"), "core").alias("other")
        )
        node_metadata_df = nodes_df.drop("embedding", "pivots")
        link_counts_df = (
            lookup_join(
                node_metadata_df, core_sizes_df, ["core"], "left", size="core_size"
            )
            .join(
                edges_df.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .withColumn("n_links", expr("nvl(core_size, members) - 1 + nvl(links, 0)"))
            .filter("n_links > 0")
        )
        components_df = frames.label_components(
            link_counts_df, edges_df.drop("links").unionByName(core_edges_df)
        )
        components_df = components_df.select(
            "node", "members", "n_links", "component_id"
        )
        labeled_df = lookup_join(
            vectors_df.drop("embedding"), components_df, ["node"], "left"
        )
        return labeled_df.selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
            "nvl(vec_id = nvl(component_id, vec_id), false) AS kept",
        )

    def recall(
        self, embeddings: DataFrame, result: DataFrame, max_probes: int = 4_096
    ) -> float:
        """Estimate the fraction of true links in ``result`` by brute-force search on a sample.

        Up to ``max_probes`` sampled rows are each compared with all rows. Ids must be unique.
        """
        valid_df = embeddings.select("vec_id", "embedding").filter(
            _vector_node_id("embedding").isNotNull()
        )
        probes = valid_df.join(result.select("vec_id", "n_links"), "vec_id")
        probes = frames.sample(probes, "vec_id", max_probes, valid_df.count()).toArrow()
        vectors = probes["embedding"].combine_chunks()
        threshold = self.threshold
        lengths = vectors.value_lengths().to_numpy()
        probe_matrix = _normalize_vectors(vectors, lengths.max(initial=1))

        @arrow_udf("long")
        def count_matching_probes(batch: pa.Array) -> pa.Array:
            counts = []
            for chunk in _iter_vector_batches(batch, len(probe_matrix)):
                is_match = (
                    _normalize_vectors(chunk, probe_matrix.shape[1]) @ probe_matrix.T
                    >= threshold
                )
                is_match &= chunk.value_lengths().to_numpy()[:, None] == lengths
                counts.append(is_match.sum(axis=1))
            return pa.array(np.concatenate(counts))

        true_links = (
            valid_df.select(F.sum(count_matching_probes("embedding"))).first()[0] or 0
        ) - len(probes)
        return probes["n_links"].to_numpy().sum() / true_links if true_links else 1.0

    def _choose_pivots(self, distinct_df: DataFrame, n_vectors: int) -> np.ndarray:
        """Select sampled unit vectors that are at least twice the threshold angle apart.

        Closer pivots would concentrate in dense clusters, whose members would rank them arbitrarily.
        If too few remain to fill a signature, pad with random unit vectors.
        """
        sample_size = min(
            self.max_pivots, math.ceil(_PIVOTS_PER_ROOT * math.sqrt(n_vectors))
        )
        sample = frames.sample(distinct_df, "node", sample_size, n_vectors).toArrow()
        sample = sample["embedding"].combine_chunks()
        dim_counts = Counter(sample.value_lengths().to_pylist())
        candidates = _normalize_vectors(
            sample, max(dim_counts, key=dim_counts.get, default=1)
        )
        n_selected = 0
        max_similarity = max(2 * self.threshold**2 - 1, 0.5)
        for candidate in candidates:
            if (candidates[:n_selected] @ candidate).max(initial=-1) < max_similarity:
                candidates[n_selected] = candidate
                n_selected += 1
        shape = max(self.signature_length - n_selected, 0), candidates.shape[1]
        random_pivots = np.random.default_rng(0).normal(size=shape)
        return np.vstack(
            [
                candidates[:n_selected],
                random_pivots / np.linalg.norm(random_pivots, axis=1)[:, None],
            ]
        )

    def _signature(self, distinct_df: DataFrame, pivots: np.ndarray) -> Column:
        """Return a struct of each vector's nearest ``pivots``, closest first, and its ``core``."""
        broadcast_pivots = distinct_df.sparkSession.sparkContext.broadcast(pivots)
        (n_pivots, dim), top_k = pivots.shape, self.signature_length
        core_threshold = math.sqrt((1 + self.threshold) / 2) + _ROUNDING_MARGIN

        def compute_signatures(vectors: pa.Array) -> pa.Array:
            cosines = _normalize_vectors(vectors, dim) @ broadcast_pivots.value.T
            nearest = np.argpartition(cosines, -top_k)[:, -top_k:]
            cosines = np.take_along_axis(cosines, nearest, axis=1)
            nearest = np.take_along_axis(nearest, np.argsort(-cosines), axis=1).astype(
                np.int32
            )
            has_same_dim = vectors.value_lengths().to_numpy() == dim
            core = np.where(
                has_same_dim & (cosines.max(axis=1) >= core_threshold),
                nearest[:, 0],
                _NO_CORE,
            )
            pivot_lists = pa.ListArray.from_arrays(
                np.arange(len(nearest) + 1) * top_k, nearest.ravel()
            )
            return pa.StructArray.from_arrays([pivot_lists, core], ["pivots", "core"])

        @arrow_udf("pivots array<int>, core int")
        def signature_udf(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    compute_signatures(chunk)
                    for chunk in _iter_vector_batches(batch, n_pivots + dim)
                ]
            )

        return signature_udf("embedding")

    def _search(self, nodes_df: DataFrame) -> DataFrame:
        """Return each linked ``node`` per block pair, with its root (``other``) and ``links`` count."""

        def find_links(members: pa.Table) -> pa.Table:
            members = members.sort_by([("core", "ascending"), ("node", "ascending")])
            vectors = _to_scaled_matrix(
                members["embedding"].combine_chunks(), members["width"][0].as_py()
            )
            norms = np.linalg.norm(vectors, axis=1)
            weights = members["members"].to_numpy()
            roots = np.arange(len(members))
            link_counts = np.zeros(len(members), np.int64)
            for left, right in self._candidates(
                members, _MAX_BATCH_ELEMENTS // vectors.shape[1]
            ):
                dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
                is_match = dot_products / (norms[left] * norms[right]) >= self.threshold
                left, right = left[is_match], right[is_match]
                np.add.at(link_counts, left, weights[right])
                np.add.at(link_counts, right, weights[left])
                arrays.union_sets(roots, left, right)
            node_ids = members["node"]
            edges = pa.table(
                {"node": node_ids, "other": node_ids.take(roots), "links": link_counts}
            )
            return edges.filter(link_counts > 0)

        postings_df = nodes_df.drop("least_id").withColumn("width", size("embedding"))
        postings_df = postings_df.withColumn("pivot", explode("pivots"))
        block_pairs_df = frames.assign_block_pairs(
            postings_df, ["width", "pivot"], self.block_rows
        )
        grouped_postings = block_pairs_df.groupBy("width", "pivot", "low", "high")
        return grouped_postings.applyInArrow(
            find_links, "node string, other string, links long"
        )

    def _candidates(
        self, members: pa.Table, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs that share enough pivots and belong to this block pair."""
        n_rows = len(members)
        cores = members["core"].to_numpy()
        blocks = members["block"].to_numpy()
        pivot, low, high = (
            members[name][0].as_py() for name in ("pivot", "low", "high")
        )
        pivots = (
            members["pivots"].combine_chunks().flatten().to_numpy().astype(np.int64)
        )
        pivots = pivots.reshape(n_rows, -1)
        row_indices = np.arange(n_rows)
        at_or_after_pivot = np.cumsum(pivots == pivot, axis=1)

        # For each of a row's other pivots, the candidates are the later rows outside its core.
        postings = np.sort(pivots * n_rows + row_indices[:, None], axis=None)
        first_candidates = np.where(
            cores == _NO_CORE, row_indices + 1, np.searchsorted(cores, cores, "right")
        )
        starts = np.searchsorted(postings, pivots * n_rows + first_candidates[:, None])
        lengths = (np.searchsorted(postings, (pivots + 1) * n_rows) - starts) * (
            pivots != pivot
        )

        for span in arrays.spans(
            arrays.lengths_to_offsets(lengths.sum(axis=1)), batch_size
        ):
            sizes = lengths[span].ravel()
            candidates = (
                postings[arrays.concat_ranges(starts[span].ravel(), sizes)] % n_rows
            )
            pairs = (
                np.repeat(row_indices[span], lengths[span].sum(axis=1)) * n_rows
                + candidates
            )
            pairs, first_indices, n_other_shared = np.unique(
                pairs, return_index=True, return_counts=True
            )
            is_first_shared_pivot = (
                np.repeat(at_or_after_pivot[span].ravel(), sizes)[first_indices] > 0
            )
            left, right = np.divmod(
                pairs[is_first_shared_pivot & (n_other_shared + 1 >= self.min_shared)],
                n_rows,
            )
            in_block_pair = (blocks[left] != blocks[right]) | (low == high)
            yield left[in_block_pair], right[in_block_pair]


def _vector_node_id(column: str) -> Column:
    """Return a 128-bit content hash of a vector, or null unless it is finite and nonzero."""
    is_finite = forall(column, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists(column, lambda value: value != 0)
    hashes = xxhash64(column), xxhash64(lit(1), column)
    return when(
        is_valid, concat(*[lpad(F.hex(hash_col), 16, "0") for hash_col in hashes])
    )


def _iter_vector_batches(
    vectors: pa.Array, elements_per_vector: int
) -> Iterator[pa.Array]:
    batch_size = _MAX_BATCH_ELEMENTS // max(elements_per_vector, 1) + 1
    return (
        vectors[start : start + batch_size]
        for start in range(0, len(vectors), batch_size)
    )


def _to_scaled_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return float64 rows truncated or padded to ``dim``, scaled by powers of two to avoid overflow."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dim))
    clipped_lengths = np.minimum(lengths, dim)
    values = vectors.flatten().to_numpy()[
        arrays.concat_ranges(arrays.lengths_to_offsets(lengths)[:-1], clipped_lengths)
    ]
    matrix[np.arange(dim) < clipped_lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dim)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
