"""Pack documents into training sequences with as little padding as possible.

Only documents longer than a sequence are split. The chunks are hash-partitioned into bin packing
problems of bounded size, and each problem is evolved on several islands (see ``genetic``), one per
Spark group. Between epochs, a shuffle migrates each island's best packing to the next island in a
ring topology. Islands see only a histogram of chunk lengths, so token ids are not shuffled until
the end.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.llm import arrays, frames
from tillwatch.llm.genetic import Island
from tillwatch.llm.tokens import Encoder
from tillwatch.llm.workers import ship_library

_ISLAND_SCHEMA = "problem long, island int, counts array<int>"
_PACKING_SCHEMA = f"{_ISLAND_SCHEMA}, packing array<int>, bins long, spread long"


def chunk_documents(documents: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize each ``text`` into chunks of ``capacity`` tokens. The first chunk may be shorter.

    Each chunk has a ``doc_id``, an index (``piece``), a token offset in its document (``start``),
    a ``length``, its ``ids`` as raw bytes in the encoder's dtype, and ``ids_crc32``, the checksum
    of the ids as uint32. Null or empty text yields one chunk containing only the end id. Every row
    is a separate document, even if its id is null or duplicated.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_batch_slices(batches, "text"):
            ids, offsets = encoder.encode(batch["text"])
            sizes = np.diff(offsets)
            chunk_counts = (sizes + capacity - 1) // capacity
            doc_index = np.repeat(np.arange(len(sizes)), chunk_counts)
            chunk_index = arrays.concat_ranges(
                np.zeros_like(chunk_counts), chunk_counts
            )
            start = np.maximum(
                sizes[doc_index] - (chunk_counts[doc_index] - chunk_index) * capacity, 0
            )
            bounds = np.append(offsets[doc_index] + start, len(ids))
            checksums = map(zlib.crc32, np.split(ids.astype("<u4"), bounds[1:-1]))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": start,
                    "length": np.diff(bounds),
                    "ids_crc32": np.fromiter(checksums, np.int64),
                    "ids": arrays.to_binary(ids, bounds).cast(pa.binary()),
                }
            )

    ship_library(documents.sparkSession)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(chunk_partition, schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build one row per sequence: ``ids``, ``length``, and chunk ``offsets`` and ``doc_ids``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        chunks, F.sum("length").alias("length")
    )
    return sequences.withColumns(
        {"ids": ids, "offsets": col("pieces.offset"), "doc_ids": col("pieces.doc_id")}
    ).drop("pieces")


@dataclass(frozen=True)
class Packer:
    """Packs chunks into sequences, given a sequence capacity and a search budget."""

    capacity: int = 1_024
    problem_pieces: int = 32_768
    islands: int = 3
    population: int = 3
    epochs: int = 3
    children_per_epoch: int = 25
    seed: int = 0

    def pack(self, chunks: DataFrame) -> DataFrame:
        """Assign each row a ``sequence_id`` and an ``offset`` within it, leaving no gaps.

        Raises ``ValueError`` unless every ``length`` is between 1 and the capacity. Equal lengths
        and duplicate rows are packed like any others, and empty input yields no sequences. No
        problem uses more sequences than best-fit decreasing would.
        """
        ship_library(chunks.sparkSession)
        row_id = monotonically_increasing_id().alias("row")
        chunks = chunks.drop("sequence_id", "offset")
        stored_df = frames.store(
            chunks.select(row_id, "length", struct("*").alias("piece"))
        )
        is_short = col("length") < self.capacity
        is_valid = col("length").between(1, self.capacity)
        num_short, num_invalid = stored_df.select(
            count_if(is_short), count("*") - count_if(is_valid)
        ).first()
        if num_invalid:
            raise ValueError(
                f"{num_invalid} pieces have no length from 1 to {self.capacity}"
            )

        num_problems = max(math.ceil(num_short / self.problem_pieces), 1)
        problem_id = pmod(xxhash64("row"), lit(num_problems)).alias("problem")
        items = stored_df.filter(is_short).select("row", "length", problem_id)
        packings = self._evolve(items, num_problems).groupBy("problem")
        schema = "row long, sequence_id long, offset long"
        assignments = (
            items.groupBy("problem").cogroup(packings).applyInArrow(_place, schema)
        )
        return stored_df.join(
            assignments.hint("shuffle_hash"), "row", "left"
        ).selectExpr(
            "piece.*",
            "nvl(sequence_id, row) AS sequence_id",
            "nvl(offset, 0) AS offset",
        )

    def _evolve(self, items: DataFrame, num_problems: int) -> DataFrame:
        """Run all epochs and return the final packings of every island."""
        histograms = items.groupBy("problem", "length").count().groupBy("problem")
        packings = histograms.applyInArrow(
            lambda histogram: self._settle(histogram), _ISLAND_SCHEMA
        )
        for epoch in range(self.epochs):
            packings = self._epoch(packings, epoch, tasks=num_problems * self.islands)
        return packings

    def _epoch(self, packings: DataFrame, epoch: int, tasks: int) -> DataFrame:
        # Repartition, or Spark would coalesce these small but CPU-heavy groups into a few tasks.
        islands = packings.repartition(tasks, "problem", "island").groupBy(
            "problem", "island"
        )
        return islands.applyInArrow(
            lambda group: self._breed(group, epoch), _PACKING_SCHEMA
        )

    def _settle(self, histogram: pa.Table) -> pa.Table:
        """Initialize each of a problem's islands with the histogram of chunk lengths."""
        counts = np.bincount(
            histogram["length"].to_numpy(), histogram["count"].to_numpy()
        )
        return pa.table(
            {
                "problem": [histogram["problem"][0]] * self.islands,
                "island": np.arange(self.islands, dtype=np.int32),
                "counts": [counts.astype(np.int32)] * self.islands,
            }
        )

    def _breed(self, group: pa.Table, epoch: int) -> pa.Table:
        """Run one epoch on one island. Emit its survivors and migrate the best to the next one."""
        problem_id = group["problem"][0].as_py()
        island_id = group["island"][0].as_py()
        counts = group["counts"][0].values.to_numpy()
        lengths = np.repeat(np.arange(len(counts)), counts)
        island = Island(
            lengths, self.capacity, [self.seed, problem_id, island_id, epoch]
        )
        if epoch:
            parents = [packing.values.to_numpy() for packing in group["packing"]]
            # Row order is nondeterministic, but a retried task must produce the same children.
            parents.sort(key=np.ndarray.tobytes)
        else:
            parents = island.founders(self.population)
        search_budget = self.population, self.children_per_epoch
        parents.append(island.refine(min(parents, key=island.cost), *search_budget))
        survivors = island.evolve(parents, *search_budget)
        packings = [*(survivors if epoch + 1 < self.epochs else []), survivors[0]]
        target_islands = [island_id] * (len(packings) - 1) + [
            (island_id + 1) % self.islands
        ]
        bins, spread = zip(*map(island.cost, packings))
        return pa.table(
            {
                "problem": [problem_id] * len(target_islands),
                "island": np.array(target_islands, np.int32),
                "counts": [counts] * len(target_islands),
                "packing": [packing.astype(np.int32) for packing in packings],
                "bins": bins,
                "spread": spread,
            }
        )


def _place(items: pa.Table, packings: pa.Table) -> pa.Table:
    """Apply a problem's best packing to its chunks. A sequence's id is its first chunk's row id."""
    ranked = packings.sort_by(
        [(name, "ascending") for name in ("bins", "spread", "island")]
    )
    packing = ranked["packing"][0].values.to_numpy()
    items = items.sort_by([("length", "ascending"), ("row", "ascending")])
    order = np.argsort(packing, kind="stable")
    row_ids = items["row"].to_numpy()[order]
    lengths = items["length"].to_numpy()[order]
    first_in_bin = np.searchsorted(packing[order], packing[order])
    starts = arrays.lengths_to_offsets(lengths)
    offsets = starts[:-1] - starts[first_in_bin]
    return pa.table(
        {"row": row_ids, "sequence_id": row_ids[first_in_bin], "offset": offsets}
    )
