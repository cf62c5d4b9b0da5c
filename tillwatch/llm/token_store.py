"""Token ids in raw binary shards, with a minimal perfect hash index for lookup by document id.

A store is a folder with the following files. Binary data is little-endian.

``tokens-NNNNNN.bin``
    Raw token ids only. Concatenated, the shards hold all documents in ascending ``doc_id`` order.
``index-NNNNNN.mph``
    The index for one hash bucket: a length-prefixed perfect hash followed by its slots. Each slot
    holds a 64-bit key fingerprint, used to detect unknown keys, and the document's location.
``keys.parquet``
    All keys, for listing only. Lookups never read it.
``store.json``
    The manifest, with the token dtype and counts. Written last, so a folder without it is
    incomplete.

Tasks write to a temporary file and then rename it. Retries are idempotent and write the same bytes.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillwatch.llm import arrays
from tillwatch.llm.perfect_hash import PerfectHash
from tillwatch.llm.tokens import Encoder
from tillwatch.llm.workers import ship_library
from tillwatch.operators.running import with_running_total
from tillwatch.runtime import checkpoint
from tillwatch.storage.location import Location

MAX_BUCKET_KEYS = 1_000_000

_MANIFEST, _KEYS = "store.json", "keys.parquet"
_SHARD_FILE = "tokens-{:06d}.bin"
_INDEX_FILE = "index-{:06d}.mph"

# Positions are in tokens: "offset" is relative to the shard, and "start" to the whole store.
_LOCATION_FIELDS = {"shard": "<i4", "offset": "<i8", "start": "<i8", "n_tokens": "<i4"}
_SLOT_DTYPE = np.dtype([("fingerprint", "<u8"), *_LOCATION_FIELDS.items()])
_LENGTH_BYTES = 8


@dataclass(frozen=True)
class TokenStore:
    """A completed store, keyed by ``doc_id`` and ``copy`` (a zero-based row number per id)."""

    folder: str
    dtype: str
    end_id: int
    buckets: int
    documents: int
    tokens: int

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        with _open_input(folder, _MANIFEST) as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def get(self, doc_id: int | str | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is not found.

        Runs without Spark and uses a fixed number of small reads.
        """
        key_hash = _hash_keys([doc_id], [copy])
        found_indices, locations = self._locate(
            int(key_hash[0, 0]) % self.buckets, key_hash
        )
        if not len(found_indices):
            return None
        return self._read(
            locations["shard"][0], locations["offset"], locations["n_tokens"]
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{_KEYS}")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Look up documents in the index and return one row per distinct key found.

        ``copy`` defaults to 0 if the column is missing. Adds ``start`` (the token count of all
        preceding documents), ``n_tokens`` and ``ids`` (packed unsigned 32-bit integers).
        """
        ship_library(keys.sparkSession)
        copy = col("copy") if "copy" in keys.columns else lit(0)
        keys = keys.select("doc_id", copy.cast("long").alias("copy")).distinct()
        key_fields = keys.schema.toDDL().replace(" NOT NULL", "")
        location_fields = ", ".join(f"{name} long" for name in _LOCATION_FIELDS)
        return (
            keys.withColumn("bucket", _assign_bucket(self.buckets))
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(self._locate_all, f"{key_fields}, {location_fields}")
            .repartition(self.buckets, "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                self._read_all, f"{key_fields}, start long, n_tokens long, ids binary"
            )
        )

    def _locate_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _split_batches_by_key(batches, "bucket"):
            found_indices, locations = self._locate(bucket, _hash_rows(rows))
            keys = rows.take(found_indices)
            columns = {
                name: locations[name].astype(np.int64) for name in _LOCATION_FIELDS
            }
            yield pa.record_batch(
                {"doc_id": keys["doc_id"], "copy": keys["copy"], **columns}
            )

    def _locate(
        self, bucket: int, key_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys found in the bucket, and their slot records."""
        with _open_input(self.folder, _INDEX_FILE.format(bucket)) as index_file:
            length = int.from_bytes(index_file.read(_LENGTH_BYTES), "little")
            slots = PerfectHash.from_bytes(index_file.read(length)).slots(key_hashes)
            candidates = np.flatnonzero(slots >= 0)
            start, end = (
                (slots[candidates].min(), slots.max() + 1)
                if len(candidates)
                else (0, 0)
            )
            byte_offset = _LENGTH_BYTES + length + start * _SLOT_DTYPE.itemsize
            table = np.frombuffer(
                index_file.read_at((end - start) * _SLOT_DTYPE.itemsize, byte_offset),
                _SLOT_DTYPE,
            )
        locations = table[slots[candidates] - start]
        is_match = locations["fingerprint"] == key_hashes[candidates, 1]
        return candidates[is_match], locations[is_match]

    def _read_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _split_batches_by_key(batches, "shard"):
            offsets = rows["offset"].to_numpy()
            lengths = rows["n_tokens"].to_numpy()
            for span in arrays.spans(
                arrays.lengths_to_offsets(lengths), arrays.SLICE_BYTES // 4
            ):
                ids = self._read(shard, offsets[span], lengths[span]).astype("<u4")
                packed_ids = arrays.to_binary(
                    ids, arrays.lengths_to_offsets(lengths[span])
                ).cast(pa.binary())
                yield rows[span].drop_columns(["shard", "offset"]).append_column(
                    "ids", packed_ids
                )

    def _read(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read documents' token ids from a shard, merging adjacent ranges into a single read."""
        itemsize = np.dtype(self.dtype).itemsize
        ends = offsets + lengths
        gaps = offsets[1:] != ends[:-1]
        ranges = zip(offsets[np.append(True, gaps)], ends[np.append(gaps, True)])
        with _open_input(self.folder, _SHARD_FILE.format(shard)) as shard_file:
            chunks = [
                shard_file.read_at((end - start) * itemsize, start * itemsize)
                for start, end in ranges
            ]
        return np.frombuffer(b"".join(chunks), self.dtype, lengths.sum())


def write_tokens(
    documents: DataFrame, encoder: Encoder, folder: str, shards: int | None = None
) -> TokenStore:
    """Tokenize each row's ``text`` and store it under its numeric or string ``doc_id``.

    The folder must be new or empty, and accessible to all executors. If ``shards`` is omitted,
    Spark chooses the count from the data size. Null text is treated as empty and stored as just the
    end-of-document token. Rows with duplicate ids are all stored, ordered by text hash, and null
    ids sort last. An empty DataFrame produces a valid, empty store.
    """
    spark = documents.sparkSession
    target = Location(spark, folder)
    if target.names():
        raise FileExistsError(f"{target.uri} is not empty")
    ship_library(spark)

    entries_df = checkpoint(_write_shards(documents, encoder, target.uri, shards))
    document_count, token_count, last_shard = entries_df.selectExpr(
        "count(*)", "nvl(sum(n_tokens), 0)", "nvl(max(shard), 0)"
    ).first()
    entries_df = with_running_total(
        entries_df, col("n_tokens"), "start", [], "shard", ["offset"]
    )
    entries_df = checkpoint(
        with_running_total(entries_df, lit(1), "copy", ["doc_id"], "shard", ["offset"])
    )
    entries_df.select("doc_id", "copy").write.parquet(f"{target.uri}/{_KEYS}")

    num_buckets = max(last_shard + 1, math.ceil(document_count / MAX_BUCKET_KEYS))
    _write_index(entries_df, target.uri, num_buckets)
    store = TokenStore(
        target.uri,
        encoder.dtype,
        encoder.end_id,
        num_buckets,
        document_count,
        token_count,
    )
    manifest = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    (target / _MANIFEST).publish_text(json.dumps(manifest))
    return store


def _write_shards(
    documents: DataFrame, encoder: Encoder, folder: str, shards: int | None
) -> DataFrame:
    """Write one shard per ``doc_id`` range partition and return each document's location."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with _open_atomic_output(folder, _SHARD_FILE.format(shard)) as shard_file:
            for batch in arrays.iter_batch_slices(batches, "text"):
                ids, offsets = encoder.encode(batch["text"])
                shard_file.write(ids.tobytes())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard),
                        "offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                )
                tokens_written += len(ids)

    # Including the input partition id lets even identical rows spread across several shards.
    keyed_df = documents.select(
        "doc_id",
        "text",
        xxhash64("text").alias("tie"),
        spark_partition_id().alias("origin"),
    )
    sort_keys = [asc_nulls_last("doc_id"), "tie", "origin"]
    partitioned_df = (
        keyed_df.repartitionByRange(shards, *sort_keys)
        if shards
        else keyed_df.repartitionByRange(*sort_keys)
    )
    id_type = documents.schema["doc_id"].dataType.simpleString()
    entry_schema = f"doc_id {id_type}, shard long, offset long, n_tokens long"
    return partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, entry_schema
    )


def _write_index(entries: DataFrame, folder: str, num_buckets: int) -> None:
    """Write an index file for every bucket, including empty ones."""

    def write_bucket(bucket: pa.Table, rows: pa.Table) -> pa.Table:
        key_hashes = _hash_rows(rows)
        perfect_hash = PerfectHash.build(key_hashes)
        slots = perfect_hash.slots(key_hashes)
        table = np.zeros(len(key_hashes), _SLOT_DTYPE)
        table["fingerprint"][slots] = key_hashes[:, 1]
        for name in _LOCATION_FIELDS:
            table[name][slots] = rows[name].to_numpy()
        hash_bytes = perfect_hash.to_bytes()
        with _open_atomic_output(
            folder, _INDEX_FILE.format(bucket["id"][0].as_py())
        ) as index_file:
            index_file.write(
                len(hash_bytes).to_bytes(_LENGTH_BYTES, "little")
                + hash_bytes
                + table.tobytes()
            )
        return bucket

    by_bucket = entries.withColumn("bucket", _assign_bucket(num_buckets)).groupBy(
        "bucket"
    )
    all_buckets = entries.sparkSession.range(num_buckets).groupBy("id")
    written_df = all_buckets.cogroup(by_bucket).applyInArrow(write_bucket, "id long")
    written_df.write.format("noop").mode("append").save()


def _hash_keys(doc_ids: Sequence, copy_numbers: Sequence[int]) -> np.ndarray:
    """Return two 64-bit hashes per key: the bucketing hash and the fingerprint."""
    key_strings = (
        f"{copy}" if doc_id is None else f"{copy}:{doc_id}"
        for doc_id, copy in zip(doc_ids, copy_numbers)
    )
    digests = b"".join(xxh3_128_digest(key.encode()) for key in key_strings)
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _hash_rows(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _hash_keys(rows["doc_id"].to_pylist(), rows["copy"].to_pylist())


def _assign_bucket(num_buckets: int) -> Column:
    @arrow_udf("long")
    def compute_bucket(doc_ids: pa.Array, copy_numbers: pa.Array) -> pa.Array:
        key_hashes = _hash_keys(doc_ids.to_pylist(), copy_numbers.to_pylist())
        return pa.array(key_hashes[:, 0] % np.uint64(num_buckets), pa.int64())

    return compute_bucket("doc_id", "copy")


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch into one slice per value of ``column``, which must already be sorted."""
    for batch in batches:
        runs = np.unique(
            batch[column].to_numpy(), return_index=True, return_counts=True
        )
        for value, start, count in zip(*runs):
            yield int(value), batch.slice(start, count)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style folder URI to an Arrow filesystem and path."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", folder):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", folder))


def _open_input(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")
