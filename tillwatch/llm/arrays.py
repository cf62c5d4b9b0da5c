"""Helpers for in-task batches of texts and token IDs, stored as a flat buffer plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about 20 times as much memory as the input text.
SLICE_BYTES = 4 * 1024**2


def make_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry lookup table that is True at the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


WHITE_SPACE = make_byte_mask(b" \t\n\v\f\r")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each row. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows])
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return an Arrow binary array holding each row's values as raw bytes."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    array: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary array, treating nulls as empty rows."""
    array = array.cast(pa.large_binary())
    if array.null_count:
        array = array.fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def spans(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_size`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_array_slices(
    array: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a string or binary array on row boundaries to limit memory use."""
    return (array[span] for span in spans(from_binary(array)[1], max_bytes))


def iter_batch_slices(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches at the boundaries ``iter_array_slices`` would use for ``column``."""
    for batch in batches:
        yield from (
            batch[span] for span in spans(from_binary(batch[column])[1], SLICE_BYTES)
        )


def split_words(
    texts: pa.Array, separators: np.ndarray = WHITE_SPACE
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on separator bytes, returning dictionary-encoded words and per-text offsets."""
    data, offsets = from_binary(texts)
    is_word_byte = ~separators.take(data)
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = data[is_word_byte]
    words = to_binary(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words.dictionary_encode(), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )


def find_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in a larger vocabulary, or -1. Neither input may have duplicates."""
    # Hashing the shorter array keeps the hash table in the CPU cache.
    matches = pc.index_in(vocabulary, value_set=words).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(matches >= 0)
    indices = np.full(len(words), -1)
    indices[matches[matched_indices]] = matched_indices
    return indices


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
