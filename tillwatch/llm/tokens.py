"""Cached tokenization that matches the underlying tokenizer's output but is several times faster.

Most tokenizers never merge across the space before a word or the punctuation after it. Texts are
split at those boundaries, each distinct word is tokenized once, and NumPy assembles the token ids.
"""

from __future__ import annotations

import base64
import os
import string
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from tillwatch.llm import arrays

# Limits on the cache each Python worker keeps across batches. Exceeding either evicts the newer half.
MAX_CACHED_WORDS = 1_500_000
MAX_CACHED_BYTES = 32 * 1024**2

# The pre-tokenization pattern that byte-level BPE rank files expect.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Limit the input per call, since a tokenizer uses about 100 bytes of working memory per token.
_BYTES_PER_CALL = 16 * 1024

_WORD_ENDS = " \n!#$%&*,."
_LETTERS = arrays.make_byte_mask(string.ascii_letters.encode())

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IN_WIDE_SPACE = arrays.make_byte_mask(b"\x80\x81\x9a\xc2")


@dataclass(frozen=True)
class Encoder:
    """A tokenizer definition and its end-of-document token id, serialized to executors by value."""

    definition: str = field(repr=False)
    end_id: int
    vocabulary_size: int

    @classmethod
    def load(
        cls, name: str, end_id: int | None = None, folder: str | None = None
    ) -> Encoder:
        """Load a tokenizers JSON file or a tiktoken rank file, by default from ``$TOKENIZER_DIR``.

        ``end_id`` defaults to a new token id that no text can produce.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        vocab_size = _load_tokenizer(definition).size
        end_id = vocab_size if end_id is None else end_id
        return cls(definition, end_id, max(vocab_size, end_id + 1))

    @property
    def dtype(self) -> str:
        """The storage dtype for token ids: little-endian uint16 if they fit, otherwise uint32."""
        return "<u2" if self.vocabulary_size <= 2**16 else "<u4"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, appending ``end_id`` to each text. Nulls count as empty."""
        ids, offsets = _get_word_token_cache(self.definition, self.dtype).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _JsonTokenizer:
    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._own = tokenizers.Tokenizer.from_str(definition)
        self._own.no_truncation()
        self._own.no_padding()
        self.size = self._own.get_vocab_size()
        self.word_ends = "".join(filter(self._always_splits_at, _WORD_ENDS))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._own.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _always_splits_at(self, delimiter: str) -> bool:
        added_tokens = self._own.get_added_tokens_decoder().values()
        if self._own.pre_tokenizer is None or any(
            delimiter in token.content for token in added_tokens
        ):
            return False
        prefix, suffix = "one", f"{delimiter}more"
        (_, first_span), *_ = self._own.pre_tokenizer.pre_tokenize_str(prefix + suffix)
        combined_ids, prefix_ids, suffix_ids = self.encode(
            [prefix + suffix, prefix, suffix]
        )
        return (
            first_span == (0, len(prefix)) and combined_ids == prefix_ids + suffix_ids
        )


class _TiktokenTokenizer:
    """A tiktoken wrapper that chunks long texts, as very long runs of one character class fail."""

    word_ends = _WORD_ENDS
    _LONGEST_RUN = 10_000

    def __init__(self, definition: str):
        lines = map(str.split, definition.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.size = encoding.n_vocab
        self._encode = encoding.encode_ordinary

    def encode(self, texts: list[str]) -> list[list[int]]:
        is_short = max(map(len, texts)) <= self._LONGEST_RUN
        return list(map(self._encode if is_short else self._encode_in_parts, texts))

    def _encode_in_parts(self, text: str) -> list[int]:
        chunks = (
            text[start : start + self._LONGEST_RUN]
            for start in range(0, len(text), self._LONGEST_RUN)
        )
        return list(chain.from_iterable(map(self._encode, chunks)))


def _load_tokenizer(definition: str) -> _JsonTokenizer | _TiktokenTokenizer:
    is_json = definition.lstrip().startswith("{")
    return _JsonTokenizer(definition) if is_json else _TiktokenTokenizer(definition)


class _WordTokenCache:
    """A per-worker cache of words and their token ids, in insertion order."""

    def __init__(self, definition: str, dtype: str):
        self.tokenizer = _load_tokenizer(definition)
        self.word_ends = arrays.make_byte_mask(self.tokenizer.word_ends.encode())
        self.words = pa.array([], pa.large_binary())
        self.ids = np.zeros(0, dtype)
        self.offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = arrays.from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._ends_of_words(data)] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        cache_indices = self._number(arrays.to_binary(data, boundaries))
        starts = self.offsets.take(cache_indices)
        lengths = self.offsets[1:].take(cache_indices) - starts
        ids = self.ids.take(arrays.concat_ranges(starts, lengths))
        return (
            ids,
            arrays.lengths_to_offsets(lengths)[
                np.searchsorted(boundaries, text_offsets)
            ],
        )

    def _ends_of_words(self, data: np.ndarray) -> np.ndarray:
        """Return positions where a delimiter follows a letter or a space follows non-whitespace."""
        positions = np.flatnonzero(data <= ord(max(_WORD_ENDS)))
        delimiter, prev_byte, second_prev_byte = (
            data.take(positions - lag, mode="clip") for lag in range(3)
        )
        maybe_whitespace = (prev_byte <= ord(" ")) | (
            (prev_byte >= 0x80) & _IN_WIDE_SPACE.take(second_prev_byte)
        )
        is_end = _LETTERS.take(prev_byte) | (
            (delimiter == ord(" ")) & ~maybe_whitespace
        )
        return positions[is_end & self.word_ends.take(delimiter)]

    def _number(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, adding any words that are not yet cached."""
        while (
            len(self.words) > MAX_CACHED_WORDS or self.words.nbytes > MAX_CACHED_BYTES
        ):
            # Evict the newer half, since frequent words tend to be cached first.
            self.words = self.words[: len(self.words) // 2]
            self.offsets = self.offsets[: len(self.words) + 1]
            self.ids = self.ids[: self.offsets[-1]]
        encoded_words = words.dictionary_encode()
        cache_indices = arrays.find_word_indices(self.words, encoded_words.dictionary)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self._add(encoded_words.dictionary.take(misses))
        return cache_indices.take(encoded_words.indices.to_numpy())

    def _add(self, words: pa.Array) -> None:
        ids, offsets = [self.ids], [self.offsets]
        for chunk in arrays.iter_array_slices(words, _BYTES_PER_CALL):
            encoded = self.tokenizer.encode(
                chunk.cast(pa.large_string()).to_numpy(False).tolist()
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), self.ids.dtype))
            offsets.append(
                offsets[-1][-1] + np.fromiter(map(len, encoded), np.int64).cumsum()
            )
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.offsets = np.concatenate(ids), np.concatenate(offsets)


_get_word_token_cache = lru_cache(maxsize=1)(_WordTokenCache)
