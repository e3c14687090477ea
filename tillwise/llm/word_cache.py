"""Word-level token caching, to avoid tokenizing the same word repeatedly."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tillwise.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)
from tillwise.sources.scratch import distribute_package

Built = TypeVar("Built")
# Maps words to their concatenated token ids and the token count of each word.
WordEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

# A worker evicts the least recently used half of its cache when the cache exceeds this size.
CACHE_BYTES = 48 << 20

# UTF-8 lead bytes that never start a whitespace character.
_STARTS_WORD = np.zeros(256, bool)
_STARTS_WORD[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

_encoder_cache: dict[tuple, object] = {}


class WordCache:
    """LRU-cached text encoder for tokenizers that always start a new token at word boundaries.

    Texts are split only before a space or newline that precedes a word, and between a letter and a
    comma or period, so the token ids match those from encoding the full text.
    """

    def __init__(self, encode_words: WordEncoder):
        self.encode_words = encode_words
        self.words = pa.array([], pa.binary())
        self.ids = np.zeros(0, np.int32)
        self.bounds = np.zeros(1, np.int64)
        self.last_used = np.zeros(0, np.int32)
        self.calls = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary[spaces] = _STARTS_WORD[data[spaces + 1]]
        is_boundary[text_offsets - 1] = False
        punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
        is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        codes = words.indices.to_numpy()
        starts = self.bounds[cache_indices]
        counts = (self.bounds[cache_indices + 1] - starts)[codes]
        ids = self.ids[concat_ranges(starts[codes], counts)]
        self._forget()
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, inserting any misses. ``words`` must be distinct."""
        positions = pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self.words) + np.arange(len(misses))
            new_words = words.take(misses)
            word_bytes = new_words.to_numpy(zero_copy_only=False)
            ids, counts = self.encode_words(
                [word.decode(errors="replace") for word in word_bytes]
            )
            self.words = pa.concat_arrays([self.words, new_words])
            self.bounds = np.concatenate(
                [self.bounds, len(self.ids) + np.cumsum(counts)]
            )
            self.ids = np.concatenate([self.ids, ids], dtype=np.int32)
            self.last_used = np.concatenate(
                [self.last_used, np.zeros(len(misses), np.int32)]
            )
        self.calls += 1
        self.last_used[cache_indices] = self.calls
        return cache_indices

    def _forget(self) -> None:
        while self.words.nbytes + self.ids.nbytes + self.bounds.nbytes > CACHE_BYTES:
            most_recent = np.argsort(-self.last_used, kind="stable")[
                : len(self.words) // 2
            ]
            counts = np.diff(self.bounds)[most_recent]
            self.words, self.last_used = (
                self.words.take(most_recent),
                self.last_used[most_recent],
            )
            self.ids, self.bounds = self.ids[
                concat_ranges(self.bounds[most_recent], counts)
            ], lengths_to_offsets(counts)


class SharedVocabulary(Generic[Built]):
    """Broadcasts a vocabulary file and builds an encoder from it once per worker.

    The vocabulary size is independent of the corpus. Only the driver needs access to the file.
    """

    def __init__(self, spark: SparkSession, path: str, build: Callable[[bytes], Built]):
        distribute_package(spark)
        content = Path(path).read_bytes()
        self.build = build
        self.name = (build.__qualname__, hashlib.sha256(content).digest())
        self.content = spark.sparkContext.broadcast(content)

    def get(self) -> Built:
        if self.name not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[self.name] = self.build(self.content.value)
        return _encoder_cache[self.name]
