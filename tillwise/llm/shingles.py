"""Word shingling and exact intersection sizes between shingle sets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwise.llm.batches import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    find_byte_runs,
    span_hashes,
    utf8_bytes,
)

# Texts are near-duplicates if the Jaccard similarity of their shingle sets is at least THRESHOLD.
SHINGLE_WORDS, THRESHOLD = 5, 0.75
# Number of distinct shingles per chunk when computing intersection sizes.
SHINGLES_PER_STEP = 4096


def shingle_sets(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words yields a single shingle; a null text or one without words yields none.
    """
    data, offsets = utf8_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, lengths, word_offsets = find_byte_runs(
        (data != 32) & ((data < 9) | (data > 13)), offsets
    )
    word_counts = np.diff(word_offsets)
    # Zero-pad after each text so that a short text still forms one complete shingle.
    text_starts = word_offsets[:-1] + shingle_size * np.arange(len(word_counts))
    padded_hashes = np.zeros(
        len(starts) + shingle_size * (len(word_counts) + 1), np.uint64
    )
    padded_hashes[concat_ranges(text_starts, word_counts)] = span_hashes(
        data, starts, lengths
    )
    shingle_hashes = np.zeros(len(padded_hashes) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        shingle_hashes *= GOLDEN_GAMMA
        shingle_hashes += padded_hashes[shift : shift + len(shingle_hashes)]
    shingle_hashes = mix64(shingle_hashes)
    ends = text_starts + np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    return [
        _distinct(shingle_hashes[start:end])
        for start, end in zip(text_starts.tolist(), ends.tolist())
    ]


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes.sort()
    is_first = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
    return hashes[is_first]


def intersection_sizes(
    sets: Sequence[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Return the pairwise intersection sizes between ``sets[left]`` and ``sets[right]``.

    Computed as a product of binary incidence matrices over the shingles found in at least two
    sets, so entries that compare a set with itself are not meaningful.
    """
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    hashes = hashes[order]
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order
    ]
    is_duplicate = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    chunk_ids, columns = np.divmod(columns, SHINGLES_PER_STEP)
    sizes = np.zeros((len(sets[left]), len(sets[right])), np.int64)
    for start, end in pairwise(lengths_to_offsets(np.bincount(chunk_ids))):
        incidence = np.zeros((len(sets), columns[end - 1] + 1), np.float32)
        incidence[set_indices[start:end], columns[start:end]] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes
