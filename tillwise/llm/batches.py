"""Utilities for processing Arrow text batches as flat NumPy arrays.

Variable-length items are represented as ``(values, offsets)``: item ``i`` is
``values[offsets[i]:offsets[i+1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.scratch import distribute_package

# A task processes about this many bytes at a time, or a single text if that is larger.
SLICE_BYTES = 3 << 20
# Per-row overhead added to the text size, so that slices of short texts are also bounded.
ROW_BYTES = 256

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of the texts, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from each item's raw bytes."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_rows(matrix: np.ndarray) -> pa.Array:
    return binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(rows: np.ndarray, dtype: str) -> np.ndarray:
    """Convert equal-length byte strings to the rows of a matrix."""
    return np.frombuffer(b"".join(rows), dtype).reshape(len(rows), -1)


def slice_by_bytes(
    sizes: np.ndarray, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split rows into consecutive slices of about ``target_bytes`` each."""
    slice_ids = lengths_to_offsets(sizes + ROW_BYTES)[:-1] // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_bytes(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], schema: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of a text column."""
    distribute_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                yield func(texts[row_slice])

    return F.arrow_udf(apply, schema)


def find_byte_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and per-text offsets of the runs of bytes selected by ``mask``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return starts, ends - starts, np.searchsorted(starts, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers that mixes every bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def pack_span_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack the first eight bytes of each span into a uint64, zero-padding shorter spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    hashes = mix64(
        pack_span_prefixes(data, starts, lengths)
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, extra_chunks)
    chunks = pack_span_prefixes(
        data, starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets
    )
    np.add.at(
        hashes, span_ids, mix64(chunks - chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA)
    )
    return hashes
