"""Elias-Fano encoding: ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each.

The low bits of the values are bit-packed. The high bits are unary-encoded: value ``i`` sets bit
``high + i``. Finding the ``i``-th set bit (select) therefore gives random access to any value
without decoding the others.
"""

from __future__ import annotations

import struct

import numpy as np

# Block size of the select directory, which stores a 32-bit count of the set bits before each block.
BLOCK_BYTES = 64

# Header fields: value count, low-bit width and number of high-bit blocks.
_HEADER = struct.Struct("<III")
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = np.argsort(1 - _BITS, axis=1, kind="stable")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of fewer than 2**32 unsigned integers."""
    values = np.asarray(values, np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the numbers must be in ascending order")
    count = len(values)
    max_value = int(values.max(initial=0))
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    bits = np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(count, 64)
    low_bits = np.packbits(bits[:, :width], bitorder="little")
    n_blocks = -(-((max_value >> width) + count) // (8 * BLOCK_BYTES))
    unary = np.zeros((n_blocks, 8 * BLOCK_BYTES), bool)
    unary.flat[(values >> width).astype(np.int64) + np.arange(count)] = True
    popcounts = unary.sum(axis=1)
    directory = (np.cumsum(popcounts) - popcounts).astype("<u4")
    high_bits = np.packbits(unary, bitorder="little")
    return b"".join(
        [_HEADER.pack(count, width, n_blocks), directory, high_bits, low_bits]
    )


class EliasFano:
    """Random-access reader for an Elias-Fano encoded sequence."""

    def __init__(self, encoded: bytes):
        self.count, self.width, n_blocks = _HEADER.unpack_from(encoded)
        self.directory = np.frombuffer(encoded, "<u4", n_blocks, _HEADER.size)
        payload = np.frombuffer(encoded, np.uint8)[
            _HEADER.size + self.directory.nbytes :
        ]
        self.highs = payload[: n_blocks * BLOCK_BYTES].reshape(n_blocks, BLOCK_BYTES)
        self.lows = payload[n_blocks * BLOCK_BYTES :]

    def __len__(self) -> int:
        return self.count

    def take(self, indices: np.ndarray | list[int]) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < self.count:
            raise IndexError("a place lies outside the sequence")
        bit_pos = indices[:, None] * self.width + np.arange(self.width)
        low_bits = (
            (self.lows[bit_pos >> 3] >> (bit_pos & 7) & 1) << np.arange(self.width)
        ).sum(axis=1)
        high_bits = self._select(indices) - indices
        return high_bits.astype(np.uint64) << self.width | low_bits.astype(np.uint64)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Locate the set bits with the given ranks, searching by block, then byte, then bit."""
        blocks = (
            np.searchsorted(self.directory, ranks.astype(np.uint32), side="right") - 1
        )
        ranks = ranks - self.directory[blocks]
        rows = np.arange(len(ranks))
        block_bytes = self.highs[blocks]
        popcounts = np.bitwise_count(block_bytes)
        cumulative = popcounts.cumsum(axis=1, dtype=np.int16)
        byte_pos = (cumulative <= ranks[:, None]).sum(axis=1)
        bit_pos = _SELECT_IN_BYTE[
            block_bytes[rows, byte_pos],
            ranks - cumulative[rows, byte_pos] + popcounts[rows, byte_pos],
        ]
        return (blocks * BLOCK_BYTES + byte_pos) * 8 + bit_pos
