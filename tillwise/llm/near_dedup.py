"""Near-duplicate document detection with HyperMinHash (Yu and Weber, 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.banding import count_equal_positions, link_documents
from tillwise.llm.batches import GOLDEN_GAMMA, mix64
from tillwise.llm.columns import row_hash, unwrap_row_struct
from tillwise.llm.shingles import SHINGLE_WORDS, THRESHOLD
from tillwise.skew.keyed import top_n_per_key

MAX_LEADING_ZEROS = 31
# A register's top bit marks a bucket that was empty and was filled from another bucket.
DENSIFIED_FLAG = 1 << 15


@cache
def _densification_order(size: int) -> np.ndarray:
    """Return each bucket's fixed pseudo-random probe order for densification."""
    return (
        mix64(np.arange(1, size * size + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        .reshape(size, -1)
        .argsort()
    )


@cache
def _collision_curve() -> tuple[np.ndarray, np.ndarray]:
    """Tabulate the collision factor against log2 of a bucket's load.

    The factor is the load times the expected lower bound of the power-of-two interval that contains
    the bucket's minimum hash.
    """
    exponents = np.linspace(-20, MAX_LEADING_ZEROS, 1024)
    loads = 2 ** exponents[:, None]
    lower_bounds = 0.5 ** np.arange(1, MAX_LEADING_ZEROS + 2)
    probabilities = np.exp(-loads * lower_bounds) - np.exp(-2 * loads * lower_bounds)
    return exponents, (loads * lower_bounds * probabilities).sum(axis=1)


@dataclass(frozen=True)
class HyperMinHash:
    """A sketch that stores each bucket's minimum hash in 16 bits: leading-zero count and mantissa.

    With the defaults, two sets at similarity 0.75 share none of their 32 bands about once in
    200,000 times, and at 0.8 once in 20 million.
    """

    bucket_bits: int = 7
    mantissa_bits: int = 10
    band_size: int = 4
    dtype: ClassVar[str] = "<u2"

    def __post_init__(self) -> None:
        if not (
            0 <= self.mantissa_bits <= 10 and 1 <= self.band_size < self.size <= 4096
        ):
            raise ValueError(
                "use up to 10 mantissa bits, and more buckets than a band, up to 4096"
            )

    @property
    def size(self) -> int:
        return 1 << self.bucket_bits

    def sketch(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of registers for each set of sorted hashes."""
        hashes = np.concatenate(sets)
        cells = np.repeat(
            np.arange(len(sets)) * self.size, [len(hash_set) for hash_set in sets]
        )
        cells += (hashes >> (64 - self.bucket_bits)).astype(np.int64)
        min_indices = np.flatnonzero(np.diff(cells, prepend=-1))
        minima = ((hashes[min_indices] << self.bucket_bits) >> 11) * 2.0**-53
        fraction, exponent = np.frexp(
            np.maximum(minima, 0.5 ** (MAX_LEADING_ZEROS + 1))
        )
        mantissa = ((2 * fraction - 1) * (1 << self.mantissa_bits)).astype(np.int64)
        registers = np.full((len(sets), self.size), DENSIFIED_FLAG, self.dtype)
        registers.flat[cells[min_indices]] = (
            -exponent << self.mantissa_bits
        ) | mantissa
        return self._densified(registers)

    def _densified(self, registers: np.ndarray) -> np.ndarray:
        """Fill empty buckets (Shrivastava, 2017) so short texts don't all match on empty bands."""
        is_empty = registers >= DENSIFIED_FLAG
        rows, buckets = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
        for probes in _densification_order(self.size).T:
            candidates = registers[rows, probes[buckets]]
            found = candidates < DENSIFIED_FLAG
            registers[rows[found], buckets[found]] = candidates[found] | DENSIFIED_FLAG
            rows, buckets = rows[~found], buckets[~found]
        return registers

    def filled(self, sketches: np.ndarray) -> np.ndarray:
        """Return a mask of the registers whose buckets were non-empty before densification."""
        return sketches < DENSIFIED_FLAG

    def expected_collisions(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Estimate how many registers two disjoint sets of these sizes share due to truncation."""
        total = left_sizes + right_sizes
        collision_factor = np.interp(np.log2(total / self.size), *_collision_curve())
        balance = (left_sizes / total) * (right_sizes / total)
        return balance * collision_factor * (self.size / (1 << self.mantissa_bits))

    def estimate(
        self, sketches: np.ndarray, sizes: np.ndarray, left: slice, right: slice
    ) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity of the ``left`` and ``right`` sketches.

        The estimate is matching registers minus expected collisions, divided by the number of
        buckets that are non-empty in either set.
        """
        undensified = np.minimum(sketches, DENSIFIED_FLAG)
        is_empty = (undensified == DENSIFIED_FLAG).astype(np.float32)
        both_empty = is_empty[left] @ is_empty[right].T
        matches = (
            count_equal_positions(undensified[left], undensified[right]) - both_empty
        )
        collisions = self.expected_collisions(sizes[left, None], sizes[right])
        return (matches - collisions) / (self.size - both_empty)


def mark_near_duplicates(
    documents: DataFrame,
    *,
    threshold: float = THRESHOLD,
    words: int = SHINGLE_WORDS,
    signatures: HyperMinHash = HyperMinHash(),
) -> DataFrame:
    """Mark near-duplicate documents by adding ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``component_id`` is the smallest ``doc_id`` in the connected component, and that
    document is ``kept``. Identical texts are collapsed before any comparison. Texts that share an
    LSH band are filtered by the collision-corrected estimate, then verified on their full sets.

    Texts are processed in full, however long. A text that is null or has no words is never linked.
    Every row is returned, and duplicate rows get the same result. Null ids sort last, so a row with
    a null id is kept only if it is not linked to any row with an id.
    """
    linked = link_documents(documents, signatures, threshold, words)
    return unwrap_row_struct(linked, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    *,
    threshold: float = THRESHOLD,
    words: int = SHINGLE_WORDS,
    signatures: HyperMinHash = HyperMinHash(),
) -> DataFrame:
    """Return the rows that :func:`mark_near_duplicates` keeps, unchanged and deduplicated."""
    retained = link_documents(documents, signatures, threshold, words).filter("kept")
    duplicates = retained.filter("copies > 1").withColumn("doc_id", F.col("row.doc_id"))
    deduplicated = top_n_per_key(
        duplicates, ["digest", "doc_id"], [row_hash(F.col("row"))]
    )
    return unwrap_row_struct(retained.filter("copies = 1")).union(
        unwrap_row_struct(deduplicated)
    )
