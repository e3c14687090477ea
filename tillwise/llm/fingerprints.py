"""MinHash document fingerprinting (Broder, 1997) and near-duplicate matching."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.banding import count_equal_positions, link_documents
from tillwise.llm.batches import GOLDEN_GAMMA, binary_rows, mix64, make_text_udf
from tillwise.llm.columns import constant, count_below, text_or_empty, unwrap_row_struct
from tillwise.llm.lots import with_random_keys
from tillwise.llm.shingles import SHINGLE_WORDS, THRESHOLD, shingle_sets
from tillwise.session import get_shuffle_partitions

# Number of shingles permuted at a time, chosen to keep the working set in the CPU cache.
SHINGLES_PER_STEP = 512
# Approximate number of id ranges per shuffle partition when looking up adjacent documents.
RANGES_PER_PARTITION = 32


@dataclass(frozen=True)
class MinHash:
    """Signature scheme that takes a set's minimum under ``size`` permutations of 64-bit integers.

    Each permutation is ``a * x + b`` modulo 2**64 with odd ``a``. Keeping the top 32 bits makes it
    a universal hash function (Dietzfelbinger, 1996).
    """

    size: int = 128
    band_size: int = 4
    seed: int = 0
    dtype: ClassVar[str] = "<u4"

    def __post_init__(self) -> None:
        if not 1 <= self.band_size <= self.size:
            raise ValueError("a band needs at least one value, and at most all of them")

    def sketch(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set; empty sets get the maximum value in every position."""
        seeds = mix64(np.full(2 * self.size, self.seed % 2**64, np.uint64))
        coefficients = mix64(
            seeds + np.arange(1, 2 * self.size + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        multipliers = coefficients[: self.size, None] | 1
        increments = coefficients[self.size :, None]
        minima = np.full((len(sets), self.size), 2**64 - 1, np.uint64)
        for row, hashes in zip(minima, sets):
            for start in range(0, len(hashes), SHINGLES_PER_STEP):
                permuted = multipliers * hashes[start : start + SHINGLES_PER_STEP]
                permuted += increments
                np.minimum(row, permuted.min(axis=1), out=row)
        return (minima >> 32).astype(self.dtype)

    def filled(self, sketches: np.ndarray) -> np.ndarray:
        """Return an all-true mask, since every permutation of a set has a minimum."""
        return np.ones(sketches.shape, bool)

    def estimate(
        self, sketches: np.ndarray, sizes: np.ndarray, left: slice, right: slice
    ) -> np.ndarray:
        """Estimate similarity as the fraction of matching minima, independent of set size."""
        return count_equal_positions(sketches[left], sketches[right]) / self.size


def fingerprint(
    spark: SparkSession,
    text: Column | str,
    signatures: MinHash = MinHash(),
    words: int = SHINGLE_WORDS,
) -> Column:
    """Compute the binary MinHash signature over all shingles of a text.

    The signature depends only on the text. Null texts and texts without words share one signature.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return binary_rows(signatures.sketch(shingle_sets(texts, words)))

    return make_text_udf(spark, compute_signatures, "binary")(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two fingerprints."""
    positions = F.sequence(F.lit(1), F.length(left), F.lit(4))
    matches = F.filter(
        positions, lambda pos: F.substring(left, pos, 4) == F.substring(right, pos, 4)
    )
    return F.size(matches) * 4 / F.length(left)


def fingerprint_documents(
    documents: DataFrame, *, signatures: MinHash = MinHash(), words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the :func:`fingerprint` of each row's text, preserving duplicate rows."""
    fingerprint_col = fingerprint(documents.sparkSession, "text", signatures, words)
    return documents.withColumn("fingerprint", fingerprint_col)


def match_fingerprints(
    documents: DataFrame,
    *,
    threshold: float = THRESHOLD,
    signatures: MinHash = MinHash(),
    words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add ``component_id``, the minimum id in each document's near-duplicate cluster.

    Documents whose fingerprints share an LSH band are candidates, and match if the exact Jaccard
    similarity of their shingles is at least ``threshold``. Matches are clustered transitively. Null
    texts and texts without words match nothing, duplicate rows get the same result, and null ids
    are ignored when taking the minimum.
    """
    return unwrap_row_struct(
        link_documents(documents, signatures, threshold, words), "component_id"
    )


def _range_boundaries(places: DataFrame) -> list[tuple[int, ...]]:
    """Sample a bounded number of sort keys, including the maximum, as sorted range upper bounds."""
    n_rows, max_key = places.agg(F.count("*"), F.max("place")).first()
    step = 1 + n_rows // (
        RANGES_PER_PARTITION * get_shuffle_partitions(places.sparkSession)
    )
    sampled = places.filter(F.pmod(F.xxhash64("place"), F.lit(step)) == 0).collect()
    return sorted(
        {tuple(key) for key in (max_key, *(row.place for row in sampled)) if key}
    )


def compare_with_splices(
    documents: DataFrame, *, signatures: MinHash = MinHash(), words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compare each document's fingerprint with a heavily edited copy and an unrelated text.

    The next document is taken in descending ``doc_id`` order, wrapping from the smallest to the
    largest. ``edited_text`` replaces the last half of the code points, rounded down, with as many
    from the start of the next text. The result has ``doc_id``, ``text``, ``edited_text``,
    ``fingerprint``, ``edited_fingerprint``, and the similarities ``near_edited`` and ``near_next``.

    Null texts are treated as empty, and null ids sort last. Rows with the same id, including
    duplicate rows, have a deterministic pseudo-random order so that a hot key can be split across
    tasks. Other input columns are ignored.
    """
    spark = documents.sparkSession
    doc_id = F.col("row.doc_id")
    sort_key = F.col("place")
    primary_range = F.col("home")
    sort_key_expr = F.array(
        doc_id.isNotNull().cast("long"), F.coalesce(doc_id, F.lit(0)), "lot"
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    texts = with_random_keys(texts, "doc_id").select(
        "row.*", sort_key_expr.alias("place")
    )
    upper_bounds = _range_boundaries(texts.select("place"))
    bounds_col = constant(upper_bounds, "array<array<bigint>>")
    n_ranges = max(len(upper_bounds), 1)
    # Replicate each range's upper-bound row to the range above, whose last row needs it for lead().
    range_offsets = F.when(
        sort_key == F.get(bounds_col, primary_range), F.array(F.lit(0), F.lit(1))
    )
    window = Window.partitionBy("range").orderBy("guest", sort_key.desc())
    half_length = F.floor(F.length("text") / 2).cast("int")
    spliced = F.concat(
        F.left("text", F.length("text") - half_length), F.left("next_text", half_length)
    )
    # Recompute the next text's fingerprint: a window after the Python UDF would reshuffle the texts.
    fingerprint_cols = {
        f"{prefix}fingerprint": fingerprint(spark, f"{prefix}text", signatures, words)
        for prefix in ("", "edited_", "next_")
    }
    return (
        texts.withColumn("home", count_below(bounds_col, sort_key, n_ranges))
        .withColumn("guest", F.explode(range_offsets.otherwise(F.array(F.lit(0)))))
        .withColumn("range", (primary_range + F.col("guest")) % n_ranges)
        .repartition(get_shuffle_partitions(spark), "range")
        .withColumn("next_text", F.lead("text").over(window))
        .filter("guest = 0")
        .withColumn("edited_text", spliced)
        .withColumns(fingerprint_cols)
        .select(
            "doc_id",
            "text",
            "edited_text",
            "fingerprint",
            "edited_fingerprint",
            fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
                "near_edited"
            ),
            fingerprint_similarity("fingerprint", "next_fingerprint").alias(
                "near_next"
            ),
        )
    )
