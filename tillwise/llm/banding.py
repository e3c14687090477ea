"""Near-duplicate clustering with LSH banding, verified by exact Jaccard similarity."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    binary_rows,
    lengths_to_offsets,
    list_array,
    binary_to_matrix,
    make_text_udf,
)
from tillwise.llm.columns import wrap_row_struct, text_or_empty
from tillwise.llm.shingles import intersection_sizes, shingle_sets
from tillwise.llm.tiles import Tile, find_group_components, assign_component_ids
from tillwise.skew.keyed import join_aggregate
from tillwise.sources.scratch import materialize

# Target size of a tile block, in documents and in bytes of text.
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 2 << 20
# A candidate is verified unless its estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5


class SignatureScheme(Protocol):
    """A scheme for estimating Jaccard similarity from sketches of ``size`` values."""

    size: int
    band_size: int
    dtype: str

    def sketch(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one sketch row for each set of sorted hashes."""

    def filled(self, sketches: np.ndarray) -> np.ndarray:
        """Return a mask of populated values, whose match rate is an upper bound on the estimate."""

    def estimate(
        self, sketches: np.ndarray, sizes: np.ndarray, left: slice, right: slice
    ) -> np.ndarray:
        """Estimate the pairwise similarity between ``sketches[left]`` and ``sketches[right]``."""


def count_equal_positions(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching positions between each row of ``left`` and each row of ``right``."""
    equal = np.packbits(left[:, None, :] == right[None, :, :], axis=2)
    return np.bitwise_count(equal).sum(axis=2, dtype=np.int32)


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _distinct_texts(
    documents: DataFrame, signatures: SignatureScheme, words: int
) -> DataFrame:
    """Deduplicate texts, returning one ``node`` and ``signature`` per distinct text."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, words)
        sizes = pa.array(map(len, sets), pa.int64())
        sketches = binary_rows(signatures.sketch(sets))
        return pa.StructArray.from_arrays(
            [sizes, sketches], ["n_shingles", "signature"]
        )

    sketch_udf = make_text_udf(
        documents.sparkSession, compute_sketches, "n_shingles long, signature binary"
    )
    sketched = documents.select(
        "doc_id",
        _text_digest().alias("digest"),
        F.octet_length("text").alias("bytes"),
        sketch_udf("text").alias("sketch"),
    )
    return materialize(
        sketched.groupBy("digest", "sketch.n_shingles", "sketch.signature")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _count_unique_features(nodes: DataFrame, features: Column) -> DataFrame:
    """Count unshared (``own``) and total (``size``) features for nodes with an unshared feature."""
    return (
        nodes.select("node", features.alias("features"))
        .withColumn("size", F.size("features"))
        .select("node", "size", F.explode_outer("features").alias("feature"))
        .groupBy("feature")
        .agg(
            F.count("*").alias("holders"),
            *[F.min(name).alias(name) for name in ("node", "size")],
        )
        .filter("holders = 1")
        .groupBy("node", "size")
        .agg(F.count("*").alias("own"))
    )


def _estimate_meets_threshold(
    signatures: SignatureScheme, lowest: float, tile: Tile
) -> np.ndarray:
    sketches = binary_to_matrix(tile.columns["signature"], signatures.dtype)
    sizes = tile.columns["n_shingles"]
    return signatures.estimate(sketches, sizes, tile.left, tile.right) >= lowest


def _find_isolated_by_signature(
    texts: DataFrame, signatures: SignatureScheme, lowest: float, crowded: DataFrame
) -> DataFrame:
    """Find texts that share too few signature values to match, e.g. only a common footer."""

    def extract_filled_values(packed: pa.Array) -> pa.Array:
        sketches = binary_to_matrix(
            packed.to_numpy(zero_copy_only=False), signatures.dtype
        )
        filled = signatures.filled(sketches)
        feature_ids = sketches.astype(np.int64) * signatures.size + np.arange(
            signatures.size
        )
        return list_array(feature_ids[filled], lengths_to_offsets(filled.sum(axis=1)))

    features = make_text_udf(texts.sparkSession, extract_filled_values, "array<long>")(
        "signature"
    )
    counts = _count_unique_features(texts.join(crowded, "node", "left_semi"), features)
    return counts.filter(1 - F.col("own") / F.col("size") < lowest).select("node")


def _find_candidate_components(
    texts: DataFrame, signatures: SignatureScheme, threshold: float
) -> DataFrame:
    """Find connected components of texts that share a band and pass the similarity prefilter."""
    band_bytes = signatures.band_size * np.dtype(signatures.dtype).itemsize
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(signatures.size // signatures.band_size)
    ]
    members = texts.filter("n_shingles > 0").select(
        F.explode(F.array(*band_hashes)).alias("group"),
        "node",
        F.lit(1 / BLOCK_DOCUMENTS).alias("weight"),
    )
    # The standard error is at most 0.5 / sqrt(size) at any similarity.
    min_estimate = threshold - ESTIMATE_MARGIN * 0.5 / math.sqrt(signatures.size)
    return find_group_components(
        members,
        texts.select("node", "n_shingles", "signature"),
        partial(_estimate_meets_threshold, signatures, min_estimate),
        partial(_find_isolated_by_signature, texts, signatures, min_estimate),
    )


def _jaccard_meets_threshold(share: Fraction, words: int, tile: Tile) -> np.ndarray:
    sets = shingle_sets(pa.array(tile.columns["text"], pa.large_binary()), words)
    sizes = np.array([len(shingles) for shingles in sets])
    intersection = intersection_sizes(sets, tile.left, tile.right)
    union = sizes[tile.left, None] + sizes[tile.right] - intersection
    return share.denominator * intersection >= share.numerator * union


def _find_isolated_by_shingles(
    contents: DataFrame, share: Fraction, words: int, crowded: DataFrame
) -> DataFrame:
    """Find texts whose Jaccard upper bound is below the threshold ``share``.

    The bound uses the text's unshared shingle count and the minimum such count in its group.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, words)
        return list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )

    shingles = make_text_udf(contents.sparkSession, hash_shingles, "array<long>")(
        "text"
    )
    counts = _count_unique_features(
        contents.join(crowded, "node", "left_semi"), shingles
    )
    counts = materialize(crowded.join(counts, "node", "left").fillna({"own": 0}))
    min_counts = counts.groupBy("group").agg(F.min("own").alias("fewest"))
    max_intersection = F.col("size") - F.col("own")
    min_union = F.col("size") + F.col("fewest")
    below_threshold = share.denominator * max_intersection < share.numerator * min_union
    return (
        join_aggregate(counts, min_counts, ["group"])
        .filter(below_threshold)
        .select("node")
    )


def _verify_candidates(
    documents: DataFrame,
    texts: DataFrame,
    candidates: DataFrame,
    threshold: float,
    words: int,
) -> DataFrame:
    """Split candidate components by exact Jaccard similarity.

    Each text is shuffled once per tile rather than once per pair.
    """
    exact_threshold = Fraction(str(threshold))
    members = candidates.join(texts, "node")
    rows = documents.select(
        _text_digest().alias("digest"), F.col("doc_id").alias("first_id"), "text"
    )
    contents = join_aggregate(
        rows, members.select("digest", "first_id", "node"), ["digest", "first_id"]
    )
    contents = materialize(
        contents.select("node", F.col("text").cast("binary")).distinct()
    )
    weight = F.greatest(F.col("bytes") / BLOCK_BYTES, F.lit(1 / BLOCK_DOCUMENTS))
    # Cap the weight so that even the longest texts fit two per block and blocks are rarely empty.
    weight = F.least(weight, F.lit(0.5)).alias("weight")
    return find_group_components(
        members.select(F.col("component").alias("group"), "node", weight),
        contents,
        partial(_jaccard_meets_threshold, exact_threshold, words),
        partial(_find_isolated_by_shingles, contents, exact_threshold, words),
    )


def link_documents(
    documents: DataFrame, signatures: SignatureScheme, threshold: float, words: int
) -> DataFrame:
    """Return each document as a ``row`` struct with ``n_shingles``, ``component_id`` and ``kept``.

    ``digest`` is the hash of its text, and ``copies`` is the number of rows with that text.
    """
    if not 0 < threshold <= 1 or words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shingles need a word"
        )
    texts = _distinct_texts(documents, signatures, words)
    candidates = _find_candidate_components(texts, signatures, threshold)
    clustered = assign_component_ids(
        texts, _verify_candidates(documents, texts, candidates, threshold, words)
    )
    text_stats = clustered.select("digest", "copies", "n_shingles", "component_id")
    doc_id = F.col("row.doc_id")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        doc_id
    )
    return join_aggregate(
        wrap_row_struct(documents, digest=_text_digest()), text_stats, ["digest"]
    ).withColumns(
        {"component_id": component_id, "kept": doc_id.eqNullSafe(component_id)}
    )
