"""Find customers with similar product sets using MinHash LSH and exact Jaccard verification.

Identical sets are deduplicated before the search. Sets are compared only within LSH buckets, using
an id, a size and a compact bitmap, and skewed buckets are tiled across tasks. Random collisions
grow quadratically with the number of customers, so a bitmap filter prunes them in the join, before
any pair is shuffled. Each candidate pair is verified once, however many bands it shares.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators import purchases
from tillwise.session import get_shuffle_partitions
from tillwise.skew.keyed import join_aggregate
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize

# Probability of missing a pair exactly at the threshold; it is lower for more similar pairs.
FALSE_NEGATIVE_RATE = 0.02
TILE_SIZE = 256
# Bitmaps use two bits per product for all but the largest sets, capped at this many 64-bit words.
MAX_BITMAP_WORDS = 32


def _band_buckets(hashes_per_band: int, threshold: float, seed: int) -> Column:
    """Return the array of LSH bucket keys for each set, one per band."""
    band_match_probability = min(threshold**hashes_per_band, 1 - FALSE_NEGATIVE_RATE)
    num_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE) / math.log(1 - band_match_probability)
    )
    shape = (num_bands, hashes_per_band)
    salts = np.random.default_rng(seed).integers(2**64, size=shape, dtype="uint64")

    def mix64(values: np.ndarray) -> np.ndarray:
        # The finaliser of the SplitMix64 generator.
        values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
        values = (values ^ (values >> 27)) * 0x94D049BB133111EB
        return values ^ (values >> 31)

    @F.arrow_udf("array<long>")
    def compute_buckets(sets: pa.Array) -> pa.Array:
        sizes = sets.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        skus, sku_indices = np.unique(
            sets.flatten().to_numpy().view("uint64"), return_inverse=True
        )
        bucket_keys = np.zeros((num_bands, len(sets)), "uint64")
        for band, band_salts in enumerate(salts):
            for salt in band_salts:
                min_hashes = np.minimum.reduceat(
                    mix64(skus + salt)[sku_indices], starts
                )
                bucket_keys[band] = mix64(bucket_keys[band] + min_hashes)
        offsets = np.arange(0, bucket_keys.size + 1, num_bands, dtype="int32")
        return pa.ListArray.from_arrays(offsets, bucket_keys.T.ravel().view("int64"))

    return compute_buckets("skus")


def _self_join_on_key(df: DataFrame, key: str, condition: Column) -> DataFrame:
    """Self-join on ``key``, returning each unordered pair ``a``, ``b`` meeting ``condition`` once.

    The ``crowd`` column of ``df`` holds the row count per key, and may be null for small keys. Each
    key is hashed into blocks of about ``TILE_SIZE`` rows, and each pair of blocks forms a tile that
    is joined independently. Rows are replicated once per block, so the block count is capped at
    what is needed to occupy every task.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    target_blocks = F.coalesce(F.ceil(F.col("crowd") / TILE_SIZE), F.lit(1))
    num_blocks = F.least(target_blocks, F.lit(2 * math.isqrt(num_partitions)))
    own_block = F.pmod(F.xxhash64("customer_id"), num_blocks)
    other_block = F.explode(F.sequence(F.lit(0).cast("long"), num_blocks - 1))
    tile_key = [key, "low", "high"]
    tiled = (
        df.select("*", own_block.alias("own"), other_block.alias("other")).withColumns(
            {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
        )
        # Tiles are small but CPU-heavy, so AQE must not coalesce their partitions by size.
        .repartition(num_partitions, *tile_key)
    )
    pairs = tiled.alias("a").join(tiled.alias("b").hint("merge"), tile_key)
    belongs_to_tile = (F.col("a.own") != F.col("b.own")) | (
        F.col("low") == F.col("high")
    )
    return pairs.filter(
        (F.col("a.customer_id") < F.col("b.customer_id")) & belongs_to_tile & condition
    )


def _build_bitmap_words(distinct_sets: DataFrame) -> dict[str, Column]:
    """Build a bitmap as named 64-bit word columns, hashing each product in a set to one bit."""
    p999_set_size = (
        distinct_sets.agg(F.percentile_approx(F.size("skus"), 0.999)).first()[0] or 1
    )
    num_words = min(math.ceil(2 * p999_set_size / 64), MAX_BITMAP_WORDS)
    bit_positions = F.transform(
        "skus", lambda sku: F.pmod(F.hash(sku), F.lit(64 * num_words))
    )

    def set_bit(word: Column, bit: Column) -> Column:
        return word.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
        )

    def build_word(index: int) -> Column:
        word_bits = F.filter(bit_positions, lambda bit: F.shiftright(bit, 6) == index)
        return F.aggregate(word_bits, F.lit(0).cast("long"), set_bit)

    return {f"word_{index}": build_word(index) for index in range(num_words)}


def _may_be_similar(word_cols: Iterable[str], threshold: float) -> Column:
    """Return a predicate that is false only if sets ``a`` and ``b`` cannot reach the threshold.

    Each differing bitmap bit implies a distinct product in the sets' symmetric difference, which
    gives an upper bound on their Jaccard index.
    """
    hamming_distance = sum(
        F.bit_count(F.col(f"a.{w}").bitwiseXOR(F.col(f"b.{w}"))) for w in word_cols
    )
    total_size = F.col("a.size") + F.col("b.size")
    max_overlap = F.least(
        "a.size", "b.size", F.shiftright(total_size - hamming_distance, 1)
    )
    return max_overlap / (total_size - max_overlap) >= threshold


def _find_candidate_pairs(
    distinct_sets: DataFrame, buckets: Column, threshold: float
) -> DataFrame:
    """Return pairs of distinct sets that share an LSH bucket and pass the bitmap filter."""
    bitmap = _build_bitmap_words(distinct_sets)
    signatures = distinct_sets.withColumns(
        {"size": F.size("skus"), **bitmap, "bucket": buckets}
    )
    bucketed = materialize(signatures.drop("skus")).withColumn(
        "bucket", F.explode("bucket")
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("crowd"))
    with_sizes = bucketed.join(
        materialize(bucket_sizes.filter(F.col("crowd") > TILE_SIZE)), "bucket", "left"
    )
    pairs = _self_join_on_key(with_sizes, "bucket", _may_be_similar(bitmap, threshold))
    return (
        pairs.select("a.customer_id", "b.customer_id").toDF("set_a", "set_b").distinct()
    )


def _find_similar_sets(
    distinct_sets: DataFrame, buckets: Column, threshold: float
) -> DataFrame:
    """Return pairs of distinct sets, identified by customer id, that meet the Jaccard threshold."""
    candidates = _find_candidate_pairs(distinct_sets, buckets, threshold)
    overlap = F.size(F.array_intersect("skus_a", "skus_b")).cast("long")
    jaccard = overlap / (F.size("skus_a") + F.size("skus_b") - overlap)
    return (
        candidates.join(distinct_sets.toDF("set_a", "skus_a"), "set_a")
        .join(distinct_sets.toDF("set_b", "skus_b"), "set_b")
        .select(
            "set_a", "set_b", overlap.alias("shared_skus"), jaccard.alias("jaccard")
        )
        .filter(F.col("jaccard") >= threshold)
    )


def find_similar_customers(
    data: RetailData, min_skus: int, threshold: float, hashes_per_band: int, seed: int
) -> DataFrame:
    """Find pairs of customers with at least ``min_skus`` products and Jaccard >= ``threshold``."""
    if not 0 < threshold <= 1 or hashes_per_band < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and a band needs a hash"
        )
    product_sets = purchases.collect_product_sets(data, skus=F.lit(True))
    product_sets = materialize(product_sets.filter(F.size("skus") >= min_skus))
    set_stats = product_sets.groupBy("skus").agg(
        F.min("customer_id").alias("set_id"), F.count("*").alias("crowd")
    )
    customer_sets = materialize(join_aggregate(product_sets, set_stats, ["skus"]))
    distinct_sets = customer_sets.filter("customer_id = set_id").select(
        "customer_id", "skus"
    )

    def get_set_customers(side: str) -> DataFrame:
        return customer_sets.select("set_id", "customer_id").toDF(f"set_{side}", side)

    similar_pairs = (
        _find_similar_sets(
            distinct_sets, _band_buckets(hashes_per_band, threshold, seed), threshold
        )
        .join(get_set_customers("a"), "set_a")
        .join(get_set_customers("b"), "set_b")
        .select(F.least("a", "b"), F.greatest("a", "b"), "shared_skus", "jaccard")
    )
    duplicate_sets = (
        customer_sets.filter("crowd > 1")
        .withColumn("size", F.size("skus").cast("long"))
        .drop("skus")
    )
    identical_pairs = _self_join_on_key(duplicate_sets, "set_id", F.lit(True)).select(
        "a.customer_id", "b.customer_id", "a.size", F.lit(1.0)
    )
    return similar_pairs.union(identical_pairs).toDF(
        "customer_a", "customer_b", "shared_skus", "jaccard"
    )
