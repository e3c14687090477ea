"""Market basket analysis: top co-purchases, frequent pairs and anchor products.

All three use co-occurrence counts, the product of the basket-by-product matrix and its transpose.
Each task processes baskets in batches, and only the partial aggregates are shuffled. Short baskets
are processed in their existing partitions; long ones are repartitioned and multiplied row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.operators import graphs
from tillwise.session import get_shuffle_partitions
from tillwise.skew.keyed import join_aggregate, top_n_per_key
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize

# Baskets with more distinct products than this are treated as long.
LONG_BASKET = 128
# Number of matrix entries a task aggregates at a time, which bounds its memory use.
ENTRIES_PER_STEP = 4_000_000


def build_baskets(lines: DataFrame, item_col: str) -> DataFrame:
    """Collect each receipt's distinct items into a sorted array, bounded by the catalog size."""
    return lines.groupBy("transaction_id").agg(
        F.sort_array(F.collect_set(item_col)).alias("items")
    )


def _is_long_basket() -> Column:
    return F.size("items") > LONG_BASKET


def basket_counts(baskets: DataFrame) -> DataFrame:
    """Count the baskets that contain each ``sku_id``."""
    skus = baskets.select(F.explode("items").alias("sku_id"))
    return skus.groupBy("sku_id").agg(F.count("*").alias("baskets"))


def cooccurrence_counts(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each pair ``sku_a < sku_b``. Basket size must be bounded."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["items"].value_lengths().to_numpy()
            skus, codes = np.unique(
                batch["items"].flatten().to_numpy(), return_inverse=True
            )
            pairs_per_item = (
                np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes)) - 1
            )
            chunk_ends = (
                np.flatnonzero(np.diff(np.cumsum(pairs_per_item) // ENTRIES_PER_STEP))
                + 1
            )
            for chunk in np.split(np.arange(len(codes)), chunk_ends):
                repeats = pairs_per_item[chunk]
                left = np.repeat(chunk, repeats)
                right = (
                    left
                    + 1
                    + np.arange(len(left))
                    - np.repeat(np.cumsum(repeats) - repeats, repeats)
                )
                pair_codes = codes[left] * len(skus) + codes[right]
                pair_codes, counts = np.unique(pair_codes, return_counts=True)
                columns = [
                    skus[pair_codes // len(skus)],
                    skus[pair_codes % len(skus)],
                    counts,
                ]
                yield pa.record_batch(
                    columns, names=["sku_a", "sku_b", "joint_baskets"]
                )

    return (
        baskets.select("items")
        .filter(F.size("items") > 1)
        .mapInArrow(count_pairs, "sku_a long, sku_b long, joint_baskets long")
        .groupBy("sku_a", "sku_b")
        .agg(F.sum("joint_baskets").alias("joint_baskets"))
    )


def _build_short_basket_edges(baskets: DataFrame) -> DataFrame:
    """Return co-occurrence counts from short baskets as weighted edges in both directions."""

    def make_edge(src_col: str, dst_col: str) -> Column:
        return F.struct(F.col(src_col).alias("node"), F.col(dst_col).alias("neighbour"))

    edges = F.inline(F.array(make_edge("sku_a", "sku_b"), make_edge("sku_b", "sku_a")))
    pair_counts = cooccurrence_counts(baskets.filter(~_is_long_basket()))
    return pair_counts.select(edges, F.col("joint_baskets").alias("weight"))


def _build_long_basket_rows(baskets: DataFrame) -> DataFrame:
    """Build partial co-occurrence rows (``sku_id``, ``items``, ``weights``) from long baskets.

    Baskets are hashed by receipt into buckets of bounded size, so the task count scales with the
    data. A bucket is sharded across tasks only if there are fewer buckets than shuffle partitions.
    """
    long_baskets = baskets.filter(_is_long_basket())
    num_entries = long_baskets.agg(F.sum(F.size("items"))).first()[0] or 0
    num_buckets = num_entries // ENTRIES_PER_STEP + 1
    num_partitions = get_shuffle_partitions(baskets.sparkSession)
    num_shards = -(-num_partitions // num_buckets)

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches(batches)
        items = bucket["items"].combine_chunks()
        skus, codes = np.unique(items.flatten().to_numpy(), return_inverse=True)
        end_offsets = np.cumsum(items.value_lengths().to_numpy())
        encoded_baskets = np.split(codes, end_offsets[:-1])
        basket_indices = np.searchsorted(end_offsets, np.argsort(codes), side="right")
        basket_indices = np.split(basket_indices, np.cumsum(np.bincount(codes))[:-1])
        for code in range(bucket["share"][0].as_py(), len(skus), num_shards):
            row = np.bincount(
                np.concatenate([encoded_baskets[i] for i in basket_indices[code]])
            )
            nonzero_codes = np.flatnonzero(row)
            entries = {"items": [skus[nonzero_codes]], "weights": [row[nonzero_codes]]}
            yield pa.record_batch({"sku_id": skus[[code]], **entries})

    return (
        long_baskets.withColumn(
            "hand", F.pmod(F.xxhash64("transaction_id"), F.lit(num_buckets))
        )
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
        .repartition(num_partitions, "hand", "share")
        .groupBy("hand", "share")
        .applyInArrow(
            aggregate_shard, "sku_id long, items array<long>, weights array<long>"
        )
    )


def _add_long_basket_edges(edges: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add co-occurrence counts from long baskets to the short-basket ``edges``."""
    entries = F.inline(F.arrays_zip("items", "weights"))
    long_edges = (
        _build_long_basket_rows(baskets)
        .select("sku_id", entries)
        .filter("sku_id <> items")
    )
    return (
        edges.union(long_edges)
        .groupBy("node", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )


def get_top_co_purchases(data: RetailData, count: int) -> DataFrame:
    """Return each product's top ``count`` co-purchased products, with confidence and lift."""
    baskets = materialize(build_baskets(data.receipt_lines, "sku_id"))
    sku_counts = materialize(basket_counts(baskets))
    edges = _add_long_basket_edges(_build_short_basket_edges(baskets), baskets)
    top_pairs = top_n_per_key(
        edges, ["node"], [F.desc("weight"), "neighbour"], count, "place"
    )
    top_pairs = top_pairs.toDF(
        "sku_id", "companion_sku_id", "joint_baskets", "companion_rank"
    )
    companion_counts = sku_counts.toDF("companion_sku_id", "companion_baskets")
    confidence = F.col("joint_baskets") / F.col("baskets")
    return join_aggregate(
        top_pairs.join(sku_counts, "sku_id"), companion_counts, ["companion_sku_id"]
    ).select(
        "sku_id",
        "companion_sku_id",
        "companion_rank",
        "joint_baskets",
        confidence.alias("confidence"),
        (confidence * baskets.count() / F.col("companion_baskets")).alias("lift"),
    )


def compute_anchor_scores(
    data: RetailData, damping: float, tolerance: float
) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph."""
    baskets = materialize(build_baskets(data.receipt_lines, "sku_id"))
    edges = materialize(_build_short_basket_edges(baskets))
    cliques = baskets.filter(_is_long_basket()).toDF("clique", "nodes")
    scores = graphs.page_rank(edges, cliques, damping, tolerance).toDF(
        "sku_id", "score"
    )
    degrees = _add_long_basket_edges(edges, baskets).groupBy("node").count()
    return degrees.toDF("sku_id", "neighbours").join(scores, "sku_id")


def find_frequent_pairs(data: RetailData, min_support: float) -> DataFrame:
    """Return product pairs that appear in at least a ``min_support`` fraction of all baskets.

    Uses Apriori pruning: both products in a frequent pair must be frequent themselves, and few can
    be. Dropping the rest makes the matrix small enough for exact rather than approximate counts.
    """
    if min_support <= 0:
        raise ValueError("min_support must be positive")
    baskets = materialize(build_baskets(data.receipt_lines, "sku_id"))
    total_baskets = baskets.count()
    min_count = money.decimal_literal(min_support) * total_baskets
    # Collects at most (mean basket size / min_support) products, regardless of the basket count.
    frequent_skus = (
        basket_counts(baskets).filter(F.col("baskets") >= min_count).collect()
    )
    sku_literals = ", ".join(f"{row.sku_id}L" for row in frequent_skus) or "NULL"
    pruned = baskets.select(
        F.expr(f"filter(items, sku -> sku IN ({sku_literals}))").alias("items")
    )
    pairs = cooccurrence_counts(pruned).filter(F.col("joint_baskets") >= min_count)
    return pairs.withColumn("total_baskets", F.lit(total_baskets).cast("long"))
