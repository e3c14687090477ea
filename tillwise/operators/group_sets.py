"""Frequent itemset mining for product groups that appear on the same receipt.

Uses Apriori with count distribution (Agrawal and Shafer, 1996): each task counts the candidate
itemsets in its own partition and Spark sums the partial counts, so baskets are not shuffled.
FP-growth would collect all baskets that share a group into a single task's tree. The number of
candidates depends on the support threshold, not on the number of receipts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.operators.baskets import build_baskets
from tillwise.skew.keyed import union_by_name
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize

# Maximum number of candidates per broadcast; the rest are counted in later passes.
CANDIDATES_PER_PASS = 50_000


def _generate_candidates(
    frequent_itemsets: DataFrame, group_ids: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Stream frequent itemsets to the driver, extending each by one larger frequent group id."""
    for (items,) in frequent_itemsets.select("items").toLocalIterator():
        yield from (
            (*items, group_id) for group_id in group_ids if group_id > items[-1]
        )


def _count_support(
    baskets: DataFrame, candidates: Sequence[tuple[int, ...]]
) -> DataFrame:
    """Count the baskets containing each candidate by intersecting per-group basket bitmaps."""
    candidates_bc = baskets.sparkSession.sparkContext.broadcast(np.array(candidates))

    def count_partition_support(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group_ids, encoded_candidates = np.unique(
            candidates_bc.value, return_inverse=True
        )
        counts = np.zeros(len(encoded_candidates), "int64")
        for batch in batches:
            items = batch["items"].flatten().to_numpy()
            basket_indices = np.repeat(
                np.arange(len(batch)), batch["items"].value_lengths().to_numpy()
            )
            in_candidates = np.isin(items, group_ids)
            incidence_matrix = np.zeros((len(group_ids), len(batch)), bool)
            incidence_matrix[
                np.searchsorted(group_ids, items[in_candidates]),
                basket_indices[in_candidates],
            ] = True
            bitmaps = np.packbits(incidence_matrix, axis=1)
            intersections = bitmaps[encoded_candidates[:, 0]]
            for group_indices in encoded_candidates.T[1:]:
                intersections &= bitmaps[group_indices]
            counts += np.bitwise_count(intersections).sum(axis=1, dtype="int64")
        yield pa.record_batch(
            [pa.array(list(candidates_bc.value)), counts], names=["items", "count"]
        )

    partial_counts = baskets.mapInArrow(
        count_partition_support, "items array<long>, count long"
    )
    return partial_counts.groupBy("items").agg(F.sum("count").alias("count"))


def frequent_group_sets(data: RetailData, min_support: float) -> DataFrame:
    """Find sets of two or more groups present in at least a ``min_support`` share of receipts."""
    if min_support <= 0:
        raise ValueError("min_support must be positive")
    baskets = materialize(
        build_baskets(data.receipt_lines.join(data.skus, "sku_id"), "group_id")
    )
    total_baskets = baskets.count()
    is_frequent = F.col("count") >= money.decimal_literal(min_support) * total_baskets
    group_counts = (
        baskets.select(F.explode("items").alias("group_id")).groupBy("group_id").count()
    )
    group_counts = materialize(group_counts.filter(is_frequent))
    # Safe to collect at any scale: at most (mean basket size / min_support) groups are frequent.
    group_ids = [row.group_id for row in group_counts.collect()]
    current_level = [group_counts.select(F.array("group_id").alias("items"), "count")]
    frequent_itemsets = []
    while current_level:
        frequent_itemsets += current_level
        candidates = _generate_candidates(union_by_name(current_level), group_ids)
        current_level = []
        while candidate_batch := list(islice(candidates, CANDIDATES_PER_PASS)):
            current_level.append(
                materialize(
                    _count_support(baskets, candidate_batch).filter(is_frequent)
                )
            )
    return (
        union_by_name(frequent_itemsets)
        .filter(F.size("items") > 1)
        .select(
            F.array_join(F.col("items").cast("array<string>"), ",").alias("group_ids"),
            F.size("items").cast("long").alias("set_size"),
            F.col("count").alias("basket_count"),
            F.try_divide("count", F.lit(total_baskets)).alias("support"),
        )
    )
