"""Pairwise comparison within arbitrarily large groups, using tiles of bounded size.

Each group member is a ``node`` with a ``weight``, the fraction of a block it occupies. A tile
contains one or two blocks of a group. Its members are compared within a single task, which emits
only counts or a spanning forest of the edges, so pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.graphs import connected_components, find_min_reachable_nodes
from tillwise.session import get_shuffle_partitions
from tillwise.skew.keyed import join_aggregate
from tillwise.sources.scratch import materialize, distribute_package

# In a multi-block group, one in N members is replicated to the next block to connect the blocks.
OVERLAP_SAMPLING_FACTOR = 4
ROWS_PER_BATCH = 10_000
# Members per output file for the edge and label tables, regardless of the partition count.
MEMBERS_PER_FILE = 200_000

Columns = dict[str, np.ndarray]


class Tile(NamedTuple):
    """Members to compare pairwise, ``left`` against ``right``. The two slices may be identical."""

    columns: Columns
    left: slice
    right: slice

    def roots(self, adjacency: np.ndarray) -> np.ndarray:
        """Return the root node of each member's connected component under ``adjacency``."""
        nodes = self.columns["node"]
        left, right = np.nonzero(adjacency)
        return nodes[
            find_min_reachable_nodes(len(nodes), left, right + self.right.start)
        ]


def deal_tiles(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Replicate members to tiles, covering each in-group pair with an ``active`` member exactly once."""
    is_active = F.col("active")
    node_hash = F.xxhash64("node")
    block_counts = members.groupBy(*group_cols).agg(
        F.ceil(F.sum(F.when(is_active, F.col("weight")).otherwise(0))).alias(
            "active_blocks"
        ),
        F.ceil(F.sum(F.when(~is_active, F.col("weight")).otherwise(0))).alias(
            "passive_blocks"
        ),
    )
    n_active = F.col("active_blocks")
    n_passive = F.col("passive_blocks")
    block = F.when(is_active, F.pmod(node_hash, n_active)).otherwise(
        n_active + F.pmod(node_hash, n_passive)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_active, n_active + n_passive).otherwise(n_active) - 1
    )
    return (
        join_aggregate(members, block_counts.filter(n_active > 0), group_cols)
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(partner_blocks).alias("partner"),
        )
        .select(
            *members.columns,
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
            (F.col("block") > F.col("partner")).alias("on_right"),
        )
    )


def _build_tile(columns: Columns, start: int, end: int) -> Tile:
    columns = {name: values[start:end] for name, values in columns.items()}
    size = end - start
    right_size = np.count_nonzero(columns["on_right"])
    left = slice(0, size - right_size)
    return Tile(columns, left, slice(left.stop, size) if right_size else left)


def _read_tiles(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Tile]:
    """Yield tiles one at a time from a partition sorted by ``keys``."""
    pending: Columns = {}
    for batch in filter(len, batches):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
        }
        if pending:
            columns = {
                name: np.concatenate([pending[name], columns[name]]) for name in pending
            }
        key_changed = np.any(
            [columns[key][1:] != columns[key][:-1] for key in keys], axis=0
        )
        starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        yield from (_build_tile(columns, start, end) for start, end in pairwise(starts))
        pending = {name: values[starts[-1] :] for name, values in columns.items()}
    if pending:
        yield _build_tile(pending, 0, len(pending["node"]))


def map_tiles(
    tiles: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[Tile], Columns],
    schema: str,
) -> DataFrame:
    """Repartition members by tile and apply ``compare`` to each tile."""
    keys = [*group_cols, "low", "high"]

    def to_record_batch(results: list[Columns]) -> pa.RecordBatch:
        columns = {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }
        return pa.record_batch(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_members = [], 0
        for tile in _read_tiles(batches, keys):
            results.append(compare(tile))
            n_members += tile.right.stop
            if n_members >= ROWS_PER_BATCH:
                yield to_record_batch(results)
                results, n_members = [], 0
        if results:
            yield to_record_batch(results)

    spark = tiles.sparkSession
    distribute_package(spark)
    # Tiles are small in bytes but compute-heavy, so AQE must not coalesce their partitions.
    partitioned = tiles.repartition(get_shuffle_partitions(spark), *keys)
    return partitioned.sortWithinPartitions(*keys, "on_right", "node").mapInArrow(
        process_partition, schema
    )


def _build_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, including a sample of members from the previous block."""
    n_blocks = F.col("blocks")
    block = F.pmod(F.xxhash64("group", "node"), n_blocks)
    is_replicated = (n_blocks > 1) & (
        F.pmod(F.xxhash64("node", "group"), F.lit(OVERLAP_SAMPLING_FACTOR)) == 0
    )
    target_blocks = F.when(
        is_replicated, F.array(block, (block + 1) % n_blocks)
    ).otherwise(F.array(block))
    assigned = members.select("group", "node", F.explode(target_blocks).alias("low"))
    return assigned.withColumns({"high": F.col("low"), "on_right": F.lit(False)})


def _mark_active_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Mark members outside their group's largest component as ``active``."""
    labelled = members.join(labels, "node", "left").select(
        "group", "node", "weight", F.coalesce("component", "node").alias("component")
    )
    sizes = labelled.groupBy("group", "component").count()
    largest = sizes.groupBy("group").agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    outside_largest = F.col("component") != F.col("largest.component")
    return join_aggregate(labelled, largest, ["group"]).select(
        "group", "node", "weight", outside_largest.alias("active")
    )


def find_group_components(
    members: DataFrame,
    items: DataFrame,
    compute_adjacency: Callable[[Tile], np.ndarray],
    find_isolated_nodes: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Label each linked ``node`` with its ``component``, as if comparing all pairs per ``group``.

    ``items`` provides the per-node columns that ``compute_adjacency`` needs. The first pass compares
    within blocks, which is linear in the group size and connects any large cluster of
    near-duplicates. In multi-block groups, a second pass compares members outside the largest
    component with all other members, excluding nodes that ``find_isolated_nodes`` proves to have no
    edges. Any skipped pair is therefore either already connected or cannot have an edge.
    """

    def build_spanning_forest(tile: Tile) -> Columns:
        nodes = tile.columns["node"]
        roots = tile.roots(compute_adjacency(tile))
        is_non_root = nodes != roots
        return {"node": nodes[is_non_root], "neighbour": roots[is_non_root]}

    def find_edges(tiles: DataFrame) -> DataFrame:
        enriched = tiles.select("group", "low", "high", "on_right", "node").join(
            items, "node"
        )
        return map_tiles(
            enriched, ["group"], build_spanning_forest, "node long, neighbour long"
        ).distinct()

    n_blocks = F.when(F.count("*") > 1, F.ceil(F.sum("weight"))).alias("blocks")
    block_counts = members.groupBy("group").agg(n_blocks).filter("blocks > 0")
    members = materialize(join_aggregate(members, block_counts, ["group"]))
    n_files = 1 + members.count() // MEMBERS_PER_FILE
    labels = connected_components(
        find_edges(_build_overlapping_tiles(members)).coalesce(n_files)
    )
    candidates = members.filter("blocks > 1")
    if candidates.isEmpty():
        return labels
    candidates = candidates.join(
        materialize(find_isolated_nodes(candidates).coalesce(n_files)),
        "node",
        "left_anti",
    )
    candidates = materialize(_mark_active_members(candidates, labels).coalesce(n_files))
    if candidates.filter("active").isEmpty():
        return labels
    return connected_components(
        find_edges(deal_tiles(candidates, ["group"])).coalesce(n_files).union(labels)
    )


def assign_component_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component."""
    labelled = labels.join(nodes.select("node", "first_id"), "node")
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = join_aggregate(labels, component_ids, ["component"]).select(
        "node", "component_id"
    )
    return nodes.join(assignments, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )
