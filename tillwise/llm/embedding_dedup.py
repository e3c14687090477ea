"""Near-duplicate detection for embeddings using an exact metric range join.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Vectors are partitioned
into Voronoi cells by nearest pivot. Each vector is also replicated to other cells that the triangle
inequality cannot rule out, and each cell is then joined independently.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import wrap_row_struct, unwrap_row_struct
from tillwise.llm.tiles import (
    Columns,
    Tile,
    deal_tiles,
    map_tiles,
    assign_component_ids,
)
from tillwise.operators.graphs import connected_components
from tillwise.skew.keyed import join_aggregate
from tillwise.sources.scratch import materialize

BLOCK_VECTORS = 1024
# Added to the distance bounds so that rounding errors can only cause extra replication.
TOLERANCE = 1e-6


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors as float64 rows, scaling first to avoid overflow."""
    rows = np.stack(vectors).astype(np.float64)
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def assign_cells(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's primary cell and a boolean matrix of all its assigned cells.

    If ``x`` has nearest pivot ``p``, a match in the cell of pivot ``q`` implies that
    ``d(x, q) <= d(x, p) + 2 * radius`` and that the hyperplane between the pivots is within
    ``radius``. Replication between two cells is one-way, so each pair is compared once.
    """
    cosines = vectors @ pivots.T
    primary = cosines.argmax(axis=1)[:, None]
    cells = np.arange(len(pivots))
    max_cosines = np.take_along_axis(cosines, primary, axis=1)

    def to_distance(cosine: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * cosine, 0))

    in_triangle_bound = (
        to_distance(cosines) - to_distance(max_cosines) <= 2 * radius + TOLERANCE
    )
    in_plane_bound = (
        max_cosines - cosines
        <= radius * to_distance(pivots[primary[:, 0]] @ pivots.T) + TOLERANCE
    )
    can_replicate = (primary < cells) == ((primary + cells) % 2 == 1)
    return primary[:, 0], (in_triangle_bound & in_plane_bound & can_replicate) | (
        primary == cells
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _partition_into_cells(
    points: DataFrame, radius: float, max_pivots: int
) -> DataFrame:
    """Assign each ``node`` to its primary (``active``) ``cell`` and replicate it to nearby cells.

    A ``space`` groups the vectors with the same label and dimension. Its pivots are sampled by
    hash and replicated to each block of its vectors.
    """

    def assign(tile: Tile) -> Columns:
        vectors = normalize_rows(tile.columns["vector"])
        primary, assignments = assign_cells(
            vectors[tile.left], vectors[tile.right], radius
        )
        row_indices, cells = np.nonzero(assignments)
        key_cols = {name: tile.columns[name][row_indices] for name in ("space", "node")}
        return {**key_cols, "cell": cells, "active": cells == primary[row_indices]}

    points = points.withColumn("width", F.size("vector"))
    spaces = points.groupBy("label", "width").agg(
        F.min("node").alias("space"), F.count("*").alias("size")
    )
    space_points = join_aggregate(points, spaces, ["label", "width"]).select(
        "space", "size", "node", "vector"
    )
    n_blocks = F.ceil(F.col("size") / BLOCK_VECTORS)
    is_sampled = F.pmod(F.xxhash64("vector"), "size") < F.least(
        F.sqrt("size") / 4, F.lit(max_pivots)
    )
    pivots = space_points.filter(is_sampled | (F.col("node") == F.col("space")))
    pivots = pivots.select(
        "*", F.explode(F.sequence(F.lit(0), n_blocks - 1)), F.lit(True)
    )
    block_cols = {"low": F.pmod(F.xxhash64("node"), n_blocks), "on_right": F.lit(False)}
    tiles = (
        space_points.withColumns(block_cols)
        .union(pivots)
        .withColumn("high", F.col("low"))
    )
    schema = "space long, node long, cell long, active boolean"
    return materialize(map_tiles(tiles, ["space"], assign, schema))


def mark_similar_embeddings(
    embeddings: DataFrame, *, threshold: float = 0.93, max_pivots: int = 1024
) -> DataFrame:
    """Cluster near-duplicate embeddings, adding ``n_links``, ``component_id`` and ``kept``.

    Rows with the same ``label`` match if their ``embedding`` cosine similarity is at least
    ``threshold``; there are no false negatives. ``n_links`` counts a row's direct matches,
    ``component_id`` is the minimum ``vec_id`` in its connected component, and ``kept`` flags the
    row with that id. Identical vectors are deduplicated before comparison, and skewed cells are
    split across tasks. A label with ``n`` distinct vectors samples about
    ``min(sqrt(n) / 4, max_pivots)`` pivots; the pivot count affects the cost but not the result.

    A row matches nothing if its label is null, or its vector is null, empty, zero or contains a
    null or non-finite value. Vectors of different dimensions never match. Duplicate rows match each
    other, and null ids are ignored when taking the minimum.
    """
    if not -1 <= threshold < 1 or max_pivots < 1:
        raise ValueError(
            "the threshold must be at least -1 and below 1, with at least one pivot"
        )
    vector = F.col("embedding")
    valid_vector = F.when(F.col("label").isNotNull() & _is_valid_vector(vector), vector)
    rows = wrap_row_struct(embeddings, label=F.col("label"), vector=valid_vector)
    points = materialize(
        rows.filter(F.col("vector").isNotNull())
        .groupBy("label", "vector")
        .agg(F.min("row.vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    def compare(tile: Tile) -> Columns:
        vectors = normalize_rows(tile.columns["vector"])
        copies = tile.columns["copies"]
        adjacency = vectors[tile.left] @ vectors[tile.right].T >= threshold
        if tile.left == tile.right:
            adjacency = np.triu(adjacency, 1)
        match_counts = np.zeros(len(vectors), np.int64)
        match_counts[tile.left] += adjacency @ copies[tile.right]
        match_counts[tile.right] += copies[tile.left] @ adjacency
        result_cols = {
            "node": tile.columns["node"],
            "neighbour": tile.roots(adjacency),
            "links": match_counts,
        }
        return {name: values[match_counts > 0] for name, values in result_cols.items()}

    cell_keys = ["space", "cell"]
    members = _partition_into_cells(points, math.sqrt(2 - 2 * threshold), max_pivots)
    tiles = deal_tiles(
        members.withColumn("weight", F.lit(1 / BLOCK_VECTORS)), cell_keys
    )
    tiles = tiles.join(points.select("node", "vector", "copies"), "node")
    matches = materialize(
        map_tiles(tiles, cell_keys, compare, "node long, neighbour long, links long")
    )
    components = connected_components(
        matches.filter("node <> neighbour").drop("links").distinct()
    )
    vector_stats = assign_component_ids(points, components).join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    vec_id = F.col("row.vec_id")
    component_id = F.coalesce("component_id", vec_id)
    marked = join_aggregate(
        rows, vector_stats, ["label", "vector"], "left"
    ).withColumns(
        {
            "n_links": F.coalesce("links", F.lit(0))
            + F.coalesce(F.col("copies") - 1, F.lit(0)),
            "component_id": component_id,
            "kept": vec_id.eqNullSafe(component_id),
        }
    )
    return unwrap_row_struct(marked, "n_links", "component_id", "kept")
