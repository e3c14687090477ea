"""Iterative graph algorithms on DataFrames: PageRank and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.skew.keyed import union_by_name
from tillwise.sources.scratch import materialize, distribute_package

# PageRank iterations chained into one plan before materializing scores and checking convergence.
ITERATIONS_PER_PASS = 4
# Maximum edges labelled in a single task. Larger graphs are first contracted across the cluster.
EDGES_PER_TASK = 500_000

_NODE_STATE_COLUMNS = ("strength", "score")


def _propagate_scores(
    scores: DataFrame, links: DataFrame, members: DataFrame | None
) -> DataFrame:
    """Return each node's ``inflow``, along with its ``strength`` and current ``score``.

    Strength and score are propagated through the node's self-loop to avoid an extra join.
    """
    is_self_loop = F.col("node") == F.col("neighbour")
    aggs = [
        F.sum("inflow").alias("inflow"),
        *[F.max(name).alias(name) for name in _NODE_STATE_COLUMNS],
    ]
    inflows = (
        links.join(scores, "node")
        .select(
            F.col("neighbour").alias("node"),
            "clique",
            (F.col("score") * F.col("weight") / F.col("strength")).alias("inflow"),
            *[
                F.when(is_self_loop, F.col(name)).alias(name)
                for name in _NODE_STATE_COLUMNS
            ],
        )
        .groupBy("node", "clique")
        .agg(*aggs)
    )
    if members is None:
        return inflows
    expanded_inflows = inflows.join(
        members.select("clique", F.col("node").alias("member")), "clique", "left"
    )
    return expanded_inflows.groupBy(F.coalesce("node", "member").alias("node")).agg(
        *aggs
    )


def page_rank(
    edges: DataFrame, cliques: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` in an undirected graph.

    ``edges`` has ``node``, ``neighbour`` and ``weight``, with every edge in both directions. Each
    row of ``cliques`` adds weight 1 between every pair of its ``nodes``. These edges are implicit:
    contributions are summed per clique, and each member receives the total minus its own.

    Iteration stops when no score changes by more than ``tolerance`` times the minimum possible
    score, which guarantees that each score's relative error is at most ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance positive"
        )
    clique_degree = (F.size("nodes") - 1).alias("weight")
    members = materialize(
        cliques.select("clique", clique_degree, F.explode("nodes").alias("node"))
    )
    nodes = materialize(
        union_by_name([edges, members])
        .groupBy("node")
        .agg(F.sum("weight").alias("strength"), F.count("clique").alias("cliques"))
    )
    totals = nodes.agg(F.count("*"), F.sum("strength"), F.sum("cliques"))
    node_count, total_strength, membership_count = totals.first()
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("score"))
    self_loops = nodes.selectExpr("node", "node AS neighbour", "-cliques AS weight")
    links = union_by_name([edges, self_loops, members.withColumn("weight", F.lit(1))])

    min_score = (1 - damping) / node_count
    scores = nodes.withColumn(
        "score", min_score + damping * F.col("strength") / total_strength
    )
    new_score = min_score + damping * F.col("inflow")
    score_delta = F.abs(new_score - F.col("score")).alias("move")
    while True:
        for _ in range(ITERATIONS_PER_PASS):
            inflows = _propagate_scores(
                scores, links, members if membership_count else None
            )
            scores = inflows.select(
                "node", "strength", score_delta, new_score.alias("score")
            )
        scores = materialize(scores)
        if scores.filter(F.col("move") > tolerance * min_score).isEmpty():
            return scores.select("node", "score")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    endpoints = ["node", "neighbour"]
    priorities = [
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("id"))
        for endpoint in endpoints
    ]
    return (
        edges.select(
            F.explode(F.array(*endpoints)).alias("node"),
            F.least(*priorities).alias("lot"),
        )
        .groupBy("node")
        .agg(F.min("lot")["id"].alias("leader"))
    )


def _contract_graph(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each node with its representative, dropping self-loops and duplicate edges."""
    endpoints = ["leader", "other_leader"]
    return (
        edges.join(representatives, "node")
        .join(representatives.toDF("neighbour", "other_leader"), "neighbour")
        .filter("leader <> other_leader")
        .select(
            F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
        )
        .distinct()
    )


def find_min_reachable_nodes(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node ``0..size-1`` of an in-memory graph."""
    labels = np.arange(size)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        src, dst = labels[src], labels[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return labels


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edge_arrays:
        nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        labels = find_min_reachable_nodes(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list (``node``, ``neighbour``) with its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration shrinks the graph
    by a constant factor, so even a long chain needs only O(log n) iterations. No task holds more
    than ``EDGES_PER_TASK`` edges. A component's id is the id of one of its nodes.
    """
    distribute_package(edges.sparkSession)
    edges = materialize(edges.select("node", "neighbour"))
    contractions = []
    while edges.count() > EDGES_PER_TASK:
        contractions.append(
            materialize(_choose_representatives(edges, seed=len(contractions)))
        )
        edges = materialize(_contract_graph(edges, contractions[-1]))
    labels = edges.coalesce(1).mapInArrow(
        _label_remaining_components, "node long, component long"
    )
    for representatives in reversed(contractions):
        labels = representatives.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return materialize(labels)
