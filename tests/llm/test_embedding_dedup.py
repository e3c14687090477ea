"""Test the embedding range join against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import (
    brute_force_components,
    collect_checked_rows,
    with_conflicting_columns,
)
from tillwise.llm import embedding_dedup
from tillwise.llm.embedding_dedup import (
    assign_cells,
    mark_similar_embeddings,
    normalize_rows,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("dimensions, block", [(4, 16), (64, 1024)])
def test_links_match_brute_force(spark, monkeypatch, dimensions, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(dimensions)
    centroids = rng.standard_normal((40, dimensions))[rng.zipf(1.5, 700) % 40]
    vectors = (centroids + 0.28 * rng.standard_normal(centroids.shape)).astype(
        np.float32
    )
    vectors[400:600] = vectors[400]
    vectors[600:] *= 1e20
    labels = rng.choice([0, 0, 0, 1], len(vectors))
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    actual = (
        mark_similar_embeddings(spark.createDataFrame(rows, SCHEMA))
        .sort("vec_id")
        .collect()
    )

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    expected = brute_force_components(range(len(rows)), lambda a, b: adjacency[a, b])
    assert [row.n_links for row in actual] == (adjacency.sum(axis=1) - 1).tolist()
    assert [row.component_id for row in actual] == expected
    assert [row.vec_id for row in actual if row.kept] == sorted(set(expected))


def test_close_pairs_are_compared_once_and_distant_cells_are_pruned():
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((1500, 3)))
    home_cells, probe_mask = assign_cells(vectors, vectors[:40], 0.1)
    is_close = np.linalg.norm(vectors[:, None] - vectors, axis=2) <= 0.1
    probes = probe_mask[:, home_cells]
    assert (probes ^ probes.T)[is_close & (home_cells[:, None] != home_cells)].all()
    assert probe_mask.sum() < 2 * len(vectors)


def test_invalid_rows_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    linked_rows = [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [1.0, -0.0], 1),
        (None, [2.0, 0.1], 1),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows + linked_rows, SCHEMA), "kept", "vector"
    )
    actual = collect_checked_rows(mark_similar_embeddings(df))
    assert len(actual) == len(rows + linked_rows)
    for row in actual:
        vec_id = row["vec_id"]
        expected = (
            (3, 30, vec_id == 30) if vec_id in (30, 31, None) else (0, vec_id, True)
        )
        assert (row["n_links"], row["component_id"], row["kept"]) == expected


def test_empty_input_returns_no_rows(spark):
    assert mark_similar_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
