"""Check graph and similarity jobs against brute-force reference implementations."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    assert_results_equal,
    run_reference_query,
    sorted_rows,
    run_sql,
    sample_dir,
    settings,
    write_tables,
)
from tillwise.operators import baskets, graphs, group_sets, similarity
from tillwise.plans import networks
from tillwise.plans.sql import render_sql


@pytest.mark.parametrize("long_basket", [3, 1000])
def test_pair_counts_match_for_long_and_regular_baskets(
    spark, awkward_dir, monkeypatch, long_basket
):
    monkeypatch.setattr(baskets, "LONG_BASKET", long_basket)
    monkeypatch.setattr(baskets, "ENTRIES_PER_STEP", 50)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        rules_df = networks.sku_pair_rules(spark, awkward_dir)
        assert_results_equal(
            rules_df, run_reference_query(awkward_dir, "sku_pair_rules")
        )
        assert_page_rank(spark, awkward_dir)


def test_group_sets_counted_in_several_passes(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(group_sets, "CANDIDATES_PER_PASS", 14)
    itemsets_df = networks.frequent_group_sets(spark, awkward_dir)
    assert_results_equal(
        itemsets_df, run_reference_query(awkward_dir, "frequent_group_sets")
    )


def assert_page_rank(spark, data_dir):
    edges = np.array(sorted_rows(run_reference_query(data_dir, "product_pairs")))
    skus, endpoints = np.unique(edges[:, :2], return_inverse=True)
    weights = np.zeros((len(skus), len(skus)))
    weights[endpoints[:, 0], endpoints[:, 1]] = edges[:, 2]
    coefficients = np.eye(len(skus)) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(skus), 0.15 / len(skus))
    )

    ids, degrees, scores = zip(*sorted_rows(networks.anchor_skus(spark, data_dir)))
    assert list(ids) == list(skus)
    assert list(degrees) == list((weights > 0).sum(axis=0))
    assert scores == pytest.approx(expected_scores, rel=0.001)
    assert sum(scores) == pytest.approx(1)


def test_anchor_scores_solve_the_page_rank_equations(spark, awkward_dir):
    assert_page_rank(spark, awkward_dir)


def test_anchor_scores_converge_on_slow_mixing_star_graph_with_tail(spark, tmp_path):
    pairs = [(0, leaf) for leaf in range(1, 9)] * 20 + [
        (sku, sku + 1) for sku in range(8, 14)
    ]
    lines = [
        (receipt, sku, 1, 1, 1, 0) for receipt, pair in enumerate(pairs) for sku in pair
    ]
    assert_page_rank(spark, write_tables(tmp_path, receipt_lines=lines))


def test_transitively_linked_customers_form_one_household(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 100)
    # Synthetic contacts: adjacent customers in the chain alternately share an email or a phone.
    chain = [
        (key, None, None, f"{key // 2}@x.example", f"{(key + 1) // 2}")
        for key in range(600)
    ]
    placeholders = [(key, None, None, "", "none") for key in range(1000, 1011)]
    data_dir = write_tables(tmp_path, customers=chain + placeholders)
    assert sorted_rows(networks.households(spark, data_dir)) == [
        *[(key, 0, 600, None) for key in range(600)],
        *[(key, key, 1, None) for key in range(1000, 1011)],
    ]


def assert_similar_pairs(spark, data_dir):
    sql = f"""
        SELECT customer_id, list(DISTINCT sku_id) AS skus FROM ({render_sql("owned_lines")})
        WHERE group_id IS NOT NULL GROUP BY customer_id HAVING len(skus) >= 10
    """
    sku_sets = {
        customer_id: set(skus)
        for customer_id, skus in sorted_rows(run_sql(data_dir, sql))
    }
    jaccard_pairs = (
        (
            a,
            b,
            len(sku_sets[a] & sku_sets[b]),
            len(sku_sets[a] & sku_sets[b]) / len(sku_sets[a] | sku_sets[b]),
        )
        for a, b in combinations(sku_sets, 2)
    )
    expected = {pair for pair in jaccard_pairs if pair[3] >= 0.5}
    actual = sorted_rows(networks.similar_customers(spark, data_dir))
    assert len(actual) == len(set(actual)) >= 0.9 * len(expected) > 0
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected


def test_similar_customers_in_sample_data(spark):
    assert_similar_pairs(spark, sample_dir("sf0.01"))


def test_similar_customers_with_duplicate_sets_and_skewed_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_SIZE", 7)
    rng = random.Random(2)
    duplicates = [range(12)] * 40
    near_duplicates = [[*range(8), *rng.sample(range(8, 30), 5)] for _ in range(60)]
    sku_sets = [
        *duplicates,
        *near_duplicates,
        range(9),
        range(9),
        range(-500, 0),
        range(-250, 0),
    ]
    data_dir = write_tables(
        tmp_path,
        customers=[(key, None, None, None, None) for key in range(len(sku_sets))],
        cards=[(key, key) for key in range(len(sku_sets))],
        receipts=[(key, key, 1, None, 1) for key in range(len(sku_sets))],
        skus=[(sku, "", 1) for sku in range(-500, 29)],
        receipt_lines=[
            (key, sku, 1, 1, 1, 0) for key, skus in enumerate(sku_sets) for sku in skus
        ],
    )
    assert_similar_pairs(spark, data_dir)
