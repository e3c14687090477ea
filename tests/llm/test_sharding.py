"""Tests for exact shard sizes and for shuffle uniformity and determinism."""

from __future__ import annotations

import math
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    assert_native_plan,
    documents,
    edge_case_rows,
    collect_checked_rows,
    with_conflicting_columns,
)
from tillwise.llm import sharding


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([2, 3, 0, 5])
    trials = 10_000
    sample_counts = Counter(
        tuple(sharding.sample_without_replacement(population, 4, rng))
        for _ in range(trials)
    )
    assert len(sample_counts) == 11
    for sample, count in sample_counts.items():
        expected = (
            trials * math.prod(map(math.comb, population, sample)) / math.comb(10, 4)
        )
        assert abs(count - expected) < 4 * math.sqrt(expected)


def test_communication_matrix_has_exact_marginals_at_any_size():
    sizes = np.array([10**11, 0, 3, 7 * 10**10 + 2])
    matrix = sharding.communication_matrix(sizes, 8, seed=1)
    assert matrix.min() >= 0 and (matrix.sum(axis=1) == sizes).all()
    assert np.ptp(matrix.sum(axis=0)) == 1


@pytest.mark.parametrize(
    "rows", [[*edge_case_rows(), *[(9, "same")] * 300], [(1, None)], []]
)
def test_assigns_contiguous_slots_to_all_rows(spark, rows):
    sharded_df = sharding.shuffle_into_shards(
        with_conflicting_columns(documents(spark, rows), "shard"), 8
    )
    assert_native_plan(sharded_df)
    actual = collect_checked_rows(sharded_df)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert sorted(8 * row["slot"] + row["shard"] for row in actual) == list(
        range(len(rows))
    )


def test_shuffle_is_uniform_and_independent_of_input_partitioning(spark):
    docs_df = documents(spark, [(doc_id, "same") for doc_id in range(4000)])

    def get_shuffled_positions(df, seed: int) -> np.ndarray:
        sharded_df = sharding.shuffle_into_shards(df, 8, seed=seed, partitions=20).sort(
            "doc_id"
        )
        return np.array([500 * row.shard + row.slot for row in sharded_df.collect()])

    positions = get_shuffled_positions(docs_df, 0)
    reseeded_positions = get_shuffled_positions(docs_df, 1)
    assert (positions == get_shuffled_positions(docs_df.repartition(3), 0)).all()
    for a, b in ((np.arange(4000), positions), (positions, reseeded_positions)):
        bin_counts, *_ = np.histogram2d(a, b, 16)
        # The chi-squared statistic has 225 degrees of freedom and a standard deviation of 21.
        assert (
            150
            < ((bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()).sum()
            < 300
        )


def test_frequent_ids_and_texts_do_not_skew_partitions(spark, monkeypatch):
    matrix_spy = Mock(wraps=sharding.communication_matrix)
    monkeypatch.setattr(sharding, "communication_matrix", matrix_spy)
    rows = [
        row for n in range(1000) for row in ((None, str(n)), (7, str(n)), (n, "same"))
    ]
    actual = sharding.shuffle_into_shards(
        documents(spark, rows), 8, partitions=20
    ).collect()
    assert sorted(8 * row.slot + row.shard for row in actual) == list(range(3000))
    partition_sizes = matrix_spy.call_args.args[0]
    assert partition_sizes.max() < 1.4 * partition_sizes.mean()


def test_duplicate_rows_are_shuffled_independently(spark, monkeypatch):
    matrix_spy = Mock(wraps=sharding.communication_matrix)
    monkeypatch.setattr(sharding, "communication_matrix", matrix_spy)
    rows = [
        row for n in range(1000) for row in ((None, None), (n, "twin"), (n, "twin"))
    ]
    actual = sharding.shuffle_into_shards(
        documents(spark, rows), 8, partitions=20
    ).collect()
    partition_sizes = matrix_spy.call_args.args[0]
    assert partition_sizes.max() < 1.4 * partition_sizes.mean()
    copies_per_shard = Counter((row.doc_id, row.shard) for row in actual if row.text)
    # One in eight duplicate pairs is expected to share a shard, with a standard deviation of 10.5.
    assert 85 < list(copies_per_shard.values()).count(2) < 165


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    docs_df = documents(spark, [(doc_id, str(doc_id)) for doc_id in range(90)])
    sharding.write_shards(
        sharding.shuffle_into_shards(docs_df, 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))
