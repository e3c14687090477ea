"""Approximate aggregates and random samples stay within their documented bounds."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import run_reference_query, sorted_rows, sample_dir
from tillwise.operators import campaigns, sketches
from tillwise.plans import offers, trends
from tillwise.sources.tables import Table


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return sample_dir("sf0.01") if request.param == "sample" else awkward_dir


def assert_estimates_close(estimated, exact, num_exact_columns):
    estimated, exact = sorted_rows(estimated), sorted_rows(exact)
    assert [row[:num_exact_columns] for row in estimated] == [
        row[:num_exact_columns] for row in exact
    ]
    for actual, expected in zip(estimated, exact):
        assert actual[num_exact_columns:] == pytest.approx(
            expected[num_exact_columns:], rel=0.05, abs=2
        )


def test_segment_cutoffs(spark, data_dir):
    checks = [
        check
        for _, check in sorted_rows(run_reference_query(data_dir, "average_check"))
    ]
    frequencies = [
        days
        for _, days in sorted_rows(run_reference_query(data_dir, "visit_frequency"))
    ]
    rankings = {
        "average_check": (sorted(checks, reverse=True), len(checks)),
        "frequency": (
            sorted(days for days in frequencies if days is not None),
            len(frequencies),
        ),
    }
    cutoffs = sorted_rows(trends.approx_segment_cutoffs(spark, data_dir))
    assert [row[:2] for row in cutoffs] == [
        (name, pct) for name in rankings for pct in (10, 35)
    ]
    for name, percent, population, cutoff in cutoffs:
        values, expected_population = rankings[name]
        index = population * percent // 100 - 1
        rank_tolerance = math.ceil(population / 1000)
        nearby_values = values[
            max(index - rank_tolerance, 0) : index + rank_tolerance + 1
        ]
        assert population == expected_population
        assert min(nearby_values) - 1e-9 <= cutoff <= max(nearby_values) + 1e-9


def test_group_reach(spark, data_dir, tmp_path):
    estimated_df = trends.approx_group_reach(spark, data_dir, output_dir=str(tmp_path))
    exact = run_reference_query(data_dir, "exact_group_reach")
    assert_estimates_close(estimated_df, exact, 3)

    sketches_df = Table(spark, f"{tmp_path}/reach_sketches").read()
    annual_reach = dict(
        sorted_rows(
            sketches.estimate_reach_between(
                sketches_df, date(2024, 6, 1), date(2025, 5, 1)
            )
        )
    )
    for group, month, *_, customer_count in sorted_rows(exact):
        if month == date(2025, 5, 1):
            assert annual_reach[group] == pytest.approx(customer_count, rel=0.05, abs=2)


def test_sku_share(spark, data_dir):
    estimated_df = trends.approx_sku_share(spark, data_dir)
    assert_estimates_close(
        estimated_df.drop("ratio"),
        run_reference_query(data_dir, "exact_sku_receipts"),
        2,
    )
    assert all(
        ratio == min(sku_receipts / group_receipts, 1)
        for *_, sku_receipts, group_receipts, ratio in sorted_rows(estimated_df)
    )


def test_control_group_samples_ten_percent_of_each_segment(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    assignments = sorted_rows(
        offers.offer_control_group(spark, data_dir, output_dir=str(tmp_path))
    )
    segments = dict(sorted_rows(run_reference_query(data_dir, "customer_segment")))
    eligible_ids = [
        row[0]
        for row in sorted_rows(run_reference_query(data_dir, "check_offer_period"))
    ]
    segment_sizes = Counter(segments[key] for key in eligible_ids)
    expected = [
        (key, segments[key], segment_sizes[segments[key]]) for key in eligible_ids
    ]
    assert [row[:3] for row in assignments] == expected
    control_sizes = Counter(
        segment for _, segment, _, in_control in assignments if in_control
    )
    assert all(
        abs(control_sizes[segment] - size / 10) < 1
        for segment, size in segment_sizes.items()
    )
    for name, in_control in (("control_group", True), ("offers_to_send", False)):
        written_df = Table(spark, f"{tmp_path}/{name}").read().select("customer_id")
        assert sorted_rows(written_df) == [
            row[:1] for row in assignments if row[3] == in_control
        ]


def test_control_assignment_depends_on_seed_not_id_or_row_order(spark, sliced):
    eligible_df = spark.range(5000).select(
        F.col("id").alias("customer_id"),
        F.nullif(F.col("id") % 3, F.lit(0)).alias("customer_segment"),
    )

    def get_control_ids(df, seed):
        control_df = campaigns.assign_control_group(df, 10, seed).filter("in_control")
        return {row.customer_id for row in control_df.collect()}

    control_ids = get_control_ids(eligible_df, 0)
    assert len(control_ids) == 501
    assert 0.4 < sum(key < 2500 for key in control_ids) / len(control_ids) < 0.6
    assert (
        get_control_ids(eligible_df.repartition(5), 0)
        == control_ids
        != get_control_ids(eligible_df, 1)
    )
