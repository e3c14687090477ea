"""Tests that skewed keys are split and that splitting does not change results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_results_equal, sorted_rows
from tillwise.skew import sliced_window
from tillwise.skew.keyed import join_aggregate, salted_join
from tillwise.skew.selection import find_keys_at_ranks
from tillwise.skew.sliced_window import Measure, SlicedWindow
from tillwise.sources.scratch import materialize

ROWS = 6000


@pytest.fixture(scope="module")
def events(spark):
    """Build events with two hot keys (1 and null), each skewed toward two times (500 and null)."""
    rng = random.Random(1)
    rows = [
        (
            event_id,
            rng.choice([1, 1, None, rng.randrange(2, 200)]),
            rng.choice([None, 500, 500, rng.randrange(1000)]),
            rng.choice([None, "a", "a", "a", "b", f"rare{rng.randrange(400)}"]),
            rng.choice([None] * 300 + [event_id]),
        )
        for event_id in range(ROWS)
    ]
    schema = "id long, key long, time long, kind string, note long"
    return materialize(spark.createDataFrame(rows, schema))


@pytest.mark.parametrize("keys", [["key"], []])
def test_tie_aware_measures_match_native_window(sliced, events, keys):
    window = SlicedWindow.fit(events, keys, ["time"], spread_ties_by="id")
    assert window.cuts
    native = Window.partitionBy(*keys).orderBy("time")
    assert_results_equal(
        window.apply(
            events, rank=sliced_window.rank(), through=sliced_window.cumulative_count()
        ),
        events.withColumns(
            {
                "rank": F.rank().over(native).cast("long"),
                "through": F.count("*").over(native),
            }
        ),
    )


def test_total_order_measures_match_native_window(sliced, events):
    native = Window.partitionBy("key").orderBy("time", "id")
    kind_window = Window.partitionBy("key", "kind")
    preceding_window = native.rowsBetween(Window.unboundedPreceding, -1)
    assert_results_equal(
        SlicedWindow.fit(events, ["key"], ["time", "id"]).apply(
            events,
            number=sliced_window.row_number(),
            last_note=sliced_window.previous_value(F.col("note")),
            next_id=sliced_window.next_value(F.col("id")).per("kind"),
            latest=sliced_window.partition_aggregate(F.max, F.col("time")).per("kind"),
        ),
        events.withColumns(
            {
                "number": F.row_number().over(native).cast("long"),
                "last_note": F.last("note", ignorenulls=True).over(preceding_window),
                "next_id": F.lead("id").over(kind_window.orderBy("time", "id")),
                "latest": F.max("time").over(kind_window),
            }
        ),
    )


def test_slice_sizes_are_bounded(sliced, events):
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    slice_size = Measure(
        inside=lambda window_spec: F.count("*").over(
            window_spec.rowsBetween(*unbounded_frame)
        ),
        contribution=F.lit(0),
        fold=F.sum,
        carry=lambda summary, slices: summary,
        combine=lambda local_value, carried_value: local_value,
    )
    window = SlicedWindow.fit(events, ["key"], ["time"], spread_ties_by="id")
    assert len(window.split_keys) == 2
    assert (
        window.apply(events, size=slice_size).agg(F.max("size")).first()[0]
        < 1.5 * ROWS / 8
    )


def test_keys_below_skew_threshold_are_not_split(events):
    assert not SlicedWindow.fit(events, ["key"], ["time"]).cuts


def test_join_aggregate_is_null_safe(events):
    counts_df = events.groupBy("key").count()
    assert join_aggregate(events, counts_df, ["key"]).count() == ROWS


def test_salted_join_distributes_key_skewed_on_both_sides(events):
    kinds = (
        events.select("key", F.col("kind").alias("other"))
        .filter("length(other) = 1")
        .distinct()
    )
    joined = salted_join(events, kinds, "key")
    assert_results_equal(joined, events.join(kinds, "key"))
    tasks = (
        joined.withColumn("task", F.spark_partition_id())
        .filter("key = 1")
        .select("task")
    )
    assert tasks.distinct().count() >= 6


def test_find_keys_at_ranks_returns_exact_keys(spark):
    size = 200_000
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.xxhash64("id") % 1_000_000)
    df = materialize(
        spark.range(size).select((F.col("id") % 2).alias("side"), key.alias("key"))
    )
    ranks = [0, 1, 777, 33_333, 50_000, 99_999, 100_000, 500_000]
    approx_key = F.floor(F.col("key") / 1000).cast("double")
    result_df = find_keys_at_ranks(
        df, ["side"], approx_key, [F.lit(rank) for rank in ranks]
    )
    ordered = sorted_rows(df)
    assert sorted_rows(result_df.select("side", "place_index", "key")) == [
        (
            side,
            index,
            ordered[side * size // 2 + min(rank, size // 2) - 1][1] if rank else None,
        )
        for side in (0, 1)
        for index, rank in enumerate(ranks)
    ]
