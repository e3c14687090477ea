"""Streams give the batch result whatever the arrival order, batch boundaries and stops."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    arrow_table,
    assert_results_equal,
    run_reference_query,
    nullable,
    read_table,
    sorted_rows,
    settings,
    stop_before_writing,
    copy_with_tables,
    write_tables,
)
from tillwise import RetailData
from tillwise.plans import streams
from tillwise.sources.tables import Table
from tillwise.streaming import history, visits
from tillwise.streaming.job import read_table_stream

# Each job, the tables that it reads as streams, and the table that its batches write last.
STREAMS = [
    (streams.stream_import_receipts, ["import_records"], "new_receipts"),
    (streams.stream_receipt_changes, ["receipt_changes"], "receipt_states"),
    (streams.stream_store_daily_takings, ["receipt_changes"], "daily_takings"),
    (streams.stream_segment_checks, ["receipt_changes"], "segment_weeks"),
    (streams.stream_purchase_history, ["receipts", "receipt_lines"], "seen_receipts"),
    (streams.stream_customer_churn, ["receipts"], "visits"),
    (streams.stream_group_periods, ["receipt_lines"], "pairs"),
    (streams.stream_shopping_trips, ["receipts"], "trips"),
]


def append_third_to_feed(source_dir, feed_dir, name, third):
    """Add a random third of a table's rows to its feed as one more file."""
    rows = read_table(source_dir, name)
    order = random.Random(name).sample(range(len(rows)), len(rows))
    folder = Path(feed_dir, f"{name}.parquet")
    if folder.is_file():
        folder.unlink()
        folder.mkdir()
    pq.write_table(rows.take(order[third::3]), folder / f"{third}.parquet")


def remove_checkpoint_commit(output, batch):
    """Leave the checkpoint as a stop just after the batch's writes would."""
    for marker in Path(output, "checkpoint", "commits").glob(f"*{batch}*"):
        marker.unlink()


@pytest.mark.parametrize(("job", "feeds", "last_table"), STREAMS)
def test_shuffled_arrival_with_stops(
    spark, awkward_dir, tmp_path, job, feeds, last_table
):
    feed_dir = copy_with_tables(awkward_dir, tmp_path / "feed")
    output = str(tmp_path / "out")

    def arrive(third):
        for name in feeds:
            append_third_to_feed(awkward_dir, feed_dir, name, third)
        return job(spark, feed_dir, output_dir=output, files_per_batch=1)

    arrive(0)
    remove_checkpoint_commit(output, 0)
    with stop_before_writing(last_table):
        arrive(1)
    assert_results_equal(arrive(2), run_reference_query(awkward_dir, job.__name__))


def test_a_small_batch_reads_only_around_its_own_ids(spark, tmp_path):
    def receipts(ids):
        return arrow_table("receipts", [(key, 1, 10, "2025-01-01", 1) for key in ids])

    def lines(ids):
        return arrow_table("receipt_lines", [(key, 1, 1, 10, 10, 0) for key in ids])

    def rows_read() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        store = context.statusStore()
        jobs = [
            tracker.getJobInfo(job)
            for job in tracker.getJobIdsForGroup(str(query.runId))
        ]
        stages = {stage for job in jobs for stage in job.stageIds}
        return sum(store.lastStageAttempt(stage).inputRecords() for stage in stages)

    owner = {
        "customers": [(1, None, None, None, None)],
        "cards": [(1, 1)],
        "skus": [(1, "Tea", 1)],
    }
    data = RetailData.read(spark, write_tables(tmp_path / "data", **owner))
    size = 40_000
    feeds = {
        name: tmp_path / f"{name}.parquet" for name in ("receipts", "receipt_lines")
    }
    arrivals = [(range(size), range(1, 2 * size)), ([size + 5], [0, size - 1])]
    for number, (receipt_ids, line_ids) in enumerate(arrivals):
        for folder, rows in zip(
            feeds.values(), (receipts(receipt_ids), lines(line_ids))
        ):
            folder.mkdir(exist_ok=True)
            pq.write_table(rows, folder / f"{number}.parquet")
        sources = [read_table_stream(spark, str(tmp_path), name) for name in feeds]
        job = history.purchase_history(*sources, data, f"{tmp_path}/out")
        # Tiny row groups stand for the many that a large table has.
        with settings(spark, {"parquet.block.size": "1024"}):
            (query := job.start(availableNow=True)).awaitTermination()
    assert 0 < rows_read() < size / 2
    assert job.result().count() == size + 1


def test_the_history_reads_each_feed_once(spark, awkward_dir, tmp_path):
    names = ("receipts", "receipt_lines")
    feeds = [read_table_stream(spark, awkward_dir, name) for name in names]
    job = history.purchase_history(
        *feeds, RetailData.read(spark, awkward_dir), str(tmp_path)
    )
    (query := job.start(availableNow=True)).awaitTermination()
    delivered = sum(len(read_table(awkward_dir, name)) for name in names)
    assert sum(batch.numInputRows for batch in query.recentProgress) == delivered


def test_the_history_with_null_ids_repeats_and_an_empty_batch(spark, tmp_path):
    # Made-up rows: receipt 2 comes twice, 3 comes late, 4 never comes, and some have no id.
    owner = {
        "customers": [(1, None, None, None, None)],
        "cards": [(1, 1)],
        "skus": [(1, "Tea", 1)],
    }
    data = RetailData.read(spark, write_tables(tmp_path / "data", **owner))
    output = tmp_path / "out"

    def arrive(number, receipt_ids, line_ids):
        rows = {
            "receipts": [(key, 1, 10, None, 1) for key in receipt_ids],
            "receipt_lines": [(key, 1, 1, 10, 10, 0) for key in line_ids],
        }
        for name in rows:
            (folder := tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                nullable(arrow_table(name, rows[name])), folder / f"{number}.parquet"
            )
        feeds = [read_table_stream(spark, str(tmp_path), name) for name in rows]
        result = history.purchase_history(*feeds, data, str(output)).catch_up()
        waiting = (
            Table(spark, f"{output}/waiting_lines").read().select("transaction_id")
        )
        return sorted_rows(result.select("transaction_id", "group_summ")), sorted_rows(
            waiting
        )

    first = arrive(0, [1, 2, 2, None], [1, 1, 1, 2, 3, 3, 4, None])
    assert first == ([(1, 30), (2, 20)], [(3,), (3,), (4,), (None,)])
    assert arrive(1, [], []) == first
    assert arrive(2, [3], [1]) == ([(1, 40), (2, 20), (3, 20)], [(4,), (None,)])


def test_offer_hits_in_batches_with_one_repeated(spark, awkward_dir, tmp_path):
    feed_dir = copy_with_tables(awkward_dir, tmp_path / "feed")
    output = str(tmp_path / "out")
    for third in range(3):
        append_third_to_feed(awkward_dir, feed_dir, "receipts", third)
    streams.stream_offer_hits(spark, feed_dir, output_dir=output, files_per_batch=1)
    remove_checkpoint_commit(output, 2)
    hits = streams.stream_offer_hits(spark, feed_dir, output_dir=output)
    assert_results_equal(hits, run_reference_query(awkward_dir, "stream_offer_hits"))


def test_a_late_receipt_joins_two_trips_of_a_running_stream(spark, tmp_path):
    feed = tmp_path / "receipts.parquet"
    feed.mkdir()
    job = visits.build_shopping_trips_job(
        read_table_stream(spark, str(tmp_path), "receipts"), f"{tmp_path}/out"
    )
    query = job.start(processingTime="100 milliseconds")

    def ring_up(name, *times):
        receipts = [(0, 1, 10, f"2025-01-01 {time}", 1) for time in times]
        pq.write_table(arrow_table("receipts", receipts), tmp_path / name)
        (tmp_path / name).rename(feed / name)
        query.processAllAvailable()
        query.processAllAvailable()  # the first call may end on a poll that began before the file
        return sorted_rows(job.result().select("receipt_count"))

    try:
        assert ring_up("first", "10:00:00", "11:00:00", "11:30:01") == [
            (1,),
            (1,),
            (1,),
        ]
        assert ring_up("late", "10:30:00") == [(1,), (3,)]
    finally:
        query.stop()
