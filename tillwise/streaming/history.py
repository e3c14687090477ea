"""Build the purchase history from receipts and lines that arrive separately, in either order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators import purchases
from tillwise.schema import ID, RECEIPT_LINES, RECEIPTS, TEXT, TableSpec
from tillwise.skew.keyed import join_aggregate, union_by_name
from tillwise.sources.dataset import RetailData
from tillwise.sources.ranges import build_key_range_filter
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Table
from tillwise.streaming.job import StreamJob, upsert_aggregates

_HISTORY_SCHEMA = (
    "customer_id long, transaction_id long, transaction_datetime timestamp_ntz, group_id long, "
    "group_cost decimal(38,20), group_summ decimal(38,13), summ_paid decimal(38,13)"
)


def _find_orphan_lines(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the lines with no matching receipt, including those with a null transaction id.

    The missing ids are materialized so Spark knows their size and can avoid shuffling the lines.
    """
    transaction_ids = lines.select("transaction_id").distinct()
    missing_ids = materialize(
        transaction_ids.join(receipts, "transaction_id", "left_anti")
    )
    key_filter = (
        build_key_range_filter(missing_ids, "transaction_id")
        | F.col("transaction_id").isNull()
    )
    return join_aggregate(
        lines.filter(key_filter), missing_ids, ["transaction_id"], "left_semi"
    )


def purchase_history(
    receipt_feed: DataFrame, line_feed: DataFrame, data: RetailData, folder: str
) -> StreamJob:
    """Build a job that maintains cost, list amount and amount paid per customer, receipt and group.

    A stream-stream join without a watermark would keep every line in state forever. Instead, a line
    is buffered in a table until its receipt arrives, then added to the history exactly once.
    """
    schema = StructType.fromDDL(_HISTORY_SCHEMA)
    history_key = ["transaction_id", "customer_id", "group_id"]
    history_table = Table(data.spark, f"{folder}/purchase_history", schema, history_key)
    pending_schema = RECEIPT_LINES.schema.add("batch", TEXT).add("serial", ID)
    line_key = ["transaction_id", "batch", "serial"]
    pending_table = Table(
        data.spark, f"{folder}/waiting_lines", pending_schema, line_key
    )
    receipts_table = Table(
        data.spark, f"{folder}/seen_receipts", RECEIPTS.schema, RECEIPTS.key
    )
    merge_aggs = [
        F.max("transaction_datetime").alias("transaction_datetime"),
        *[
            F.sum(name).alias(name)
            for name in ("group_cost", "group_summ", "summ_paid")
        ],
    ]

    def write_batch(batch: DataFrame, tag: str) -> None:
        # Materialize the micro-batch, or every use would re-read all columns of both feeds.
        batch = materialize(batch)

        def select_feed(spec: TableSpec) -> DataFrame:
            return batch.filter(F.col("feed") == spec.name).select(*spec.columns)

        has_state = pending_table.current() or receipts_table.current()
        key_filter = (
            build_key_range_filter(batch, "transaction_id") if has_state else None
        )
        seen_receipts = receipts_table.read(key_filter)
        ready_lines = pending_table.read(key_filter).join(
            select_feed(RECEIPTS), "transaction_id", "left_semi"
        )
        lines = ready_lines.select(*RECEIPT_LINES.columns).union(
            select_feed(RECEIPT_LINES)
        )
        batch_data = purchases.restrict_to_lines(
            data.replace(receipts=seen_receipts), lines
        )
        batch_data = batch_data.replace(
            receipts=batch_data.receipts.union(select_feed(RECEIPTS))
        )
        orphan_lines = _find_orphan_lines(
            select_feed(RECEIPT_LINES), seen_receipts.union(select_feed(RECEIPTS))
        )
        orphan_lines = orphan_lines.withColumns(
            {"batch": F.lit(tag), "serial": F.monotonically_increasing_id()}
        )
        # No write reads a table written earlier in the batch, so a partial batch is safe to retry.
        increments = purchases.aggregate_purchases(batch_data, priced=True).select(
            *schema.names
        )
        upsert_aggregates(history_table, increments, merge_aggs, tag)
        pending_table.upsert(materialize(orphan_lines), tag, instead_of=ready_lines)
        receipts_table.upsert(select_feed(RECEIPTS), tag)

    combined_feed = union_by_name(
        [
            receipt_feed.withColumn("feed", F.lit(RECEIPTS.name)),
            line_feed.withColumn("feed", F.lit(RECEIPT_LINES.name)),
        ]
    )
    return StreamJob(
        combined_feed,
        folder,
        write_batch,
        lambda: purchases.build_history_report(history_table.read()),
    )
