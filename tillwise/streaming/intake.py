"""Streaming jobs that validate and ingest delivered receipts and receipt changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators import receipt_changes, records
from tillwise.schema import ID, RECEIPTS
from tillwise.skew.keyed import top_n_per_key, with_match_flag
from tillwise.sources.dataset import RetailData
from tillwise.sources.ranges import build_key_range_filter
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Table
from tillwise.streaming.job import StreamJob


def new_receipts(record_feed: DataFrame, data: RetailData, folder: str) -> StreamJob:
    """Build a job that deduplicates delivered receipts, keeping the earliest record of each.

    A record is quarantined if it is malformed or its receipt already exists in ``data.receipts``.
    A late-arriving record with a lower ``record_id`` replaces the one ingested before it.
    """
    schema = RECEIPTS.schema.add("record_id", ID)
    receipts_table = Table(data.spark, f"{folder}/new_receipts", schema, RECEIPTS.key)
    quarantine_table = Table(data.spark, f"{folder}/quarantine")

    def write_batch(batch: DataFrame, tag: str) -> None:
        parsed_df = materialize(records.parse_records(batch, RECEIPTS))
        key_filter = build_key_range_filter(parsed_df, "transaction_id")
        existing_ids = data.receipts.filter(key_filter).select("transaction_id")
        # Malformed records may all have a null id, which AQE splits like any other skewed key.
        flagged_df = with_match_flag(parsed_df, existing_ids, "is_stored")
        rejection_reason = F.when(~records.is_well_formed(), "malformed").when(
            F.col("is_stored"), "duplicate_key"
        )
        classified_df = materialize(flagged_df.withColumn("verdict", rejection_reason))
        rejected_df = classified_df.filter(F.col("verdict").isNotNull())
        quarantine_table.append(
            rejected_df.select(*records.RECORD_COLUMNS, "verdict", "faults"), tag
        )
        valid_df = classified_df.filter(F.col("verdict").isNull())
        earliest_df = top_n_per_key(valid_df, RECEIPTS.key, ["record_id"])
        ingested_df = receipts_table.read(key_filter).select(
            "transaction_id", F.col("record_id").alias("held_id")
        )
        upserts_df = earliest_df.join(ingested_df, "transaction_id", "left").filter(
            "held_id IS NULL OR record_id < held_id"
        )
        receipts_table.upsert(upserts_df.select(*schema.names), tag)

    return StreamJob(
        records.filter_by_target_table(record_feed, [RECEIPTS]),
        folder,
        write_batch,
        receipts_table.read,
    )


def build_receipt_changes_job(
    change_feed: DataFrame, data: RetailData, folder: str
) -> StreamJob:
    """Build a job that stores each changed receipt's latest accepted state and rejected changes."""
    states_table = receipt_changes.receipt_states(
        data.spark, f"{folder}/receipt_states"
    )
    rejected_table = receipt_changes.refused_changes(
        data.spark, f"{folder}/refused_changes"
    )

    def write_batch(batch: DataFrame, tag: str) -> None:
        receipt_changes.merge_changes(batch, data, states_table, rejected_table, tag)

    return StreamJob(change_feed, folder, write_batch, states_table.read)
