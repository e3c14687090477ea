"""Apply a change log of inserts, updates and deletes to the receipts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillwise.functions.times import round_to_second
from tillwise.schema import ID, RECEIPT_CHANGES, RECEIPTS, TEXT
from tillwise.skew.keyed import top_n_per_key, with_match_flag
from tillwise.sources.dataset import RetailData
from tillwise.sources.ranges import build_key_range_filter
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Table


def receipt_states(spark: SparkSession, path: str) -> Table:
    """Return the table of receipts with the last change applied to each.

    Deleted receipts are kept as tombstones so that an older change cannot restore them.
    """
    schema = RECEIPTS.schema.add("change_id", ID).add("deleted", BooleanType())
    return Table(spark, path, schema, RECEIPTS.key)


def refused_changes(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected changes and their ``reason``, keyed by ``change_id``."""
    return Table(spark, path, RECEIPT_CHANGES.schema.add("reason", TEXT), ["change_id"])


def to_initial_states(receipts: DataFrame) -> DataFrame:
    """Convert existing receipts to :func:`receipt_states` rows with no change applied."""
    return receipts.withColumns(
        {"change_id": F.lit(None).cast(ID), "deleted": F.lit(False)}
    )


def validate_changes(changes: DataFrame, data: RetailData) -> DataFrame:
    """Add a rejection ``reason`` to each change, which is null for accepted ones."""
    change_kind = F.col("change_kind")
    delete_ids = (
        changes.filter(change_kind == "delete").select("transaction_id").distinct()
    )
    lines = data.receipt_lines.filter(
        build_key_range_filter(delete_ids, "transaction_id")
    )
    ids_with_lines = lines.join(delete_ids, "transaction_id").select("transaction_id")
    stores = data.store_prices.select("transaction_store_id")
    flagged = with_match_flag(
        changes, data.cards.select("customer_card_id"), "card_known"
    )
    flagged = with_match_flag(flagged, stores.distinct(), "store_known")
    flagged = with_match_flag(flagged, ids_with_lines.distinct(), "has_lines")
    reason = (
        F.when(change_kind == "delete", F.when(F.col("has_lines"), "has_lines"))
        .when(~change_kind.isin("insert", "update"), "unknown_kind")
        .when(F.col("transaction_summ").isNull(), "missing_sum")
        .when(~F.col("card_known"), "unknown_card")
        .when(~F.col("store_known"), "unknown_store")
    )
    return flagged.select(*RECEIPT_CHANGES.columns, reason.alias("reason"))


def get_state_updates(validated_changes: DataFrame, states: DataFrame) -> DataFrame:
    """Return the new state of each receipt whose latest accepted change is newer than its state."""
    accepted = validated_changes.filter(F.col("reason").isNull())
    latest_changes = top_n_per_key(accepted, ["transaction_id"], [F.desc("change_id")])
    # Unlike dropna, this filter is pushed down to the scan, which then skips unchanged receipts.
    changed_states = states.filter(F.col("change_id").isNotNull())
    applied_changes = changed_states.select(
        "transaction_id", F.col("change_id").alias("applied_id")
    )
    is_delete = F.col("change_kind") == "delete"
    value_columns = [name for name in RECEIPTS.columns if name not in RECEIPTS.key]
    return (
        latest_changes.join(applied_changes, "transaction_id", "left")
        .filter("applied_id IS NULL OR change_id > applied_id")
        .withColumn(
            "transaction_datetime", round_to_second(F.col("transaction_datetime"))
        )
        .select(
            "transaction_id",
            *[F.when(~is_delete, F.col(name)).alias(name) for name in value_columns],
            "change_id",
            is_delete.alias("deleted"),
        )
    )


def merge_changes(
    changes: DataFrame,
    data: RetailData,
    state_table: Table,
    rejected_table: Table,
    tag: str | None = None,
) -> None:
    """Merge a change log or any batch of it; merges are idempotent and order-independent."""
    validated_changes = materialize(validate_changes(changes, data))
    rejected_table.upsert(
        validated_changes.filter(F.col("reason").isNotNull()).distinct(), tag
    )
    current_states = state_table.read(
        build_key_range_filter(validated_changes, "transaction_id")
    )
    state_table.upsert(get_state_updates(validated_changes, current_states), tag)


def merge_change_log(data: RetailData, output_dir: str) -> DataFrame:
    """Merge the full change log into a persisted copy of the receipts and return that copy."""
    state_table = replace(
        receipt_states(data.spark, f"{output_dir}/receipts"), tombstone="deleted"
    )
    state_table.create(to_initial_states(data.receipts))
    rejected_table = refused_changes(data.spark, f"{output_dir}/refused_changes")
    merge_changes(data.receipt_changes, data, state_table, rejected_table)
    return Table(data.spark, state_table.path).read()


def apply_state_updates(receipts: DataFrame, state_updates: DataFrame) -> DataFrame:
    """Return the receipts with the upserts and deletes in ``state_updates`` applied."""
    unchanged = receipts.join(state_updates, "transaction_id", "left_anti")
    return unchanged.unionByName(
        state_updates.filter(~F.col("deleted")).select(*RECEIPTS.columns)
    )
