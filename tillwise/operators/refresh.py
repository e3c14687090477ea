"""Incrementally refresh stored reports from the receipt change log.

Affected rows are recomputed from the updated receipts rather than adjusted by deltas, and changes
are marked as applied only after the report is written. Refreshes are therefore idempotent and safe
to retry after a failure between the two steps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.times import time_literal
from tillwise.operators import customers, purchases, receipt_changes
from tillwise.skew.keyed import split_by_possible_match
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Table


@dataclass(frozen=True)
class _PendingChanges:
    """Accepted changes not yet applied to a report, and the dataset with those changes applied."""

    applied: Table
    changes: DataFrame
    customers: DataFrame
    data: RetailData

    @classmethod
    def of(cls, data: RetailData, state_dir: str) -> _PendingChanges:
        applied = receipt_changes.receipt_states(data.spark, state_dir)
        states = applied.read()
        validated_changes = receipt_changes.validate_changes(data.receipt_changes, data)
        changes = materialize(
            receipt_changes.get_state_updates(validated_changes, states)
        )
        previous_receipts = receipt_changes.apply_state_updates(data.receipts, states)
        superseded = previous_receipts.join(changes, "transaction_id", "left_semi")
        card_ids = superseded.select("customer_card_id").union(
            changes.select("customer_card_id")
        )
        customer_ids = data.cards.join(card_ids.distinct(), "customer_card_id").select(
            "customer_id"
        )
        updated_data = data.replace(
            receipts=receipt_changes.apply_state_updates(previous_receipts, changes)
        )
        return cls(applied, changes, materialize(customer_ids.distinct()), updated_data)

    def mark_applied(self) -> None:
        self.applied.upsert(self.changes)


def refresh_history(data: RetailData, output_dir: str) -> Table:
    """Initialize the purchase history table if needed, then apply pending receipt changes."""
    table = Table(
        data.spark, f"{output_dir}/purchase_history", key=purchases.HISTORY_KEY
    )
    if not table.current():
        table.replace(purchases.purchase_history(data))
    pending = _PendingChanges.of(data, f"{output_dir}/purchase_history_changes")

    changed_ids = pending.changes.select("transaction_id")
    lines, _ = split_by_possible_match(data.receipt_lines, changed_ids)
    changed_data = purchases.restrict_to_receipts(
        pending.data.replace(receipt_lines=lines), changed_ids
    )
    changed_data = changed_data.replace(receipts=materialize(changed_data.receipts))
    affected_customer_data = pending.data.narrow(pending.customers, "customers")
    history = purchases.build_receipt_history(changed_data, priced=True)
    updates = purchases.build_history_report(
        purchases.with_idle_holders(history, affected_customer_data)
    )

    stored = table.read()
    candidate_rows, _ = split_by_possible_match(stored, changed_ids)
    stale_rows = candidate_rows.join(changed_ids, "transaction_id", "left_semi")
    stale_placeholders = stored.filter(F.col("transaction_id").isNull()).join(
        pending.customers, "customer_id", "left_semi"
    )
    table.upsert(
        materialize(updates), instead_of=stale_rows.unionByName(stale_placeholders)
    )
    pending.mark_applied()
    return table


def _build_profile_snapshot(
    visits: DataFrame, data: RetailData, snapshot_time
) -> DataFrame:
    """Build profiles along with the visit totals and as-of time used to compute them."""
    as_of = time_literal(snapshot_time)
    profiles = customers.add_missing_customers(
        customers.segment_buyers(visits, data, as_of), data
    )
    columns = [*customers.PROFILE_COLUMNS, *customers.VISIT_TOTAL_COLUMNS]
    return profiles.select(*columns, as_of.alias("as_of"))


def refresh_profiles(data: RetailData, output_dir: str) -> Table:
    """Initialize the profile table if needed, then refresh it through the latest receipt change.

    Receipts are re-aggregated only for affected and new customers; all customers are then re-ranked
    from the stored totals. ``old_segment`` and ``old_store`` keep the values from the initial load,
    and are null for customers added later.
    """
    table = Table(data.spark, f"{output_dir}/customer_profile")
    if not table.current():
        initial = _build_profile_snapshot(
            customers.aggregate_visits_with_primary_store(data),
            data,
            data.analysis_moment,
        )
        baseline_cols = {
            "old_segment": initial.customer_segment,
            "old_store": initial.customer_primary_store,
        }
        table.replace(initial.withColumns(baseline_cols))
    pending = _PendingChanges.of(data, f"{output_dir}/customer_profile_changes")

    stored = table.read()
    new_customers = data.customers.select("customer_id").join(
        stored, "customer_id", "left_anti"
    )
    ids_to_refresh = pending.customers.union(new_customers)
    recomputed = customers.aggregate_visits_with_primary_store(
        pending.data.narrow(ids_to_refresh, "customers")
    )
    unchanged = stored.dropna(subset=["receipt_count"]).join(
        pending.customers, "customer_id", "left_anti"
    )
    timestamps = stored.select("as_of").union(data.receipt_changes.select("changed_at"))
    as_of = timestamps.union(data.analysis_date).agg(F.max("as_of")).first()[0]
    profiles = _build_profile_snapshot(
        unchanged.select(*recomputed.columns).union(recomputed), data, as_of
    )
    baseline = stored.select("customer_id", "old_segment", "old_store")
    table.replace(profiles.join(baseline, "customer_id", "left"))
    pending.mark_applied()
    return table


def find_profile_changes(profiles: DataFrame) -> DataFrame:
    """Return customers in a refreshed profile table whose segment or primary store has changed."""
    return profiles.select(
        "customer_id",
        "old_segment",
        F.col("customer_segment").alias("new_segment"),
        "old_store",
        F.col("customer_primary_store").alias("new_store"),
        "customer_average_check",
        "customer_churn_rate",
    ).filter(
        "old_segment IS DISTINCT FROM new_segment OR old_store IS DISTINCT FROM new_store"
    )
