"""Streaming jobs that sessionize receipts into shopping trips and match them to open offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators import groups, offers, purchases, trips
from tillwise.operators.trips import MAX_TRIP_GAP, SHOPPER_KEY, TRIP_KEY
from tillwise.skew.keyed import join_aggregate
from tillwise.sources.dataset import RetailData
from tillwise.sources.ranges import build_key_range_filter
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Table
from tillwise.streaming.job import StreamJob

_HITS_SCHEMA = (
    "transaction_id long, customer_id long, group_id long, target_met boolean, "
    "group_summ double, discount_due double"
)


def build_shopping_trips_job(receipt_stream: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that upserts shopping trips; arbitrarily late receipts can extend or merge them.

    Spark's session windows would either drop late receipts or emit every trip in every batch.
    Instead, each micro-batch rewrites only the trips within MAX_TRIP_GAP of each shopper's
    time range in that batch.
    """
    schema = trips.build_partial_trips(receipt_stream).schema
    trips_table = Table(
        receipt_stream.sparkSession, f"{output_dir}/trips", schema, TRIP_KEY
    )

    def write_batch(batch_df: DataFrame, batch_tag: str) -> None:
        partial_trips = trips.build_partial_trips(batch_df)
        if not trips_table.current():
            trips_table.upsert(trips.merge_partial_trips(partial_trips), batch_tag)
            return
        partial_trips = materialize(partial_trips)
        time_bounds = partial_trips.groupBy(*SHOPPER_KEY).agg(
            (F.min("trip_start") - F.lit(MAX_TRIP_GAP)).alias("reach_start"),
            (F.max("trip_end") + F.lit(MAX_TRIP_GAP)).alias("reach_end"),
        )
        affected_trips = join_aggregate(
            trips_table.read(build_key_range_filter(partial_trips, "customer_card_id")),
            time_bounds,
            SHOPPER_KEY,
        ).filter("trip_end >= reach_start AND trip_start <= reach_end")
        affected_trips = materialize(affected_trips.select(*schema.names))
        merged_trips = trips.merge_partial_trips(
            affected_trips.unionByName(partial_trips)
        )
        trips_table.upsert(merged_trips, batch_tag, instead_of=affected_trips)

    return StreamJob(receipt_stream, output_dir, write_batch, trips_table.read)


def offer_hits(
    receipt_stream: DataFrame,
    data: RetailData,
    output_dir: str,
    multiplier: float,
    limits: offers.RewardLimits,
) -> StreamJob:
    """Build a job that evaluates receipts against their customers' check offers.

    Only receipts dated after the analysis date are evaluated. The offers are persisted when
    the job first starts and reused unchanged on restart.
    """
    offers_table = Table(data.spark, f"{output_dir}/offers")
    if not offers_table.current():
        generated_offers = offers.build_full_history_offers(
            data, groups.pair_metrics(data), multiplier, limits
        )
        offer_terms = generated_offers.select(
            *purchases.PAIR_KEY, "required_check_measure", "offer_discount_depth"
        )
        offers_table.replace(offer_terms.withColumn("made_at", data.analysis_time))
    hits_table = Table(
        data.spark, f"{output_dir}/offer_hits", StructType.fromDDL(_HITS_SCHEMA)
    )

    def write_batch(batch_df: DataFrame, batch_tag: str) -> None:
        cards = data.cards.filter(build_key_range_filter(batch_df, "customer_card_id"))
        receipts_with_offers = batch_df.join(cards, "customer_card_id").join(
            offers_table.read(), "customer_id"
        )
        eligible_receipts = materialize(
            receipts_with_offers.filter("transaction_datetime > made_at")
        )
        receipt_lines = data.receipt_lines.filter(
            build_key_range_filter(eligible_receipts, "transaction_id")
        )
        evaluated_receipts = offers.with_earned_discount(
            eligible_receipts, data.replace(receipt_lines=receipt_lines)
        )
        hits_table.append(
            evaluated_receipts.select(*hits_table.schema.names), batch_tag
        )

    return StreamJob(receipt_stream, output_dir, write_batch, hits_table.read)
