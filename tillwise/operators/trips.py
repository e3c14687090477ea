"""Sessionize receipts into shopping trips per card and store, with a maximum gap of 30 minutes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.functions.times import seconds_between, time_literal
from tillwise.operators.purchases import filter_dated

MAX_TRIP_GAP = timedelta(minutes=30)
SHOPPER_KEY = ["customer_card_id", "transaction_store_id"]
TRIP_KEY = [*SHOPPER_KEY, "trip_start"]


def _aggregate_trips(partial_trips: DataFrame, trip_id: Column) -> DataFrame:
    return (
        partial_trips.groupBy(*SHOPPER_KEY, trip_id.alias("trip"))
        .agg(
            F.min("trip_start").alias("trip_start"),
            F.max("trip_end").alias("trip_end"),
            F.sum("receipt_count").alias("receipt_count"),
            money.total("trip_summ").alias("trip_summ"),
        )
        .drop("trip")
    )


def build_partial_trips(receipts: DataFrame) -> DataFrame:
    """Pre-aggregate dated receipts into 30-minute tumbling windows, which never span two trips.

    This leaves at most 48 rows a day for any card and store, however many receipts they have.
    """
    single_receipt_trips = filter_dated(receipts).select(
        *SHOPPER_KEY,
        F.col("transaction_datetime").alias("trip_start"),
        F.col("transaction_datetime").alias("trip_end"),
        F.lit(1).alias("receipt_count"),
        F.col("transaction_summ").alias("trip_summ"),
    )
    elapsed = seconds_between(time_literal(datetime(2000, 1, 1)), F.col("trip_start"))
    return _aggregate_trips(
        single_receipt_trips, F.floor(elapsed / MAX_TRIP_GAP.total_seconds())
    )


def merge_partial_trips(partial_trips: DataFrame) -> DataFrame:
    """Merge partial or complete trips that overlap or are at most ``MAX_TRIP_GAP`` apart."""
    window = Window.partitionBy(*SHOPPER_KEY).orderBy("trip_start")
    max_previous_end = F.max("trip_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_trip = F.col("trip_start") > max_previous_end + F.lit(MAX_TRIP_GAP)
    flagged = partial_trips.withColumn("after_pause", is_new_trip)
    numbered = flagged.withColumn("pauses", F.count_if("after_pause").over(window))
    return _aggregate_trips(numbered, F.col("pauses"))
