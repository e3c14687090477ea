"""Streaming jobs for daily revenue per store and weekly average check per customer segment.

Both count only insert events from the till change feed. Duplicate events can arrive arbitrarily
late, so all change ids seen so far are kept in the state store for deduplication.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions import money
from tillwise.operators import customers
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Table
from tillwise.streaming.job import StreamJob, upsert_aggregates

WINDOW_DAYS = 7
MAX_LOGGING_DELAY = timedelta(hours=48)


def _extract_sales(change_feed: DataFrame) -> DataFrame:
    inserts = change_feed.filter(F.col("change_kind") == "insert")
    valid_inserts = inserts.dropna(subset=["transaction_summ", "transaction_datetime"])
    return valid_inserts.dropDuplicates(["change_id"]).withColumn(
        "sale_date", F.col("transaction_datetime").cast("date")
    )


def _sales_aggregations() -> list[Column]:
    return [
        F.count("*").alias("receipt_count"),
        money.total("transaction_summ").alias("takings"),
    ]


def _average_check_column() -> Column:
    return money.ratio(F.col("takings"), F.col("receipt_count")).alias("average_check")


def build_daily_store_sales_job(
    change_feed: DataFrame, data: RetailData, folder: str
) -> StreamJob:
    """Build a job that maintains daily receipt count, revenue and average check per known store."""
    key = ["transaction_store_id", "sale_date"]
    totals = _extract_sales(change_feed).groupBy(*key).agg(*_sales_aggregations())
    daily_sales = totals.select("*", _average_check_column())
    table = Table(data.spark, f"{folder}/daily_takings", daily_sales.schema, key)
    stores = data.store_prices.select("transaction_store_id").distinct()

    def write_batch(batch: DataFrame, tag: str) -> None:
        # The batch must be computed even if it was written before, or Spark won't commit its state.
        table.upsert(materialize(batch).join(stores, "transaction_store_id"), tag)

    return StreamJob(daily_sales, folder, write_batch, table.read, output_mode="update")


def segment_weeks(change_feed: DataFrame, data: RetailData, folder: str) -> StreamJob:
    """Build a job that maintains each segment's average check over 7-day sliding windows.

    A window starts every midnight. Segments are fixed when the job first starts. Sales logged more
    than two days after their event time are routed to the ``too_late`` table instead.
    """
    card_segments = Table(data.spark, f"{folder}/card_segments")
    if not card_segments.current():
        segments = data.cards.join(
            customers.build_customer_segments(data), "customer_id"
        )
        card_segments.replace(segments.select("customer_card_id", "customer_segment"))
    key = ["window_start", "customer_segment"]
    schema = StructType.fromDDL(
        "window_start date, customer_segment long, receipt_count long, takings decimal(38,13)"
    )
    weekly_table = Table(data.spark, f"{folder}/segment_weeks", schema, key)
    late_sales_table = Table(data.spark, f"{folder}/too_late")
    is_late = F.col("changed_at") > F.col("transaction_datetime") + F.lit(
        MAX_LOGGING_DELAY
    )
    merge_aggs = [F.sum(name).alias(name) for name in ("receipt_count", "takings")]

    def write_batch(batch: DataFrame, tag: str) -> None:
        sales = materialize(batch)
        late_sales_table.append(sales.filter(is_late), tag)
        window_starts = F.array(
            *[F.date_sub("sale_date", days) for days in range(WINDOW_DAYS)]
        )
        # AQE is disabled in a stateful stream's session. Starting from the static table runs the
        # join in the caller's session, where AQE can split a skewed card key.
        increments = (
            card_segments.read()
            .join(sales.filter(~is_late), "customer_card_id")
            .groupBy("sale_date", "customer_segment")
            .agg(*_sales_aggregations())
            .withColumn("window_start", F.explode(window_starts))
            .groupBy(*key)
            .agg(*merge_aggs)
        )
        upsert_aggregates(weekly_table, increments, merge_aggs, tag)

    def read_result() -> DataFrame:
        return weekly_table.read().select(
            *key, "receipt_count", _average_check_column()
        )

    return StreamJob(_extract_sales(change_feed), folder, write_batch, read_result)
