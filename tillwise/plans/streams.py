"""Streaming jobs that process all available files in the data directory and then stop.

Rerun a job with the same ``output_dir`` to process only the files added since the last run.
``files_per_batch`` limits the micro-batch size. To run a job continuously, call ``start`` on the
``StreamJob`` that it builds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.offers import (
    DEFAULT_MULTIPLIER,
    DEFAULT_REWARD_LIMITS,
    RewardLimits,
)
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import new_scratch_path
from tillwise.streaming import history, intake, measures, takings, visits
from tillwise.streaming.job import read_table_stream


def stream_import_receipts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest raw receipt records, quarantine invalid ones and deduplicate new receipts."""
    data = RetailData.read(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    records_df = read_table_stream(spark, data_dir, "import_records", files_per_batch)
    return intake.new_receipts(records_df, data, output_path).catch_up()


def stream_receipt_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate the receipt change feed and maintain the latest state of each changed receipt."""
    data = RetailData.read(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    changes_df = read_table_stream(spark, data_dir, "receipt_changes", files_per_batch)
    return intake.build_receipt_changes_job(changes_df, data, output_path).catch_up()


def stream_store_daily_takings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily receipt count, revenue and average check per store.

    Handles duplicate and late-arriving events.
    """
    data = RetailData.read(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    changes_df = read_table_stream(spark, data_dir, "receipt_changes", files_per_batch)
    return takings.build_daily_store_sales_job(changes_df, data, output_path).catch_up()


def stream_segment_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track average check per customer segment over a 7-day sliding window of the change feed."""
    data = RetailData.read(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    changes_df = read_table_stream(spark, data_dir, "receipt_changes", files_per_batch)
    return takings.segment_weeks(changes_df, data, output_path).catch_up()


def stream_customer_churn(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each customer's average check, visit frequency and churn risk as receipts arrive."""
    data = RetailData.read(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    receipts_df = read_table_stream(spark, data_dir, "receipts", files_per_batch)
    return measures.build_customer_churn_job(receipts_df, data, output_path).catch_up()


def stream_group_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update purchase periods and discount usage per customer and product group as lines arrive."""
    data = RetailData.read(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    lines_df = read_table_stream(spark, data_dir, "receipt_lines", files_per_batch)
    return measures.group_periods(lines_df, data, output_path).catch_up()


def stream_purchase_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Build purchase history from the receipt and line streams, regardless of arrival order."""
    data = RetailData.read(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    receipts_df = read_table_stream(spark, data_dir, "receipts", files_per_batch)
    lines_df = read_table_stream(spark, data_dir, "receipt_lines", files_per_batch)
    return history.purchase_history(receipts_df, lines_df, data, output_path).catch_up()


def stream_shopping_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize receipts into shopping trips so that split payments count as one visit."""
    receipts_df = read_table_stream(spark, data_dir, "receipts", files_per_batch)
    return visits.build_shopping_trips_job(
        receipts_df, output_dir or new_scratch_path(spark)
    ).catch_up()


def stream_offer_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    multiplier: float = DEFAULT_MULTIPLIER,
    limits: RewardLimits = DEFAULT_REWARD_LIMITS,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match incoming receipts to each customer's active offer and compute the discount due."""
    data = RetailData.read(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    receipts_df = read_table_stream(spark, data_dir, "receipts", files_per_batch)
    return visits.offer_hits(
        receipts_df, data, output_path, multiplier, limits
    ).catch_up()
