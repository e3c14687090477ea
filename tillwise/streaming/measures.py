"""Streaming jobs that incrementally maintain customer and group metrics.

Their tables store partial aggregates that can be merged in any order; metrics are derived on read.
Joins run inside ``foreachBatch``, where AQE can split the skewed walk-in card key. A stateful
stream-static join would send all of that key's rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators import customers, groups, purchases
from tillwise.operators.purchases import PAIR_KEY
from tillwise.sources.dataset import RetailData
from tillwise.sources.ranges import build_key_range_filter
from tillwise.sources.tables import Table
from tillwise.streaming.job import StreamJob, upsert_aggregates

_PERIOD_AGGREGATE_COLUMNS = ("line_count", "discounted_lines", "least_nonzero_discount")


def build_customer_churn_job(
    receipt_feed: DataFrame, data: RetailData, folder: str
) -> StreamJob:
    """Build a job that maintains each customer's average check, visit frequency and churn risk.

    Churn risk is computed as of the analysis date. Only customers with purchases are included.
    """

    def aggregate_receipts(receipts: DataFrame) -> DataFrame:
        return customers.aggregate_visits(
            purchases.get_customer_receipts(data.replace(receipts=receipts))
        )

    table = Table(
        data.spark,
        f"{folder}/visits",
        aggregate_receipts(receipt_feed).schema,
        ["customer_id"],
    )

    def write_batch(batch: DataFrame, tag: str) -> None:
        upsert_aggregates(
            table, aggregate_receipts(batch), customers.visit_rollup_aggs(), tag
        )

    def read_result() -> DataFrame:
        return customers.with_churn(
            customers.with_check_and_frequency(table.read()), data.analysis_time
        ).select(
            "customer_id",
            "receipt_count",
            "customer_average_check",
            "last_visit",
            "customer_frequency",
            "customer_churn_rate",
            "customer_churn_segment",
        )

    return StreamJob(receipt_feed, folder, write_batch, read_result)


def group_periods(line_feed: DataFrame, data: RetailData, folder: str) -> StreamJob:
    """Build a job that maintains purchase period, frequency and discounts per customer and group."""

    def aggregate_lines(lines: DataFrame, receipts: DataFrame) -> DataFrame:
        batch_data = purchases.restrict_to_lines(data.replace(receipts=receipts), lines)
        customer_lines = purchases.get_customer_lines(batch_data)
        return groups.aggregate_pairs(
            purchases.filter_known_groups(customer_lines), *_PERIOD_AGGREGATE_COLUMNS
        )

    table = Table(
        data.spark,
        f"{folder}/pairs",
        aggregate_lines(line_feed, data.receipts).schema,
        PAIR_KEY,
    )
    first_date_col = "first_group_purchase_date"
    last_date_col = "last_group_purchase_date"
    merge_aggs = [
        F.min(first_date_col).alias(first_date_col),
        F.max(last_date_col).alias(last_date_col),
        *purchases.tally_rollup_aggs(*_PERIOD_AGGREGATE_COLUMNS),
    ]

    def write_batch(batch: DataFrame, tag: str) -> None:
        candidate_receipts = data.receipts.filter(
            build_key_range_filter(batch, "transaction_id")
        )
        upsert_aggregates(
            table, aggregate_lines(batch, candidate_receipts), merge_aggs, tag
        )

    def read_result() -> DataFrame:
        return groups.with_periods(table.read()).select(
            *PAIR_KEY,
            first_date_col,
            last_date_col,
            "group_purchase_count",
            "group_frequency",
            groups.discount_share().alias("group_discount_share"),
            "group_minimum_discount",
        )

    return StreamJob(line_feed, folder, write_batch, read_result)
