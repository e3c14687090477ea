"""Jobs at customer or visit grain: metrics, segments and primary stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import customers, refresh
from tillwise.operators.purchases import get_customer_receipts
from tillwise.sources.catalog import publish_view
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import new_scratch_path

_CHECK_COLUMNS = ["customer_id", "customer_average_check"]
_FREQUENCY_COLUMNS = ["customer_id", "customer_frequency"]


def _aggregate_visits_for_all_customers(data: RetailData) -> DataFrame:
    return customers.add_missing_customers(
        customers.aggregate_visits(get_customer_receipts(data)), data
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average check, frequency, churn risk, segment and primary store."""
    profiles = customers.build_customer_profiles(RetailData.read(spark, data_dir))
    return publish_view(profiles, "customer_profile")


def customer_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loyalty cards of each customer who has at least one."""
    return customers.build_card_lists(RetailData.read(spark, data_dir))


def average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's mean receipt total across all their cards."""
    visits = customers.aggregate_visits(
        get_customer_receipts(RetailData.read(spark, data_dir))
    )
    return customers.with_check_and_frequency(visits).select(*_CHECK_COLUMNS)


def average_check_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers by average check: the top 10% are High, the next 25% Medium, the rest Low."""
    ranking = customers.rank_by_average_check(RetailData.read(spark, data_dir))
    return ranking.select(
        *_CHECK_COLUMNS, "avg_check_rank", "customer_average_check_segment"
    )


def average_check_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by average check in descending order; ties share a rank."""
    return average_check_segment(spark, data_dir).select(
        *_CHECK_COLUMNS, "avg_check_rank"
    )


def visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's days from first to last visit, divided by their receipt count."""
    visits = _aggregate_visits_for_all_customers(RetailData.read(spark, data_dir))
    return customers.with_check_and_frequency(visits).select(*_FREQUENCY_COLUMNS)


def visit_frequency_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by days per visit: top 10% Often, next 25% Occasionally, else Rarely."""
    ranking = customers.rank_by_frequency(RetailData.read(spark, data_dir))
    return ranking.select(
        *_FREQUENCY_COLUMNS, "frequency_rank", "customer_frequency_segment"
    )


def visit_frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by days per visit, ascending; those without a dated visit rank last."""
    return visit_frequency_segment(spark, data_dir).select(
        *_FREQUENCY_COLUMNS, "frequency_rank"
    )


def churn_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by churn rate (visits overdue): Low if <= 2, Medium if <= 5, else High."""
    data = RetailData.read(spark, data_dir)
    return customers.with_churn(
        _aggregate_visits_for_all_customers(data), data.analysis_time
    ).select(
        "customer_id",
        "customer_inactive_period",
        "customer_churn_rate",
        "customer_churn_segment",
    )


def inactive_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each customer's last visit and the analysis date."""
    return churn_segment(spark, data_dir).select(
        "customer_id", "customer_inactive_period"
    )


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's inactive period divided by their average days per visit."""
    return churn_segment(spark, data_dir).select("customer_id", "customer_churn_rate")


def customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cardholder's segment number, based on their check, frequency and churn labels."""
    data = RetailData.read(spark, data_dir)
    segments = customers.build_customer_segments(data).select(
        "customer_id", "customer_segment"
    )
    return segments.join(data.cards.select("customer_id").distinct(), "customer_id")


def store_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each customer's receipts by store and timestamp."""
    return customers.store_shares(RetailData.read(spark, data_dir))


def transaction_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's receipts from newest to oldest, including each receipt's store."""
    return customers.rank_receipts_by_recency(RetailData.read(spark, data_dir))


def primary_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store shared by each customer's last three receipts.

    Falls back to the store with the most receipts at a single timestamp, breaking ties by recency.
    """
    data = RetailData.read(spark, data_dir)
    return customers.add_missing_customers(customers.get_primary_stores(data), data)


def primary_store_by_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store shared by each buyer's last three receipts, or else their most visited."""
    return customers.get_primary_stores_by_visits(RetailData.read(spark, data_dir))


def refresh_customer_profile(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply receipt changes to stored profiles; return customers whose segment or store changed."""
    data = RetailData.read(spark, data_dir)
    target_dir = output_dir or new_scratch_path(spark)
    return refresh.find_profile_changes(
        refresh.refresh_profiles(data, target_dir).read()
    )
