"""Jobs that compute periods, affinity, churn, stability and margin per customer and group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import groups, purchases
from tillwise.operators.purchases import PAIR_KEY, filter_known_groups
from tillwise.sources.catalog import publish_view
from tillwise.sources.dataset import RetailData


def _load_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return groups.aggregate_pairs(
        filter_known_groups(
            purchases.get_customer_lines(RetailData.read(spark, data_dir))
        )
    )


def group_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the purchase period, frequency and minimum discount per customer and group."""
    return publish_view(
        groups.group_periods(RetailData.read(spark, data_dir)), "group_periods"
    )


def min_nonzero_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum non-zero discount rate per customer and group; surcharges are negative."""
    periods = groups.with_periods(_load_pair_totals(spark, data_dir))
    return periods.select(*PAIR_KEY, "group_minimum_discount")


def groups_report(
    spark: SparkSession,
    data_dir: str,
    *,
    method: int = groups.MARGIN_BY_PERIOD,
    months: int = 0,
    days: float | None = None,
    count: int = 100,
) -> DataFrame:
    """Publish affinity, churn, stability, margin and discount usage per customer and group.

    Method 1 computes the margin over the calendar ``months`` and ``days`` up to the analysis date,
    defaulting to 5000 days if neither is given. Method 2 uses the latest ``count - 1`` history rows
    chain-wide. Any other method reports a margin of 0.
    """
    if days is None:
        days = 0 if months else 5000
    report = groups.groups_report(
        RetailData.read(spark, data_dir), method, days, months, count
    )
    return publish_view(report, "groups_report")


def groups_report_recent(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """Publish the groups report with margins computed from the latest purchases chain-wide."""
    return groups_report(
        spark, data_dir, method=groups.MARGIN_BY_RECENT_ROWS, count=count
    )


def ranked_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's product groups ranked by affinity, with offer selection metrics."""
    metrics = groups.pair_metrics(RetailData.read(spark, data_dir))
    return publish_view(groups.rank_groups(metrics), "ranked_groups")


def group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return affinity, churn, stability and discount usage per customer and group, unranked."""
    return ranked_groups(spark, data_dir).drop("average_margin", "group_rank")


def group_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's share of a customer's purchases during its purchase period."""
    return groups.compute_group_affinities(RetailData.read(spark, data_dir))


def group_span_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all of a customer's history rows between their first and last purchase of a group."""
    return group_affinity(spark, data_dir).select(*PAIR_KEY, "total_transactions")


def group_affinity_by_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute affinity and frequency from receipts, not lines, to give a true share of visits."""
    return groups.compute_group_affinities_by_receipt(RetailData.read(spark, data_dir))


def group_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate (how overdue the next purchase is) per customer and group."""
    data = RetailData.read(spark, data_dir)
    churn = groups.with_group_churn(
        groups.aggregate_padded_pairs(data), data.analysis_time
    )
    return churn.select(*PAIR_KEY, "days_since_purchase", "group_churn_rate")


def group_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days since the last purchase per customer and group, as of the analysis date.

    The value is negative if the purchase is after the analysis date.
    """
    return group_churn(spark, data_dir).drop("group_churn_rate")


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intervals between a group's purchases and their deviation from the usual interval."""
    return groups.purchase_intervals(RetailData.read(spark, data_dir))


def interval_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relative deviation of the interval following each purchase of a known group."""
    intervals = filter_known_groups(purchase_intervals(spark, data_dir))
    return intervals.select(*PAIR_KEY, "transaction_id", "interval_deviations")


def group_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase stability per customer and group; lower values mean more regular buying."""
    return groups.compute_group_stabilities(RetailData.read(spark, data_dir))


def group_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount frequency and depth per customer and group."""
    return groups.with_discount_usage(_load_pair_totals(spark, data_dir)).select(
        *PAIR_KEY,
        "group_discount_share",
        "group_minimum_discount",
        "mean_paid_ratio",
        "weighted_paid_ratio",
    )


def group_discount_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of lines that are discounted per customer and group."""
    return group_discounts(spark, data_dir).select(*PAIR_KEY, "group_discount_share")


def group_min_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum positive discount rate per customer and group, which sets offer depth."""
    return group_discounts(spark, data_dir).select(*PAIR_KEY, "group_minimum_discount")


def group_mean_paid_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean paid-to-list ratio of discounted lines per customer and group."""
    return group_discounts(spark, data_dir).select(*PAIR_KEY, "mean_paid_ratio")


def group_weighted_paid_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total paid over total list amount for discounted lines per customer and group."""
    return group_discounts(spark, data_dir).select(*PAIR_KEY, "weighted_paid_ratio")


def line_paid_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discounted line with its customer's paid ratio on discounts in that group."""
    return groups.compute_line_paid_ratios(RetailData.read(spark, data_dir))


def group_margin_period(
    spark: SparkSession, data_dir: str, *, days: float = 365
) -> DataFrame:
    """Compute margin per customer and group over the ``days`` up to the analysis date."""
    data = RetailData.read(spark, data_dir)
    history = filter_known_groups(purchases.aggregate_purchases(data, priced=True))
    return history.groupBy(*PAIR_KEY).agg(
        groups.period_margin(data, days).alias("group_margin")
    )


def group_margin_recent(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """Compute margin per customer and group over the chain's latest ``count - 1`` history rows."""
    pairs = _load_pair_totals(spark, data_dir).select(*PAIR_KEY)
    return groups.with_recent_margin(pairs, RetailData.read(spark, data_dir), count)


def group_margin_last_receipts(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Compute margin per customer and group over each customer's latest ``count`` receipts."""
    return groups.compute_last_receipts_margins(RetailData.read(spark, data_dir), count)
