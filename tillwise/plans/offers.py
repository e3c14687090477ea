"""Jobs that build offers to increase average check or visit frequency, and plan campaigns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import campaigns, customers, groups, offers, purchases
from tillwise.operators.offers import (
    DEFAULT_MULTIPLIER,
    DEFAULT_PERIOD,
    DEFAULT_REWARD_LIMITS,
    RewardLimits,
)
from tillwise.operators.purchases import PAIR_KEY
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize, new_scratch_path
from tillwise.sources.tables import Table


def reward_group(
    spark: SparkSession, data_dir: str, *, limits: RewardLimits = DEFAULT_REWARD_LIMITS
) -> DataFrame:
    """Select the reward product group and discount depth for each customer."""
    metrics = groups.pair_metrics(RetailData.read(spark, data_dir))
    return offers.rewards(metrics, limits).select(*PAIR_KEY, "offer_discount_depth")


def reward_group_by_cost(
    spark: SparkSession, data_dir: str, *, limits: RewardLimits = DEFAULT_REWARD_LIMITS
) -> DataFrame:
    """Select rewards whose discount is within the allowed share of the actual margin over cost."""
    rewards = offers.select_rewards_by_cost(RetailData.read(spark, data_dir), limits)
    return rewards.select(*PAIR_KEY, "margin_rate", "offer_discount_depth")


def period_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[str | None] = (DEFAULT_PERIOD, "01.02.2025 31.12.2030", None),
) -> DataFrame:
    """Clip offer periods to the receipts' date range; a ``None`` period yields the full range."""
    return offers.clip_periods_to_receipts(
        RetailData.read(spark, data_dir).receipts, periods
    )


def _build_targets_report(history: DataFrame, multiplier: float) -> DataFrame:
    targets = offers.compute_check_targets(history, multiplier)
    return targets.select("customer_id", F.col("required_check_measure").cast("double"))


def check_target_period(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str | None = DEFAULT_PERIOD,
    multiplier: float = DEFAULT_MULTIPLIER,
) -> DataFrame:
    """Compute every customer's spend target from full history; ``period`` is only validated."""
    offers.parse_period(period)
    data = RetailData.read(spark, data_dir)
    targets = _build_targets_report(purchases.aggregate_purchases(data), multiplier)
    return customers.add_missing_customers(targets, data)


def check_target_recent(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 100,
    multiplier: float = DEFAULT_MULTIPLIER,
) -> DataFrame:
    """Compute spend targets for customers in the latest ``count`` history rows chain-wide."""
    latest_history = offers.get_latest_history(RetailData.read(spark, data_dir), count)
    return _build_targets_report(latest_history, multiplier)


def check_offer_period(
    spark: SparkSession,
    data_dir: str,
    *,
    method: int = offers.TARGET_BY_PERIOD,
    period: str | None = DEFAULT_PERIOD,
    multiplier: float = DEFAULT_MULTIPLIER,
    limits: RewardLimits = DEFAULT_REWARD_LIMITS,
) -> DataFrame:
    """Build personalized offers (spend target, reward group, discount) using the period method.

    ``period`` is validated but not applied; use ``check_offer_within_period`` to filter by it.
    """
    if method != offers.TARGET_BY_PERIOD:
        raise ValueError(
            f"a period goes with method {offers.TARGET_BY_PERIOD}, not {method}"
        )
    offers.parse_period(period)
    data = RetailData.read(spark, data_dir)
    metrics = offers.compute_reward_metrics(data, "group_summ")
    return offers.select_offer_columns(
        offers.build_full_history_offers(data, metrics, multiplier, limits)
    )


def check_offer_recent(
    spark: SparkSession,
    data_dir: str,
    *,
    method: int = offers.TARGET_BY_RECENT_ROWS,
    count: int = 100,
    multiplier: float = DEFAULT_MULTIPLIER,
    limits: RewardLimits = DEFAULT_REWARD_LIMITS,
) -> DataFrame:
    """Build personalized offers with targets from the latest ``count`` history rows chain-wide."""
    if method != offers.TARGET_BY_RECENT_ROWS:
        raise ValueError(
            f"a count goes with method {offers.TARGET_BY_RECENT_ROWS}, not {method}"
        )
    data = RetailData.read(spark, data_dir)
    return offers.select_offer_columns(
        offers.build_latest_history_offers(data, None, count, multiplier, limits)
    )


def check_offer_within_period(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str | None = DEFAULT_PERIOD,
    multiplier: float = DEFAULT_MULTIPLIER,
    limits: RewardLimits = DEFAULT_REWARD_LIMITS,
) -> DataFrame:
    """Build personalized offers with targets based only on purchases within ``period``."""
    offers_df = offers.build_period_offers(
        RetailData.read(spark, data_dir), period, multiplier, limits
    )
    return offers.select_offer_columns(offers_df)


def check_offer_last_receipts(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    multiplier: float = DEFAULT_MULTIPLIER,
    limits: RewardLimits = DEFAULT_REWARD_LIMITS,
) -> DataFrame:
    """Build personalized offers with targets from each customer's latest ``count`` receipts."""
    data = RetailData.read(spark, data_dir)
    offers_df = offers.build_last_receipts_offers(
        data, offers.compute_reward_metrics(data), count, multiplier, limits
    )
    return offers.select_offer_columns(offers_df, "receipts_used")


def visit_offer(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    added_visits: int = 1,
    limits: RewardLimits = DEFAULT_REWARD_LIMITS,
) -> DataFrame:
    """Build personalized visit frequency offers (visit target, reward group, discount)."""
    data = RetailData.read(spark, data_dir)
    offers_df = offers.build_visit_offers(
        data, groups.pair_metrics(data), days, added_visits, limits
    )
    return offers_df.select(
        "customer_id",
        "usual_visits",
        "required_visits",
        "group_name",
        "offer_discount_depth",
    )


def offer_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    churn_limits: Sequence[int] = (1, 2, 3, 5),
    margin_shares: Sequence[int] = (10, 20, 30, 50),
    discount_share: float = DEFAULT_REWARD_LIMITS.discount_share,
    baseline_days: float = 90,
) -> DataFrame:
    """Estimate a reward campaign's reach and discount cost over a grid of limits."""
    data = RetailData.read(spark, data_dir)
    return campaigns.build_budget_grid(
        data, churn_limits, margin_shares, discount_share, baseline_days
    )


def offer_control_group(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_one_in: int = 10,
    seed: int = 0,
    multiplier: float = DEFAULT_MULTIPLIER,
    limits: RewardLimits = DEFAULT_REWARD_LIMITS,
    output_dir: str | None = None,
) -> DataFrame:
    """Hold out a random control group per segment (10% by default) to measure the offers' effect.

    Writes the ``offers_to_send`` and ``control_group`` tables.
    """
    output_path = output_dir or new_scratch_path(spark)
    segments = customers.build_customer_segments(RetailData.read(spark, data_dir))
    offers_df = check_offer_period(
        spark, data_dir, multiplier=multiplier, limits=limits
    ).join(segments.select("customer_id", "customer_segment"), "customer_id")
    assignments = materialize(
        campaigns.assign_control_group(offers_df, holdout_one_in, seed)
    )
    Table(spark, f"{output_path}/offers_to_send").replace(
        assignments.filter("NOT in_control")
    )
    Table(spark, f"{output_path}/control_group").replace(
        assignments.filter("in_control")
    )
    return assignments.select(
        "customer_id", "customer_segment", "segment_offers", "in_control"
    )


def win_back_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    churn_threshold: float = 5,
    min_receipts: int = 3,
) -> DataFrame:
    """Find product groups that active customers have stopped buying, most profitable first."""
    return campaigns.find_lapsed_groups(
        RetailData.read(spark, data_dir), churn_threshold, min_receipts
    )


def segment_summary(
    spark: SparkSession, data_dir: str, *, limits: RewardLimits = DEFAULT_REWARD_LIMITS
) -> DataFrame:
    """Summarize customer count, revenue, margin and offer count per customer segment."""
    return campaigns.summarize_segments(RetailData.read(spark, data_dir), limits)
