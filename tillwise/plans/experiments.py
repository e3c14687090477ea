"""Jobs that launch campaigns with a control group, measure their effect, and backtest offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import experiments, purchases
from tillwise.operators.cross_sell import PRIMARY_STORE_LIMITS, CrossSellLimits
from tillwise.operators.offers import (
    DEFAULT_MULTIPLIER,
    DEFAULT_REWARD_LIMITS,
    RewardLimits,
)
from tillwise.sources.dataset import RetailData, inherit_missing_tables
from tillwise.sources.scratch import new_scratch_path


def launch_campaign(
    spark: SparkSession,
    data_dir: str,
    *,
    multiplier: float = DEFAULT_MULTIPLIER,
    reward_limits: RewardLimits = DEFAULT_REWARD_LIMITS,
    cross_sell_limits: CrossSellLimits = PRIMARY_STORE_LIMITS,
    holdout_one_in: int = 10,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign each eligible customer their best check or cross-sell offer and log the campaign.

    Excludes customers with an offer in the last 30 days or no contact details, and assigns one in
    ``holdout_one_in`` per segment to the control group. Writes ``send_list`` and the updated
    ``offer_log``. The output is a data directory; the next campaign must read its offer log.
    """
    data = RetailData.read(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    inherit_missing_tables(spark, output_path, data_dir)
    materialized_data = purchases.materialize_customer_receipts(data)
    best_offers = experiments.select_best_offers(
        materialized_data, multiplier, reward_limits, cross_sell_limits
    )
    return experiments.launch(
        best_offers, materialized_data, output_path, holdout_one_in, seed
    ).select(
        "customer_id",
        "offer_kind",
        "group_id",
        "offer_discount_depth",
        "status",
        "offer_id",
        "held_back",
    )


def campaign_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare treatment and control group spend in the 30 days after an offer.

    Returns one row per campaign and segment, plus a pooled row per segment with a null campaign.
    Segments are computed as of the start of the offer's month to avoid post-treatment bias.
    """
    return experiments.compute_campaign_effects(RetailData.read(spark, data_dir))


def offer_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = 12,
    multiplier: float = DEFAULT_MULTIPLIER,
    limits: RewardLimits = DEFAULT_REWARD_LIMITS,
) -> DataFrame:
    """Backtest monthly check offers, reporting targets met without an offer and their cost.

    Each month's offers are built from earlier receipts and evaluated on that month's receipts.
    """
    return experiments.backtest_offers(
        RetailData.read(spark, data_dir), months, multiplier, limits
    )
