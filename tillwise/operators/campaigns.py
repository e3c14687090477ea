"""Planning and measuring campaigns: budgets, control groups, win-back lists and segment sizes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.functions.times import in_lookback_window
from tillwise.operators import customers, groups, offers, purchases
from tillwise.operators.purchases import PAIR_KEY
from tillwise.schema import CHURN_LABELS
from tillwise.skew import sliced_window
from tillwise.skew.keyed import top_n_per_key, union_by_name
from tillwise.skew.sliced_window import SlicedWindow
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_single_row_df

SCENARIO_KEY = ["churn_limit", "margin_share"]


def build_budget_grid(
    data: RetailData,
    churn_limits: Sequence[int],
    margin_shares: Sequence[int],
    discount_share_limit: float,
    lookback_days: float,
) -> DataFrame:
    """Estimate reward reach and cost for every combination of churn limit and margin share.

    Assumes each reward applies to the amount the customer spent on its product group in the last
    ``lookback_days``. Customer-group metrics are computed once for all scenarios.
    """
    is_recent = in_lookback_window(
        F.col("transaction_datetime"), data.analysis_time, lookback_days
    )
    metrics = groups.pair_metrics(
        data, base=money.total(F.when(is_recent, F.col("group_summ")))
    )
    grid = [
        F.struct(*map(F.lit, limits)) for limits in product(churn_limits, margin_shares)
    ]
    scenarios = F.inline(
        F.array(*grid).cast("array<struct<churn_limit:long,margin_share:long>>")
    )
    eligible_offers = (
        offers.with_discount_depth(metrics)
        .filter(offers.is_eligible(max(churn_limits), discount_share_limit))
        .select("*", scenarios)
        .filter(F.col("group_churn_rate") <= F.col("churn_limit"))
        .filter(offers.fits_list_margin(F.col("margin_share")))
    )
    rewards = top_n_per_key(
        eligible_offers, ["customer_id", *SCENARIO_KEY], groups.affinity_order()
    )
    depth = F.col("offer_discount_depth")
    return (
        union_by_name([rewards, create_single_row_df(data.spark, scenarios)])
        .groupBy(*SCENARIO_KEY)
        .agg(
            F.count(depth).alias("offers"),
            F.avg(depth).alias("mean_depth"),
            money.total("base").cast("double").alias("base_summ"),
            money.or_zero(F.sum(F.col("base") * depth / 100)).alias("discount_cost"),
        )
    )


def assign_control_group(offers_df: DataFrame, one_in_n: int, seed: int) -> DataFrame:
    """Add ``segment_offers`` and flag ``1 / one_in_n`` of each segment's offers as ``in_control``.

    Sampling uses a hash of the seed and customer ID, so it is independent of row order. Taking the
    lowest hashes, rather than those below a threshold, gives an exact sample size per segment.
    """
    hashed = materialize(
        offers_df.withColumn("lot", F.xxhash64(F.lit(seed), "customer_id"))
    )
    ranked = SlicedWindow.fit(
        hashed, ["customer_segment"], ["lot", "customer_id"]
    ).apply(
        hashed,
        place=sliced_window.row_number(),
        segment_offers=sliced_window.partition_aggregate(F.sum, F.lit(1)),
    )
    in_control = F.col("place") <= F.round(F.col("segment_offers") / one_in_n)
    return ranked.withColumn("in_control", in_control).drop("lot", "place")


def find_lapsed_groups(
    data: RetailData, churn_threshold: float, min_receipts: int
) -> DataFrame:
    """Return product groups that low-churn-risk customers stopped buying, ranked by past margin."""
    as_of = data.analysis_time
    visits = customers.with_churn(
        customers.aggregate_visits(purchases.get_customer_receipts(data)), as_of
    )
    active = visits.filter(F.col("customer_churn_segment") == CHURN_LABELS[0])
    history = purchases.aggregate_purchases(
        data.narrow(active.select("customer_id"), "cards"), priced=True
    )
    pairs = (
        purchases.filter_known_groups(history)
        .groupBy(*PAIR_KEY)
        .agg(
            *groups.purchase_date_aggs(),
            *purchases.tally_rollup_aggs("line_count"),
            F.count("*").alias("receipt_count"),
            money.or_zero(F.sum("margin")).alias("past_margin"),
        )
    )
    lapsed = groups.with_group_churn(pairs, as_of).filter(
        (F.col("group_churn_rate") > churn_threshold)
        & (F.col("receipt_count") >= min_receipts)
    )
    return lapsed.select(
        *PAIR_KEY,
        "receipt_count",
        "group_churn_rate",
        F.col("past_margin").cast("double"),
        groups.rank_within_customer(F.desc("past_margin"), F.asc("group_id")).alias(
            "priority"
        ),
    )


def summarize_segments(data: RetailData, limits: offers.RewardLimits) -> DataFrame:
    """Aggregate customer count, revenue, margin and average-check offer count by segment."""
    history = purchases.build_receipt_history(data, priced=True)
    history = history.drop("group_cost", "group_summ", "least_nonzero_discount")
    metrics = offers.with_discount_depth(
        groups.pair_metrics(data, history, margin=F.sum("margin"))
    )
    affinity_rank = groups.rank_within_customer(*groups.affinity_order())
    reward_rank = F.when(offers.qualifies_for_reward(limits), affinity_rank)
    per_customer = (
        metrics.withColumn("reward_place", reward_rank)
        .groupBy("customer_id")
        .agg(
            F.sum("summ_paid").alias("summ_paid"),
            F.sum("margin").alias("margin"),
            F.min_by("group_id", "reward_place").alias("group_id"),
        )
        .join(data.sku_groups, "group_id", "left")
    )
    return (
        customers.build_customer_segments(data)
        .join(per_customer, "customer_id", "left")
        .groupBy("customer_segment")
        .agg(
            F.count("*").alias("customer_count"),
            money.or_zero(F.sum("receipt_count")).alias("receipt_count"),
            *[
                money.or_zero(F.sum(name)).cast("double").alias(name)
                for name in ("receipts_summ", "summ_paid", "margin")
            ],
            F.count("group_name").alias("offer_count"),
            F.avg("customer_churn_rate").alias("mean_churn_rate"),
        )
    )
