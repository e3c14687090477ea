"""Build offers that reward meeting a spend or visit target with a discount on one product group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.functions.times import SECONDS_PER_DAY, seconds_between
from tillwise.operators import customers, groups, purchases
from tillwise.skew.keyed import top_n_per_key
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize

TARGET_BY_PERIOD = 1
TARGET_BY_RECENT_ROWS = 2


@dataclass(frozen=True)
class RewardLimits:
    """Thresholds that a customer-group pair must meet to qualify as a reward.

    ``churn`` and ``discount_share`` are upper limits on a pair's churn rate and on its fraction of
    discounted lines. ``margin_share`` is the percentage of the margin available for the discount.
    """

    churn: float
    discount_share: float
    margin_share: float


# Campaign defaults: the period, the target multiplier on mean spend, and the reward limits.
DEFAULT_PERIOD = "01.01.2023 30.06.2025"
DEFAULT_MULTIPLIER = 1.15
DEFAULT_REWARD_LIMITS = RewardLimits(churn=1, discount_share=50, margin_share=20)


def parse_period(period: str | None) -> tuple[date | None, date | None]:
    """Parse two space-separated ``DD.MM.YYYY`` dates; ``None`` leaves both ends unbounded."""
    if period is None:
        return None, None
    try:
        start, end = (
            datetime.strptime(part, "%d.%m.%Y").date() for part in period.split(" ")
        )
    except ValueError:
        raise ValueError(
            f"a period reads like '01.01.2025 30.06.2025', not {period!r}"
        ) from None
    return start, end


def clip_periods_to_receipts(
    receipts: DataFrame, periods: Sequence[str | None]
) -> DataFrame:
    """Clip each period to the date range of the receipts."""
    date_range = receipts.agg(
        F.min("transaction_datetime").cast("date").alias("first_date"),
        F.max("transaction_datetime").cast("date").alias("last_date"),
    )

    def clip_period(period: str | None) -> Column:
        start, end = parse_period(period)
        return F.struct(
            F.lit(period).cast("string").alias("period_text"),
            F.greatest(F.lit(start), "first_date").alias("start_date"),
            F.least(F.lit(end), "last_date").alias("end_date"),
        )

    return date_range.select(F.inline(F.array(*map(clip_period, periods))))


def compute_reward_metrics(data: RetailData, *extra_tallies: str) -> DataFrame:
    """Compute :func:`~groups.pair_metrics` from only the reward tallies and ``extra_tallies``.

    Spark cannot prune columns from a history that is materialized for a skewed customer, and every
    unused tally would widen the hash tables that aggregate the lines.
    """
    tally_columns = [
        "line_count",
        "paid_over_list",
        "discounted_lines",
        "least_positive_discount",
        *extra_tallies,
    ]
    history = purchases.build_receipt_history(data).select(
        *purchases.RECEIPT_KEY, "group_id", *tally_columns
    )
    return groups.pair_metrics(data, history)


def with_discount_depth(metrics: DataFrame) -> DataFrame:
    """Add the discount to offer: the pair's smallest positive discount, rounded up to a step."""
    depth = money.discount_depth(F.col("least_positive_discount"))
    return metrics.withColumn("offer_discount_depth", depth.cast("double"))


def is_eligible(churn_limit: float, discount_share_limit: float) -> Column:
    """Check that a pair has a discount depth and is within the churn and discount share limits."""
    return (
        F.col("offer_discount_depth").isNotNull()
        & (F.col("group_churn_rate") <= churn_limit)
        & (F.col("group_discount_share") <= discount_share_limit)
    )


def fits_list_margin(margin_share: Column | float) -> Column:
    """Check that ``margin_share * margin >= depth * margin`` for a pair's margin over list price.

    The margin appears on both sides, so only its sign matters: a negative margin, the usual case,
    requires a depth of at least ``margin_share``, a positive one at most that, and 0 allows any.
    """
    return (
        F.signum(groups.paid_over_list())
        * (margin_share - F.col("offer_discount_depth"))
        >= 0
    )


def qualifies_for_reward(limits: RewardLimits) -> Column:
    """Check that a pair meets both the eligibility and margin conditions for a reward."""
    return is_eligible(limits.churn, limits.discount_share) & fits_list_margin(
        limits.margin_share
    )


def _select_top_affinity_pair(pairs: DataFrame, *extra_keys: str) -> DataFrame:
    return top_n_per_key(pairs, ["customer_id", *extra_keys], groups.affinity_order())


def rewards(metrics: DataFrame, limits: RewardLimits, *extra_keys: str) -> DataFrame:
    """Return each customer's qualifying pair with the highest affinity."""
    return _select_top_affinity_pair(
        with_discount_depth(metrics).filter(qualifies_for_reward(limits)), *extra_keys
    )


def select_rewards_by_cost(data: RetailData, limits: RewardLimits) -> DataFrame:
    """Select pairs like :func:`rewards`, requiring a depth within a share of the margin over cost."""
    cost, cost_remainder = money.exact_cost_parts()
    cost_aggs = [F.sum(cost).alias("cost"), F.sum(cost_remainder).alias("cost_rest")]
    # Lower-precision operands let differences and products keep their full scale.
    operand_type = "decimal(28,13)"
    history = purchases.build_receipt_history(data, *cost_aggs, priced=True)
    metrics = groups.pair_metrics(
        data,
        history.drop(
            "group_cost", "margin", "paid_over_list", "least_nonzero_discount"
        ),
        earned=F.sum(
            F.col("summ_paid").cast(operand_type) - F.col("cost").cast(operand_type)
        ),
        cost_rest=F.sum("cost_rest"),
        costed_summ=F.sum(F.when(F.col("cost").isNotNull(), F.col("group_summ"))),
    )
    profit = F.col("earned").cast(operand_type)
    list_amount = F.col("costed_summ").cast(operand_type)
    margin_share = money.decimal_literal(limits.margin_share)
    surplus = (
        margin_share * profit
        - F.col("offer_discount_depth").try_cast("decimal(6,0)") * list_amount
    )
    is_affordable = (list_amount > 0) & money.covers_remainder(
        surplus, margin_share, F.col("cost_rest")
    )
    eligible = with_discount_depth(metrics).filter(
        is_eligible(limits.churn, limits.discount_share)
    )
    reward_pairs = _select_top_affinity_pair(eligible.filter(is_affordable))
    margin = profit.cast("double") - F.col("cost_rest").cast("double") * 1e-26
    return reward_pairs.withColumn("margin_rate", money.ratio(margin, list_amount))


def _target_amount(total: Column, count: Column, multiplier: float) -> Column:
    """Return the mean times ``multiplier``, as a decimal for exact comparison with receipts."""
    scaled = (total.cast("decimal(30,13)") * money.decimal_literal(multiplier)).cast(
        "decimal(34,17)"
    )
    return F.try_divide(scaled, count).alias("required_check_measure")


def compute_check_targets(history: DataFrame, multiplier: float) -> DataFrame:
    """Compute each customer's target: a multiple of the mean list amount per receipt and group."""
    target = _target_amount(F.sum("group_summ"), F.count("group_summ"), multiplier)
    return history.groupBy("customer_id").agg(target)


def get_latest_history(data: RetailData, count: int) -> DataFrame:
    """Return the latest ``count`` history rows chain-wide; undated and padding rows sort first.

    Every receipt has at least one row, so lines are only needed for the latest ``count`` receipts.
    """
    newest_first = [
        F.desc_nulls_first("transaction_datetime"),
        F.desc_nulls_last("transaction_id"),
    ]
    latest_receipts = (
        purchases.get_customer_receipts(data).orderBy(*newest_first).limit(count)
    )
    history = purchases.build_receipt_history(
        purchases.restrict_to_receipts(data, latest_receipts)
    )
    padded = purchases.with_idle_holders(history, data)
    return padded.orderBy(
        *newest_first, F.asc_nulls_last("group_id"), "customer_id"
    ).limit(count)


def with_group_name(offers: DataFrame, data: RetailData) -> DataFrame:
    """Add the reward group's name, dropping offers whose group is not in ``sku_groups``."""
    return offers.join(data.sku_groups, "group_id")


def select_offer_columns(offers: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the output columns from offers that already have a ``group_name``."""
    return offers.select(
        "customer_id",
        *extra_columns,
        F.col("required_check_measure").cast("double"),
        "group_name",
        "offer_discount_depth",
    )


def _build_offers_from_pair_totals(
    data: RetailData,
    metrics: DataFrame,
    multiplier: float,
    limits: RewardLimits,
    *extra_keys: str,
) -> DataFrame:
    """Build offers with targets aggregated from each pair's ``target_summ`` and ``target_rows``.

    The target comes from the same rows as the reward, so the history is read once.
    """
    customer_window = Window.partitionBy("customer_id", *extra_keys)
    total_amount, row_count = (
        F.sum(name).over(customer_window) for name in ("target_summ", "target_rows")
    )
    metrics_with_targets = metrics.select(
        "*", _target_amount(total_amount, row_count, multiplier)
    )
    reward_pairs = rewards(metrics_with_targets, limits, *extra_keys)
    return with_group_name(reward_pairs.dropna(subset="required_check_measure"), data)


def build_full_history_offers(
    data: RetailData,
    metrics: DataFrame,
    multiplier: float,
    limits: RewardLimits,
    *extra_keys: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Build offers with targets from the full history, one per customer and ``extra_keys`` value.

    Given the materialized ``history`` behind the metrics, targets and rewards are each reduced to
    one row per customer before the shuffle, and the metrics don't need to carry the list amounts.
    """
    if history is not None:
        target = _target_amount(F.sum("group_summ"), F.count("line_count"), multiplier)
        targets = history.groupBy("customer_id", *extra_keys).agg(target)
        targets = targets.dropna(subset="required_check_measure")
        return _build_offers_from_targets(targets, data, metrics, limits, *extra_keys)
    totals = {"target_summ": F.col("group_summ"), "target_rows": F.col("receipt_count")}
    return _build_offers_from_pair_totals(
        data, metrics.withColumns(totals), multiplier, limits, *extra_keys
    )


def build_period_offers(
    data: RetailData, period: str | None, multiplier: float, limits: RewardLimits
) -> DataFrame:
    """Build offers with targets from the purchases in a period, inclusive of both end dates."""
    purchase_date = F.col("transaction_datetime").cast("date")
    in_period = (
        purchase_date.isNotNull()
        if period is None
        else purchase_date.between(*parse_period(period))
    )
    period_amount = F.when(in_period, F.col("group_summ"))
    metrics = groups.pair_metrics(
        data, target_summ=F.sum(period_amount), target_rows=F.count(period_amount)
    )
    return _build_offers_from_pair_totals(data, metrics, multiplier, limits)


def _build_offers_from_targets(
    targets: DataFrame,
    data: RetailData,
    metrics: DataFrame,
    limits: RewardLimits,
    *extra_keys: str,
) -> DataFrame:
    reward_pairs = rewards(metrics, limits, *extra_keys)
    return with_group_name(
        reward_pairs.join(targets, ["customer_id", *extra_keys]), data
    )


def build_latest_history_offers(
    data: RetailData,
    metrics: DataFrame | None,
    count: int,
    multiplier: float,
    limits: RewardLimits,
) -> DataFrame:
    """Build offers for the customers in :func:`get_latest_history`, with targets from those rows.

    If ``metrics`` is ``None``, metrics are computed from only those customers' purchases.
    """
    targets = compute_check_targets(get_latest_history(data, count), multiplier)
    if metrics is None:
        targets = materialize(targets)
        metrics = groups.pair_metrics(purchases.restrict_to_customers(data, targets))
    return _build_offers_from_targets(targets, data, metrics, limits)


def build_last_receipts_offers(
    data: RetailData,
    metrics: DataFrame,
    count: int,
    multiplier: float,
    limits: RewardLimits,
) -> DataFrame:
    """Build offers with a per-receipt target from each customer's latest ``count`` receipts."""
    targets = (
        purchases.get_latest_receipts(data, count)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("receipts_used"),
            _target_amount(F.sum("transaction_summ"), F.count("*"), multiplier),
        )
    )
    return _build_offers_from_targets(targets, data, metrics, limits)


def build_visit_offers(
    data: RetailData,
    metrics: DataFrame,
    days: int,
    added_visits: int,
    limits: RewardLimits,
) -> DataFrame:
    """Build offers targeting each customer's baseline visits in ``days``, plus ``added_visits``.

    Customers who have been active for less than ``days`` have no baseline yet and get no offer.
    """
    active_seconds = seconds_between(F.col("first_visit"), F.col("last_visit"))
    period_seconds = days * SECONDS_PER_DAY
    baseline_visits = F.round(
        F.col("receipt_count") * period_seconds / active_seconds
    ).cast("long")
    targets = (
        customers.aggregate_visits(purchases.get_customer_receipts(data))
        .filter(active_seconds >= max(period_seconds, 1))
        .select("customer_id", baseline_visits.alias("usual_visits"))
        .withColumn("required_visits", F.col("usual_visits") + added_visits)
    )
    return _build_offers_from_targets(targets, data, metrics, limits)


def with_earned_discount(receipts: DataFrame, data: RetailData) -> DataFrame:
    """Add ``target_met``, ``group_summ`` and ``discount_due`` to receipts joined to their offer."""
    join_keys = ["transaction_id", "group_id"]
    group_totals = (
        data.receipt_lines.join(data.skus, "sku_id")
        .join(receipts, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(money.total("sku_summ").cast("double").alias("group_summ"))
    )
    target_met = F.col("transaction_summ") >= F.col("required_check_measure")
    group_amount = money.or_zero(F.col("group_summ"))
    discount_due = F.when(
        target_met & (group_amount > 0),
        group_amount * F.col("offer_discount_depth") / 100,
    ).otherwise(0.0)
    return receipts.join(group_totals, join_keys, "left").withColumns(
        {
            "target_met": target_met,
            "group_summ": group_amount,
            "discount_due": discount_due,
        }
    )
