"""Offer experiments: campaign launch, treatment effect measurement and backtesting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.functions.times import days_after, days_before, month_start
from tillwise.operators import (
    campaigns,
    cross_sell,
    customers,
    groups,
    offers,
    purchases,
)
from tillwise.operators.cross_sell import CrossSellLimits
from tillwise.operators.offers import RewardLimits
from tillwise.operators.purchases import PAIR_KEY
from tillwise.schema import OFFER_LOG, TIME
from tillwise.skew import sliced_window
from tillwise.skew.keyed import top_n_per_key, with_match_flag, union_by_name
from tillwise.skew.sliced_window import SlicedWindow
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Table

# Number of days an offer stays open. Its effect is measured over the same window.
OFFER_DAYS = 30
LOGGED = "logged"

_CONTACT_COLUMNS = ["customer_primary_email", "customer_primary_phone"]
_OFFER_TERM_COLUMNS = [
    "offer_discount_depth",
    "required_check_measure",
    "group_name",
    "sku_id",
    "sku_name",
]


def select_best_offers(
    data: RetailData,
    multiplier: float,
    reward_limits: RewardLimits,
    cross_sell_limits: CrossSellLimits,
) -> DataFrame:
    """Select each customer's highest-affinity check or cross-sell offer; check offers win ties."""
    history = purchases.build_receipt_history(data).drop(
        "summ_paid", "least_nonzero_discount"
    )
    total_columns = [
        "group_summ",
        "receipt_count",
        "paid_over_list",
        "least_positive_discount",
    ]
    metrics = groups.pair_metrics(data, history)
    metrics = materialize(metrics.select(*groups.METRIC_COLUMNS, *total_columns))
    regular_pairs = materialize(
        cross_sell.regular_pairs(metrics.drop(*total_columns), cross_sell_limits)
    )
    offers_by_kind = {
        "check": offers.build_full_history_offers(
            data, metrics, multiplier, reward_limits
        ),
        "cross_sell": cross_sell.best_sku_offers(
            data, regular_pairs, cross_sell_limits
        ).join(regular_pairs, PAIR_KEY),
    }
    candidates = union_by_name(
        df.withColumn("offer_kind", F.lit(kind)) for kind, df in offers_by_kind.items()
    )
    order = [*groups.affinity_order(), "offer_kind"]
    best_offers = top_n_per_key(
        candidates.filter("offer_discount_depth > 0"), ["customer_id"], order
    )
    return best_offers.select(*PAIR_KEY, "offer_kind", *_OFFER_TERM_COLUMNS)


def _with_offer_decisions(
    selected_offers: DataFrame, data: RetailData, control_one_in: int, seed: int
) -> DataFrame:
    """Add ``status`` to every offer, and ``number`` and ``held_back`` to eligible offers."""
    expiry_cutoff = days_before(data.analysis_time, OFFER_DAYS)
    open_offers = data.offer_log.filter(F.col("sent_at") > expiry_cutoff)
    status = (
        F.when(F.col("has_offer"), "open_offer")
        .when(F.concat_ws("", *_CONTACT_COLUMNS) == "", "no_contact")
        .otherwise(LOGGED)
    )
    flagged = with_match_flag(
        selected_offers, open_offers.select("customer_id").distinct(), "has_offer"
    )
    classified = materialize(
        flagged.join(data.customers, "customer_id").withColumn("status", status)
    )
    segments = customers.build_customer_segments(data).select(
        "customer_id", "customer_segment"
    )
    eligible = classified.filter(F.col("status") == LOGGED)
    numbered = SlicedWindow.fit(eligible, [], ["customer_id"]).apply(
        eligible, number=sliced_window.row_number()
    )
    assigned = campaigns.assign_control_group(
        numbered.join(segments, "customer_id"), control_one_in, seed
    )
    ineligible = classified.filter(F.col("status") != LOGGED)
    return union_by_name(
        [assigned.withColumnRenamed("in_control", "held_back"), ineligible]
    )


def launch(
    selected_offers: DataFrame,
    data: RetailData,
    output_dir: str,
    control_one_in: int,
    seed: int,
) -> DataFrame:
    """Log eligible offers from :func:`select_best_offers` as a new campaign; return all decisions.

    Decisions are persisted first and never recomputed, so the offer log and send list stay
    consistent with them across interruptions and retries.
    """
    max_id_aggs = [
        F.greatest(F.max(name), F.lit(0)) for name in ("offer_id", "campaign_id")
    ]
    last_offer_id, last_campaign_id = data.offer_log.agg(*max_id_aggs).first()
    tag = f"campaign-{last_campaign_id + 1}"
    decisions, offer_log, send_list = (
        Table(data.spark, f"{output_dir}/{name}")
        for name in ("decisions", "offer_log", "send_list")
    )
    if not decisions.has_written(tag):
        log_columns = {
            "offer_id": F.col("number") + last_offer_id,
            "campaign_id": F.lit(last_campaign_id + 1).cast("long"),
            "sent_at": data.analysis_time,
        }
        decisions.replace(
            _with_offer_decisions(
                selected_offers, data, control_one_in, seed
            ).withColumns(log_columns),
            tag,
        )
    logged = decisions.read().filter(F.col("status") == LOGGED)
    offer_log.replace(data.offer_log.union(logged.select(*OFFER_LOG.columns)), tag)
    recipient_columns = [
        "offer_id",
        "customer_id",
        "customer_name",
        "customer_surname",
        *_CONTACT_COLUMNS,
    ]
    to_send = logged.filter("NOT held_back").select(
        *recipient_columns, "offer_kind", "group_id", *_OFFER_TERM_COLUMNS
    )
    send_list.replace(to_send, tag)
    return decisions.read()


def _compute_post_offer_spend(
    logged_offers: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Compute ``spend`` as the customer's running total at offer end minus that at offer start.

    This avoids a skewed range join, which would compare each of the walk-in customer's offers with
    all of their receipts.
    """

    def build_boundary_events(timestamp: Column, sign: int) -> DataFrame:
        return logged_offers.select(
            "customer_id",
            "offer_id",
            timestamp.alias("time"),
            F.lit(sign).alias("sign"),
        )

    receipts_by_time = receipts.groupBy(
        "customer_id", F.col("transaction_datetime").alias("time")
    )
    spend_events = receipts_by_time.agg(
        money.total("transaction_summ").cast("decimal(27,13)").alias("amount")
    )
    boundaries = [
        build_boundary_events(F.col("sent_at"), -1),
        build_boundary_events(days_after(F.col("sent_at"), OFFER_DAYS), 1),
    ]
    events = materialize(union_by_name([spend_events, *boundaries]))
    # Receipts have a null sign, so they sort before boundary events with the same timestamp.
    running_totals = SlicedWindow.fit(
        events, ["customer_id"], ["time", "sign"], spread_ties_by="offer_id"
    ).apply(events, so_far=sliced_window.running_sum(money.or_zero(F.col("amount"))))
    signed_total = F.when(F.col("sign") > 0, F.col("so_far")).otherwise(
        -F.col("so_far")
    )
    return (
        running_totals.dropna(subset="offer_id")
        .groupBy("offer_id")
        .agg(F.sum(signed_total).alias("spend"))
    )


def _compute_historical_segments(
    data: RetailData, receipts: DataFrame, month_starts: Column
) -> DataFrame:
    """Compute each buyer's segment as of each ``month_start``, using only earlier receipts."""
    monthly_receipts = receipts.withColumn(
        "month", month_start(F.col("transaction_datetime"))
    )
    visits = (
        customers.aggregate_visits(monthly_receipts, "month")
        .withColumn("month_start", F.explode(month_starts))
        .filter("month < month_start")
        .groupBy("customer_id", "month_start")
        .agg(*customers.visit_rollup_aggs())
    )
    labelled = customers.with_rank_labels(visits, "month_start", data.customers.count())
    labelled = customers.with_churn(labelled, F.col("month_start").cast(TIME))
    segments = customers.with_segment_number(labelled, data)
    return segments.select("customer_id", "month_start", "customer_segment")


def get_completed_offers(data: RetailData) -> DataFrame:
    """Return expired offers to known customers, with the ``spend`` during each offer window."""
    completed_offers = materialize(
        data.offer_log.filter(
            F.col("sent_at") <= days_before(data.analysis_time, OFFER_DAYS)
        )
        .select("offer_id", "campaign_id", "customer_id", "sent_at", "held_back")
        .distinct()
        .join(data.customers, "customer_id", "left_semi")
    )
    receipts = purchases.filter_dated(purchases.get_customer_receipts(data))
    return materialize(
        completed_offers.join(
            _compute_post_offer_spend(completed_offers, receipts), "offer_id"
        )
    )


def treatment_vs_control_aggs() -> list[Column]:
    """Return aggregates comparing ``spend`` between treatment (sent) and control (held back)."""
    spend_by_arm = [
        F.when(F.col("held_back") == is_control, F.col("spend"))
        for is_control in (False, True)
    ]
    treatment_mean, control_mean = (
        money.ratio(F.sum(spend), F.count(spend)) for spend in spend_by_arm
    )
    variance = sum(
        F.try_divide(F.var_samp(spend), F.count(spend)) for spend in spend_by_arm
    )
    return [
        F.count(spend_by_arm[0]).alias("sent_offers"),
        F.count(spend_by_arm[1]).alias("control_offers"),
        treatment_mean.alias("sent_spend"),
        control_mean.alias("control_spend"),
        (treatment_mean - control_mean).alias("effect"),
        F.sqrt(variance).alias("standard_error"),
    ]


def compute_campaign_effects(data: RetailData) -> DataFrame:
    """Compare treatment and control spend per segment, by campaign and pooled across campaigns."""
    completed_offers = get_completed_offers(data).withColumn(
        "month_start", month_start(F.col("sent_at"))
    )
    # Safe to collect: the number of distinct months stays small regardless of offer volume.
    months = completed_offers.select("month_start").distinct().collect()
    month_starts = F.lit([row.month_start for row in months]).cast("array<date>")
    receipts = purchases.filter_dated(purchases.get_customer_receipts(data))
    segments = _compute_historical_segments(data, receipts, month_starts)
    return (
        completed_offers.join(segments, ["customer_id", "month_start"], "left")
        .withColumn("campaign_id", F.explode(F.array("campaign_id", F.lit(None))))
        .groupBy("campaign_id", "customer_segment")
        .agg(*treatment_vs_control_aggs())
    )


def backtest_offers(
    data: RetailData, months: int, multiplier: float, limits: RewardLimits
) -> DataFrame:
    """Backtest check offers over the last ``months`` complete months.

    Offers are built as of the start of each month and evaluated against that month's receipts.
    """
    if months < 1:
        raise ValueError("a replay needs at least one month")
    current_month = month_start(data.analysis_time)
    month_starts = F.array(
        *[F.add_months(current_month, -offset) for offset in range(1, months + 1)]
    )
    metrics = groups.compute_historical_pair_metrics(data, month_starts)
    join_keys = ["month_start", "customer_id"]
    check_offers = offers.build_full_history_offers(
        data, metrics, multiplier, limits, "month_start"
    )
    term_columns = ["group_id", "required_check_measure", "offer_discount_depth"]
    check_offers = materialize(check_offers.select(*join_keys, *term_columns))
    timestamp = F.col("transaction_datetime")
    receipts = purchases.get_customer_receipts(data).filter(
        timestamp >= F.array_min(month_starts).cast(TIME)
    )
    offer_receipts = materialize(
        receipts.withColumn("month_start", month_start(timestamp)).join(
            check_offers, join_keys
        )
    )
    aggs = {
        "receipt_count": F.count("*"),
        "met_count": F.count_if("target_met"),
        "discount_due": F.sum("discount_due"),
    }
    by_offer = offers.with_earned_discount(offer_receipts, data).groupBy(*join_keys)
    return (
        check_offers.join(
            by_offer.agg(*[expr.alias(name) for name, expr in aggs.items()]),
            join_keys,
            "left",
        )
        .fillna(0, list(aggs))
        .withColumn(
            "required_check_measure", F.col("required_check_measure").cast("double")
        )
    )
