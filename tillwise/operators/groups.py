"""Metrics per (customer, product group) pair: affinity, churn, stability and margin.

Indices that are ranked or compared with a threshold are computed as a single division of integers
(seconds and line counts). This makes them independent of row order, and equal to a threshold
exactly when the true value is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.functions.times import (
    SECONDS_PER_DAY,
    days_before,
    month_start,
    seconds_between,
)
from tillwise.operators import purchases
from tillwise.operators.customers import add_missing_customers
from tillwise.operators.purchases import (
    PAIR_KEY,
    filter_dated,
    tally_rollup_aggs,
    filter_known_groups,
)
from tillwise.schema import TIME
from tillwise.skew import sliced_window
from tillwise.skew.keyed import join_aggregate, union_by_name
from tillwise.sources.dataset import RetailData

MARGIN_BY_PERIOD = 1
MARGIN_BY_RECENT_ROWS = 2

PERIOD_COLUMNS = [
    *PAIR_KEY,
    "first_group_purchase_date",
    "last_group_purchase_date",
    "group_purchase_count",
    "group_frequency",
    "group_minimum_discount",
]
METRIC_COLUMNS = [
    *PAIR_KEY,
    "group_affinity_index",
    "group_churn_rate",
    "group_stability_index",
    "group_discount_share",
    "group_minimum_discount",
]


def purchase_date_aggs() -> list[Column]:
    """Return aggregates for a pair's first and last purchase dates."""
    return [
        F.min("transaction_datetime").alias("first_group_purchase_date"),
        F.max("transaction_datetime").alias("last_group_purchase_date"),
    ]


def _span_seconds() -> Column:
    """Return the seconds from a pair's first purchase to its last, plus one day."""
    first_purchase = F.col("first_group_purchase_date")
    last_purchase = F.col("last_group_purchase_date")
    return seconds_between(first_purchase, last_purchase) + SECONDS_PER_DAY


def days_per(count: str) -> Column:
    """Return a pair's frequency: its span in days divided by the column named by ``count``."""
    return _span_seconds() / (F.col(count) * SECONDS_PER_DAY)


def aggregate_pairs(lines: DataFrame, *tally_columns: str) -> DataFrame:
    """Aggregate each pair's first and last purchase dates and the given tallies (default: all)."""
    tallied_lines = purchases.with_line_tallies(lines)
    return tallied_lines.groupBy(*PAIR_KEY).agg(
        *purchase_date_aggs(), *tally_rollup_aggs(*tally_columns)
    )


def aggregate_padded_pairs(data: RetailData) -> DataFrame:
    """Run :func:`aggregate_pairs` for all customers, counting padding rows as null-group lines."""
    return aggregate_pairs(
        union_by_name(
            [purchases.get_customer_lines(data), purchases.build_padding_rows(data)]
        )
    )


def with_periods(totals: DataFrame) -> DataFrame:
    """Add the line count, days per line and minimum non-zero discount."""
    has_group = F.col("group_id").isNotNull()
    return totals.withColumns(
        {
            "group_purchase_count": F.when(has_group, F.col("line_count")),
            "group_frequency": days_per("line_count"),
            "group_minimum_discount": F.when(
                has_group, F.col("least_nonzero_discount").cast("double")
            ),
        }
    )


def group_periods(data: RetailData) -> DataFrame:
    """Compute each pair's purchase date range, count, frequency and minimum discount."""
    return with_periods(aggregate_padded_pairs(data)).select(*PERIOD_COLUMNS)


def periods_from_history(history: DataFrame, idle_holders: DataFrame) -> DataFrame:
    """Compute :func:`group_periods` from history rows and :func:`~purchases.find_idle_holders`."""
    padded_history = union_by_name([history, idle_holders]).fillna({"line_count": 1})
    totals = padded_history.groupBy(*PAIR_KEY).agg(
        *purchase_date_aggs(),
        *tally_rollup_aggs(*purchases.get_tally_columns(padded_history)),
    )
    return with_periods(totals).select(*PERIOD_COLUMNS)


def padded_lines() -> Column:
    """Sum line counts over history rows, counting an empty receipt as one line."""
    return F.sum(F.coalesce("line_count", F.lit(1)))


def periods_from_metrics(metrics: DataFrame, idle_holders: DataFrame) -> DataFrame:
    """Compute :func:`group_periods` from :func:`pair_metrics` that include :func:`padded_lines`.

    Only the null group is re-aggregated, to add the rows from :func:`~purchases.find_idle_holders`.
    Two synthetic rows represent its history: the first purchase with the full line count, and the
    last purchase with a count of zero.
    """

    def build_purchase_struct(date_column: str, line_count: Column) -> Column:
        return F.struct(
            F.col(date_column).alias("transaction_datetime"),
            line_count.alias("line_count"),
        )

    boundary_purchases = F.array(
        build_purchase_struct("first_group_purchase_date", F.col("padded_lines")),
        build_purchase_struct("last_group_purchase_date", F.lit(0)),
    )
    null_groups = metrics.filter(F.col("group_id").isNull())
    history = null_groups.select(
        *PAIR_KEY, "least_nonzero_discount", F.inline(boundary_purchases)
    )
    null_group_periods = periods_from_history(history, idle_holders)
    return (
        with_periods(filter_known_groups(metrics))
        .select(*PERIOD_COLUMNS)
        .union(null_group_periods)
    )


def with_group_churn(totals: DataFrame, as_of: Column) -> DataFrame:
    """Add the signed days from the last purchase to ``as_of``, and the churn rate.

    The churn rate is that number of days divided by the pair's frequency (days per line).
    """
    seconds_since_purchase = F.when(
        F.col("group_id").isNotNull(),
        seconds_between(F.col("last_group_purchase_date"), as_of),
    )
    return totals.withColumns(
        {
            "days_since_purchase": seconds_since_purchase / SECONDS_PER_DAY,
            "group_churn_rate": seconds_since_purchase
            * F.col("line_count")
            / _span_seconds(),
        }
    )


def discount_share() -> Column:
    """Return the fraction of a pair's lines with a non-zero discount, positive or negative."""
    return F.col("discounted_lines") / F.col("line_count")


def with_discount_usage(totals: DataFrame) -> DataFrame:
    """Add each pair's discount share, minimum discount and paid ratios (0.9 means 10% off).

    A paid ratio is omitted if its input columns are missing from ``totals``.
    """
    measures = {
        "group_discount_share": discount_share(),
        "group_minimum_discount": F.col("least_positive_discount").cast("double"),
    }
    paid_ratios = {
        "mean_paid_ratio": ("paid_ratio_sum", "paid_ratio_count"),
        "weighted_paid_ratio": ("discounted_paid", "discounted_summ"),
    }
    for name, input_columns in paid_ratios.items():
        if set(input_columns) <= set(totals.columns):
            measures[name] = money.ratio(*map(F.col, input_columns))
    return totals.withColumns(measures)


def compute_line_paid_ratios(data: RetailData) -> DataFrame:
    """For each discounted line, return its pair's mean paid-to-list ratio on discounted lines."""
    discounted_lines = purchases.get_customer_lines(data).filter(
        F.col("sku_discount") != 0
    )
    paid_ratio = money.ratio(F.col("sku_summ_paid"), F.col("sku_summ"))
    mean_ratios = discounted_lines.groupBy(*PAIR_KEY).agg(
        F.avg(paid_ratio).alias("group_average_discount")
    )
    return join_aggregate(discounted_lines.select(*PAIR_KEY), mean_ratios, PAIR_KEY)


def _position_measures() -> dict[str, sliced_window.Measure]:
    """Return window measures for each timestamp's first and last row position per customer."""
    return {
        "first_position": sliced_window.rank(),
        "last_position": sliced_window.cumulative_count(),
    }


def _rows_in_span() -> Column:
    """Count the customer's rows from a pair's first purchase to its last, without a range join."""
    is_dated = F.col("transaction_datetime").isNotNull()
    last_position = F.max(F.when(is_dated, F.col("last_position")))
    first_position = F.min(F.when(is_dated, F.col("first_position")))
    return money.or_zero(last_position - first_position + 1)


def _purchase_gap_measures() -> dict[str, sliced_window.Measure]:
    """Return window measures for a pair's next purchase time, date range and line count."""
    timestamp = F.col("transaction_datetime")
    measures = {
        "next_purchase": sliced_window.next_value(timestamp),
        "first_group_purchase_date": sliced_window.partition_aggregate(
            F.min, timestamp
        ),
        "last_group_purchase_date": sliced_window.partition_aggregate(F.max, timestamp),
        "pair_lines": sliced_window.partition_aggregate(F.sum, F.col("line_count")),
    }
    return {name: measure.per("group_id") for name, measure in measures.items()}


def _gap_seconds() -> Column:
    return seconds_between(F.col("transaction_datetime"), F.col("next_purchase"))


def _scaled_deviation() -> Column:
    """Return a gap's relative deviation from the pair's frequency, scaled by the pair's span."""
    return F.abs(_gap_seconds() * F.col("pair_lines") - _span_seconds())


def _stability() -> Column:
    """Return a pair's mean relative gap deviation, or 1 with no gaps. Lower is more regular."""
    deviation = _scaled_deviation()
    mean_deviation = F.try_divide(
        F.sum(deviation), F.count(deviation) * F.max(_span_seconds())
    )
    return F.coalesce(mean_deviation, F.lit(1.0)).alias("group_stability_index")


def _affinity() -> Column:
    return F.try_divide(F.sum("line_count"), _rows_in_span()).alias(
        "group_affinity_index"
    )


def _select_line_counts(history: DataFrame) -> DataFrame:
    return history.select(*purchases.RECEIPT_KEY, "group_id", "line_count")


def compute_group_affinities(data: RetailData) -> DataFrame:
    """Compute affinity: a pair's line count divided by all its customer's history rows in its span."""
    history = _select_line_counts(purchases.build_receipt_history(data))
    history = purchases.with_timeline_measures(data, history, **_position_measures())
    return (
        filter_known_groups(history)
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("line_count").alias("group_purchase_count"),
            _rows_in_span().alias("total_transactions"),
            _affinity(),
        )
    )


def compute_group_affinities_by_receipt(data: RetailData) -> DataFrame:
    """Compute affinity and frequency from dated receipt counts, so affinity is a share of visits."""
    timeline_window = purchases.build_timeline_window(data)
    receipts = timeline_window.apply(
        filter_dated(purchases.get_customer_receipts(data)), **_position_measures()
    )
    receipt_groups = (
        data.receipt_lines.join(data.skus, "sku_id")
        .select("transaction_id", "group_id")
        .distinct()
    )
    return (
        receipt_groups.join(receipts.hint("merge"), "transaction_id")
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("group_receipts"),
            _rows_in_span().alias("span_receipts"),
            *purchase_date_aggs(),
        )
        .select(
            *PAIR_KEY,
            "group_receipts",
            "span_receipts",
            (F.col("group_receipts") / F.col("span_receipts")).alias(
                "group_affinity_index"
            ),
            days_per("group_receipts").alias("group_frequency"),
        )
    )


def purchase_intervals(data: RetailData) -> DataFrame:
    """Compute the days to the pair's next purchase and that gap's deviation, per history row."""
    history = _select_line_counts(purchases.build_receipt_history(data))
    history = purchases.with_timeline_measures(
        data, history, "transaction_id", **_purchase_gap_measures()
    )
    deviation = F.when(
        F.col("group_id").isNotNull(), _scaled_deviation() / _span_seconds()
    )
    intervals = history.select(
        *PAIR_KEY,
        "transaction_id",
        "transaction_datetime",
        (_gap_seconds() / SECONDS_PER_DAY).alias("date_difference"),
        deviation.alias("interval_deviations"),
    )
    return purchases.with_idle_holders(intervals, data)


def compute_group_stabilities(data: RetailData) -> DataFrame:
    """Compute the stability index, which measures how regularly each customer buys each group."""
    history = _select_line_counts(
        filter_known_groups(purchases.aggregate_purchases(data))
    )
    history = purchases.with_timeline_measures(
        data, history, **_purchase_gap_measures()
    )
    return history.groupBy(*PAIR_KEY).agg(_stability())


def pair_metrics(
    data: RetailData,
    history: DataFrame | None = None,
    *,
    stored: bool = False,
    **extras: Column,
) -> DataFrame:
    """Compute all per-pair metrics used for offer selection in a single pass over the history.

    ``history`` defaults to the unpriced :func:`~purchases.build_receipt_history`, and ``extras``
    are additional aggregates over its rows. Each customer's null group is kept because it counts
    towards spending targets; its churn rate is null, so it never qualifies for an offer.

    Unless ``stored`` is set, the entire history may be materialized, so drop unused amount columns.
    """
    history = purchases.build_receipt_history(data) if history is None else history
    measures = _position_measures() | _purchase_gap_measures()
    windowed_history = purchases.with_timeline_measures(
        data, history, stored=stored, **measures
    )
    totals = windowed_history.groupBy(*PAIR_KEY).agg(
        *purchase_date_aggs(),
        *tally_rollup_aggs(*purchases.get_tally_columns(history)),
        F.count("line_count").alias("receipt_count"),
        _affinity(),
        _stability(),
        *[aggregate.alias(name) for name, aggregate in extras.items()],
    )
    return with_discount_usage(with_group_churn(totals, data.analysis_time))


def compute_historical_pair_metrics(
    data: RetailData, month_starts: Column
) -> DataFrame:
    """Compute point-in-time reward selection metrics for a small array of ``month_starts``.

    Each snapshot uses only receipts dated before its ``month_start``. A purchase's position in the
    customer's timeline doesn't depend on later purchases, so one window pass covers all snapshots
    and only monthly totals are exploded. These are repartitioned by customer first to avoid
    shuffling the exploded rows.
    """
    timestamp = F.col("transaction_datetime")
    past_data = data.replace(
        receipts=data.receipts.filter(timestamp < F.array_max(month_starts).cast(TIME))
    )
    tally_columns = ["line_count", "group_summ", "paid_over_list"]
    tally_columns += ["discounted_lines", "least_positive_discount"]
    history = purchases.build_receipt_history(past_data).select(
        *purchases.RECEIPT_KEY, "group_id", *tally_columns
    )
    first_date_column = "first_group_purchase_date"
    last_date_column = "last_group_purchase_date"
    aggs = [
        *tally_rollup_aggs(*tally_columns),
        *[F.min(name).alias(name) for name in (first_date_column, "first_position")],
        *[F.max(name).alias(name) for name in (last_date_column, "last_position")],
        F.sum("receipt_count").alias("receipt_count"),
    ]
    has_lines = F.col("line_count").isNotNull().cast("int")
    # Months before the earliest snapshot count towards every snapshot, so they share one bucket.
    month = F.greatest(
        month_start(timestamp), F.add_months(F.array_min(month_starts), -1)
    )
    metrics = (
        purchases.with_timeline_measures(past_data, history, **_position_measures())
        .withColumns(
            {
                first_date_column: timestamp,
                last_date_column: timestamp,
                "receipt_count": has_lines,
            }
        )
        .groupBy(*PAIR_KEY, month.alias("month"))
        .agg(*aggs)
        .repartition("customer_id")
        .withColumn("month_start", F.explode(month_starts))
        .filter("month < month_start")
        .groupBy(*PAIR_KEY, "month_start")
        .agg(*aggs)
    )
    span_rows = F.col("last_position") - F.col("first_position") + 1
    return with_group_churn(metrics, F.col("month_start").cast(TIME)).withColumns(
        {
            "group_affinity_index": F.col("line_count") / span_rows,
            "group_discount_share": discount_share(),
        }
    )


def affinity_order() -> list[Column]:
    """Return the sort order for offer selection: highest affinity first, then group id."""
    return [F.desc_nulls_last("group_affinity_index"), F.asc("group_id")]


def paid_over_list() -> Column:
    """Return a pair's paid amount minus list amount: negative with discounts, exactly 0 without."""
    return money.or_zero(F.col("paid_over_list"))


def rank_within_customer(*order: Column) -> Column:
    """Rank pairs within each customer; a window partition has only one row per product group."""
    return (
        F.row_number()
        .over(Window.partitionBy("customer_id").orderBy(*order))
        .cast("long")
    )


def rank_groups(metrics: DataFrame) -> DataFrame:
    """Rank each customer's groups by affinity, keeping the metrics used for offer selection."""
    return filter_known_groups(metrics).select(
        *METRIC_COLUMNS,
        F.col("mean_paid_ratio").alias("group_average_discount"),
        money.ratio(paid_over_list(), F.col("receipt_count")).alias("average_margin"),
        rank_within_customer(*affinity_order()).alias("group_rank"),
    )


def in_margin_period(data: RetailData, days: float, months: int = 0) -> Column:
    """Return whether a purchase falls in the lookback period ending at the analysis date.

    The start is found by subtracting ``months`` calendar months (clamping to the last day of a
    shorter month) and then ``days`` days.
    """
    as_of = data.analysis_time
    start = days_before(as_of - F.make_ym_interval(months=F.lit(months)), days)
    return F.col("transaction_datetime").between(start, as_of)


def period_margin(data: RetailData, days: float, months: int = 0) -> Column:
    """Sum the margin of priced history rows that satisfy :func:`in_margin_period`."""
    in_period = in_margin_period(data, days, months)
    return money.or_zero(F.sum(F.when(in_period, F.col("margin")))).cast("double")


def with_recent_margin(pairs: DataFrame, data: RetailData, count: int) -> DataFrame:
    """Add each pair's margin over the latest ``count - 1`` dated history rows across all customers.

    Every receipt has at least one history row, so only the latest ``count - 1`` receipts are priced.
    """
    row_limit = max(count - 1, 0)
    latest_first = [F.desc("transaction_datetime"), F.desc("transaction_id")]
    latest_receipts = (
        filter_dated(purchases.get_customer_receipts(data))
        .orderBy(*latest_first)
        .limit(row_limit)
    )
    margins = (
        purchases.build_receipt_history(
            purchases.restrict_to_receipts(data, latest_receipts), priced=True
        )
        .orderBy(*latest_first, F.asc_nulls_last("group_id"))
        .limit(row_limit)
        .groupBy(*PAIR_KEY)
        .agg(F.sum("margin").cast("double").alias("group_margin"))
    )
    return pairs.join(margins, PAIR_KEY, "left").fillna({"group_margin": 0.0})


def compute_last_receipts_margins(data: RetailData, count: int) -> DataFrame:
    """Compute each pair's receipt count and margin over the customer's latest ``count`` receipts."""
    latest_receipts = purchases.get_latest_receipts(data, count).drop("customer_id")
    recent_totals = (
        purchases.aggregate_purchases(
            data.replace(receipts=latest_receipts), priced=True
        )
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("recent_receipts"),
            F.sum("margin").cast("double").alias("group_margin"),
        )
    )
    pairs = (
        filter_known_groups(purchases.get_customer_lines(data))
        .select(*PAIR_KEY)
        .distinct()
    )
    return pairs.join(recent_totals, PAIR_KEY, "left").fillna(
        {"recent_receipts": 0, "group_margin": 0.0}
    )


def build_groups_report(
    metrics: DataFrame, data: RetailData, *, stored: bool = False
) -> DataFrame:
    """Build the groups report for all customers from metrics that include ``group_margin``.

    If ``stored`` is set, the metrics are cheap to scan twice, so only customer ids are shuffled.
    """
    pairs = filter_known_groups(metrics)
    if stored:
        customers_with_pairs = pairs.select("customer_id").distinct()
        report = union_by_name(
            [
                pairs,
                data.customers.join(customers_with_pairs, "customer_id", "left_anti"),
            ]
        )
    else:
        report = add_missing_customers(pairs, data)
    return report.select(
        *PAIR_KEY,
        "group_affinity_index",
        "group_churn_rate",
        "group_stability_index",
        money.or_zero(F.col("group_margin")).alias("group_margin"),
        "group_discount_share",
        "group_minimum_discount",
        F.col("weighted_paid_ratio").alias("group_average_discount"),
    )


def groups_report(
    data: RetailData, method: int, days: float, months: int, count: int
) -> DataFrame:
    """Report every pair's metrics, with margin computed by ``method`` (0 for an unknown method)."""
    if method == MARGIN_BY_PERIOD:
        history = purchases.build_receipt_history(data, priced=True).drop(
            "group_cost",
            "group_summ",
            "summ_paid",
            "paid_over_list",
            "least_nonzero_discount",
        )
        metrics = pair_metrics(
            data, history, group_margin=period_margin(data, days, months)
        )
    elif method == MARGIN_BY_RECENT_ROWS:
        metrics = with_recent_margin(pair_metrics(data), data, count)
    else:
        metrics = pair_metrics(data).withColumn("group_margin", F.lit(0.0))
    return build_groups_report(metrics, data)
