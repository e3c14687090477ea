"""Customer metrics and segments: average check, visit frequency, churn risk and primary store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.functions.times import SECONDS_PER_DAY, seconds_between, time_literal
from tillwise.operators.purchases import get_customer_receipts, get_customer_cards
from tillwise.schema import CHECK_LABELS, CHURN_LABELS, FREQUENCY_LABELS
from tillwise.skew import sliced_window
from tillwise.skew.keyed import join_aggregate, top_n_per_key, union_by_name
from tillwise.skew.selection import find_keys_at_ranks
from tillwise.skew.sliced_window import SlicedWindow
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize

# Label thresholds: the top 10% and 35% of a ranking, and churn rates of 2 and 5.
RANK_PERCENTS = (10, 35)
CHURN_LIMITS = (2, 5)

# A store is primary if this many of the customer's latest receipts all come from it.
STORE_STREAK_LENGTH = 3

VISIT_TOTAL_COLUMNS = ["receipt_count", "receipts_summ", "first_visit", "last_visit"]
PROFILE_COLUMNS = [
    "customer_id",
    "customer_average_check",
    "customer_average_check_segment",
    "customer_frequency",
    "customer_frequency_segment",
    "customer_inactive_period",
    "customer_churn_rate",
    "customer_churn_segment",
    "customer_segment",
    "customer_primary_store",
]


def build_card_lists(data: RetailData) -> DataFrame:
    """Return each cardholder's card IDs as a comma-separated string in ascending order."""
    card_ids = F.sort_array(F.collect_list("customer_card_id")).cast("array<string>")
    return (
        get_customer_cards(data)
        .groupBy("customer_id")
        .agg(F.array_join(card_ids, ",").alias("customer_cards"))
    )


def add_missing_customers(per_customer: DataFrame, data: RetailData) -> DataFrame:
    """Add a row of nulls for each customer who is missing from ``per_customer``."""
    return data.customers.select("customer_id").join(
        per_customer, "customer_id", "left"
    )


def find_non_buyers(data: RetailData) -> DataFrame:
    """Return the IDs of customers with no receipts."""
    used_cards = data.receipts.select("customer_card_id").distinct()
    buyers = (
        data.cards.join(used_cards, "customer_card_id").select("customer_id").distinct()
    )
    return data.customers.select("customer_id").join(buyers, "customer_id", "left_anti")


def aggregate_visits(receipts: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate each customer's base metrics: receipt count, total, and first and last visit."""
    return receipts.groupBy("customer_id", *extra_keys).agg(
        F.count("*").alias("receipt_count"),
        money.total("transaction_summ").alias("receipts_summ"),
        F.min("transaction_datetime").alias("first_visit"),
        F.max("transaction_datetime").alias("last_visit"),
    )


def visit_rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll up the output of :func:`aggregate_visits`."""
    return [
        F.sum("receipt_count").alias("receipt_count"),
        F.sum("receipts_summ").alias("receipts_summ"),
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
    ]


def _active_seconds() -> Column:
    return seconds_between(F.col("first_visit"), F.col("last_visit"))


def with_check_and_frequency(visits: DataFrame) -> DataFrame:
    """Add the average check and visit frequency (days from first to last visit, per receipt)."""
    receipt_count = F.col("receipt_count")
    return visits.withColumns(
        {
            "customer_average_check": money.ratio(
                F.col("receipts_summ"), receipt_count
            ),
            "customer_frequency": _active_seconds() / (receipt_count * SECONDS_PER_DAY),
        }
    )


def with_churn(visits: DataFrame, as_of: Column) -> DataFrame:
    """Add the days between the last visit and ``as_of``, the churn rate and the churn label.

    The rate is the inactive period divided by the visit interval. It is computed with a single
    division of whole numbers, so a rate of exactly 2 or 5 is labelled correctly.
    """
    inactive_seconds = F.abs(seconds_between(F.col("last_visit"), as_of))
    inactive_days = inactive_seconds / SECONDS_PER_DAY
    active_seconds = _active_seconds()
    rate = F.when(
        active_seconds > 0, inactive_seconds * F.col("receipt_count") / active_seconds
    ).otherwise(inactive_days)
    churn_df = visits.withColumns(
        {"customer_inactive_period": inactive_days, "customer_churn_rate": rate}
    )
    label = _label_by_thresholds(
        F.col("customer_churn_rate"), CHURN_LIMITS, CHURN_LABELS
    )
    return churn_df.withColumn("customer_churn_segment", label)


def _label_by_thresholds(
    value: Column, thresholds: Sequence[Column | int], labels: Sequence[str]
) -> Column:
    lower, upper = thresholds
    return (
        F.when(value <= lower, labels[0])
        .when(value <= upper, labels[1])
        .when(value > upper, labels[2])
    )


def _check_sort_key() -> Column:
    """Return a sort key that orders buyers by exact average check, largest first."""
    return money.quotient_sort_key(-F.col("receipts_summ"), F.col("receipt_count"))


def _frequency_sort_key() -> Column:
    """Return a sort key for exact time per visit, shortest first. Requires a dated receipt."""
    active_seconds = (F.col("last_visit") - F.col("first_visit")).cast("decimal(18,6)")
    return money.quotient_sort_key(active_seconds, F.col("receipt_count"), places=6)


def _rank_and_label(
    visits: DataFrame, sort_key: Column, labels: Sequence[str]
) -> DataFrame:
    """Add each row's global ``rank`` by ``sort_key`` and a ``label`` based on its percentile."""
    keyed = materialize(visits.withColumn("key", sort_key))
    window = SlicedWindow.fit(keyed, [], ["key"], spread_ties_by="customer_id")
    row_count = keyed.count()
    label = _label_by_thresholds(
        F.col("rank") * 100, [row_count * percent for percent in RANK_PERCENTS], labels
    )
    return with_check_and_frequency(
        window.apply(keyed, rank=sliced_window.rank())
    ).withColumn("label", label)


def rank_by_average_check(data: RetailData) -> DataFrame:
    """Rank and label buyers by average check."""
    ranked = _rank_and_label(
        aggregate_visits(get_customer_receipts(data)), _check_sort_key(), CHECK_LABELS
    )
    return ranked.withColumnsRenamed(
        {"rank": "avg_check_rank", "label": "customer_average_check_segment"}
    )


def rank_by_frequency(data: RetailData) -> DataFrame:
    """Rank all customers by visit frequency; null frequencies rank last and have no label."""
    is_undated = F.col("last_visit").isNull()
    sort_key = F.struct(
        is_undated.alias("undated"), _frequency_sort_key().alias("frequency")
    )
    visits = add_missing_customers(aggregate_visits(get_customer_receipts(data)), data)
    return _rank_and_label(visits, sort_key, FREQUENCY_LABELS).withColumns(
        {
            "frequency_rank": F.col("rank"),
            "customer_frequency_segment": F.when(~is_undated, F.col("label")),
        }
    )


def with_rank_labels(
    visits: DataFrame, snapshot_col: str, customer_count: int
) -> DataFrame:
    """Label buyers by average check and frequency per value of a low-cardinality ``snapshot_col``.

    A buyer ranks within a cutoff if and only if their sort key is at most the key at that rank.
    Only the four threshold keys are therefore needed, which avoids sorting the buyers.
    """
    sort_keys = {
        "check": _check_sort_key(),
        "frequency": F.when(F.col("last_visit").isNotNull(), _frequency_sort_key()),
    }
    keyed = materialize(visits.withColumns(sort_keys))
    unpivoted = keyed.unpivot(snapshot_col, list(sort_keys), "measure", "key").dropna()
    population = F.when(F.col("measure") == "check", F.count("*")).otherwise(
        customer_count
    )
    cutoff_ranks = [
        F.call_function("div", population * percent, F.lit(100))
        for percent in RANK_PERCENTS
    ]
    approx_key = F.col("key.units").cast("double")
    cutoff_keys = find_keys_at_ranks(
        unpivoted, [snapshot_col, "measure"], approx_key, cutoff_ranks
    )
    thresholds = (
        cutoff_keys.withColumn("limit", F.concat_ws("_", "measure", "place_index"))
        .groupBy(snapshot_col)
        .pivot("limit", ["check_0", "check_1", "frequency_0", "frequency_1"])
        .agg(F.min("key"))
    )

    def assign_label(measure: str, labels: Sequence[str]) -> Column:
        sort_key = F.col(measure)
        return (
            F.when(sort_key <= F.col(f"{measure}_0"), labels[0])
            .when(sort_key <= F.col(f"{measure}_1"), labels[1])
            .when(sort_key.isNotNull(), labels[2])
        )

    return keyed.join(F.broadcast(thresholds), snapshot_col).select(
        *visits.columns,
        assign_label("check", CHECK_LABELS).alias("customer_average_check_segment"),
        assign_label("frequency", FREQUENCY_LABELS).alias("customer_frequency_segment"),
    )


def with_segment_number(labelled: DataFrame, data: RetailData) -> DataFrame:
    """Look up the segment ID for each customer's three labels, using the lowest if several match."""
    label_cols = {
        "average_check": "customer_average_check_segment",
        "frequency_of_purchases": "customer_frequency_segment",
        "churn_probability": "customer_churn_segment",
    }
    segment_lookup = (
        data.segments.withColumnsRenamed(label_cols)
        .groupBy(*label_cols.values())
        .agg(F.min("segment_id").alias("customer_segment"))
    )
    return join_aggregate(labelled, segment_lookup, list(label_cols.values()), "left")


def segment_buyers(visits: DataFrame, data: RetailData, as_of: Column) -> DataFrame:
    """Add metrics, labels and segment IDs to the :func:`aggregate_visits` output for all buyers."""
    visits = visits.withColumn("snapshot", F.lit(0))
    labelled = with_rank_labels(visits, "snapshot", data.customers.count()).drop(
        "snapshot"
    )
    return with_segment_number(
        with_churn(with_check_and_frequency(labelled), as_of), data
    )


def build_customer_segments(data: RetailData) -> DataFrame:
    """Return each customer's metrics and segments at the analysis date; null for non-buyers."""
    visits = aggregate_visits(get_customer_receipts(data))
    return add_missing_customers(segment_buyers(visits, data, data.analysis_time), data)


def _recency_sort_key() -> Column:
    """Return a sort key that is largest for the latest receipt; null timestamps count as latest."""
    timestamp = F.col("transaction_datetime")
    return F.struct(timestamp.isNull().alias("undated"), timestamp)


def _find_streak_stores(receipts: DataFrame) -> DataFrame:
    """Return ``streak_store`` per customer: the store shared by their last three receipts, if any."""
    newest_first = [
        F.desc_nulls_first("transaction_datetime"),
        F.desc("transaction_id"),
    ]
    store = F.col("transaction_store_id")
    has_streak = (F.count("*") == STORE_STREAK_LENGTH) & (F.min(store) == F.max(store))
    return (
        top_n_per_key(receipts, ["customer_id"], newest_first, STORE_STREAK_LENGTH)
        .groupBy("customer_id")
        .agg(F.when(has_streak, F.max(store)).alias("streak_store"))
    )


def _aggregate_visits_by_store_and_time(receipts: DataFrame) -> DataFrame:
    return aggregate_visits(receipts, "transaction_store_id", "transaction_datetime")


def aggregate_visits_with_primary_store(data: RetailData) -> DataFrame:
    """Compute each buyer's visit totals and primary store from their receipts.

    The primary store is that of the last three receipts, if they share one. Otherwise receipts are
    counted per store and exact timestamp and the highest count is selected, with ties broken by
    latest timestamp, then highest store ID. In practice this is the most recently visited store.
    """
    receipts = get_customer_receipts(data)
    sort_key = F.struct(
        "receipt_count", _recency_sort_key().alias("recency"), "transaction_store_id"
    )
    primary_store = F.coalesce("streak_store", "busiest.transaction_store_id")
    return (
        _aggregate_visits_by_store_and_time(receipts)
        .groupBy("customer_id")
        .agg(*visit_rollup_aggs(), F.max(sort_key).alias("busiest"))
        .join(_find_streak_stores(receipts), "customer_id")
        .select(
            "customer_id",
            *VISIT_TOTAL_COLUMNS,
            primary_store.alias("customer_primary_store"),
        )
    )


def get_primary_stores(data: RetailData) -> DataFrame:
    """Return each buyer's primary store from :func:`aggregate_visits_with_primary_store`."""
    return aggregate_visits_with_primary_store(data).drop(*VISIT_TOTAL_COLUMNS)


def get_primary_stores_by_visits(data: RetailData) -> DataFrame:
    """Like :func:`get_primary_stores`, but fall back to the store with the most visits."""
    receipts = get_customer_receipts(data)
    store_visits = receipts.groupBy("customer_id", "transaction_store_id").agg(
        F.count("*").alias("visits"),
        F.max(F.struct(_recency_sort_key().alias("recency"), "transaction_id")).alias(
            "latest"
        ),
    )
    on_streak = F.col("streak_store").eqNullSafe(F.col("transaction_store_id"))
    sort_key = F.struct(
        on_streak.alias("on_streak"), "visits", "latest", "transaction_store_id"
    )
    return (
        store_visits.join(_find_streak_stores(receipts), "customer_id")
        .groupBy("customer_id")
        .agg(F.max(sort_key).alias("best"), F.sum("visits").alias("all_visits"))
        .select(
            "customer_id",
            F.col("best.transaction_store_id").alias("customer_primary_store"),
            F.when(F.col("best.on_streak"), "last_three")
            .otherwise("most_visits")
            .alias("chosen_by"),
            (F.col("best.visits") / F.col("all_visits")).alias("visit_share"),
        )
    )


def build_customer_profiles(data: RetailData) -> DataFrame:
    """Return each customer's metrics, segments and primary store; null for non-buyers."""
    buyers = segment_buyers(
        aggregate_visits_with_primary_store(data), data, data.analysis_time
    )
    return add_missing_customers(buyers, data).select(*PROFILE_COLUMNS)


def store_shares(data: RetailData) -> DataFrame:
    """Return each customer's receipt share by store and timestamp; non-buyers get a null row."""
    store_visits = _aggregate_visits_by_store_and_time(get_customer_receipts(data))
    totals = store_visits.groupBy("customer_id").agg(
        F.sum("receipt_count").alias("all_receipts")
    )
    shares = join_aggregate(store_visits, totals, ["customer_id"]).select(
        "customer_id",
        "transaction_store_id",
        "transaction_datetime",
        (F.col("receipt_count") / F.col("all_receipts")).alias("transaction_share"),
    )
    return union_by_name([shares, find_non_buyers(data)])


def rank_receipts_by_recency(data: RetailData) -> DataFrame:
    """Number each customer's receipts as ``rn``: null timestamps first, then newest to oldest."""
    newest_first = {
        "age": time_literal(datetime.max) - F.col("transaction_datetime"),
        "id_descending": F.bitwise_not("transaction_id"),
    }
    window = SlicedWindow.fit(
        data.receipts.withColumns(newest_first),
        ["customer_id"],
        list(newest_first),
        prepare=lambda sample: sample.join(data.cards, "customer_card_id"),
    )
    receipts = get_customer_receipts(data).withColumns(newest_first)
    ranked = window.apply(receipts, rn=sliced_window.row_number())
    return union_by_name(
        [
            ranked.select("customer_id", "transaction_store_id", "rn"),
            find_non_buyers(data).withColumn("rn", F.lit(1).cast("long")),
        ]
    )
