"""Merge price revisions into the price list and look up point-in-time prices for sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.operators import purchases
from tillwise.operators.purchases import PAIR_KEY
from tillwise.schema import ID, PRICE_CHANGES, STORE_PRICES, TEXT, TIME
from tillwise.skew import sliced_window
from tillwise.skew.keyed import top_n_per_key, with_match_flag, union_by_name
from tillwise.skew.sliced_window import SlicedWindow
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Table

PRICE_KEY = list(STORE_PRICES.key)
PRICE_COLUMNS = ["sku_purchase_price", "sku_retail_price"]


def _validate_revisions(data: RetailData) -> DataFrame:
    """Return the revisions with a rejection ``reason``, which is null for valid ones."""
    reason = (
        F.when(
            F.col(PRICE_COLUMNS[0]).isNull() | F.col(PRICE_COLUMNS[1]).isNull(),
            "missing_price",
        )
        .when(F.col("valid_from").isNull(), "missing_date")
        .when(~F.col("sku_known"), "unknown_sku")
    )
    flagged = with_match_flag(
        data.price_changes, data.skus.select("sku_id"), "sku_known"
    )
    return flagged.select(*PRICE_CHANGES.columns, reason.alias("reason"))


def _get_valid_revisions(data: RetailData) -> DataFrame:
    return _validate_revisions(data).filter(F.col("reason").isNull()).drop("reason")


def merge_revisions(data: RetailData, output_dir: str) -> DataFrame:
    """Upsert revisions effective by the analysis date into a persisted copy of the price list.

    Invalid revisions are written to a separate table. The copy tracks which revision set each
    price, so merging is idempotent and a log can be applied in batches.
    """
    schema = STORE_PRICES.schema.add("change_id", ID).add("valid_from", TIME)
    price_table = Table(
        data.spark,
        f"{output_dir}/store_prices",
        schema,
        PRICE_KEY,
        private=["valid_from"],
    )
    price_table.create(data.store_prices)
    rejected_table = Table(
        data.spark,
        f"{output_dir}/invalid_price_changes",
        PRICE_CHANGES.schema.add("reason", TEXT),
        ["change_id"],
    )
    rejected_table.upsert(
        _validate_revisions(data).filter(F.col("reason").isNotNull()).distinct()
    )

    effective_revisions = _get_valid_revisions(data).filter(
        F.col("valid_from") <= data.analysis_time
    )
    precedence = F.struct("valid_from", "change_id")
    applied_revisions = (
        price_table.read()
        .dropna(subset=["change_id"])
        .select(*PRICE_KEY, precedence.alias("held"))
    )
    latest_revisions = top_n_per_key(
        effective_revisions, PRICE_KEY, [precedence.desc()]
    ).join(applied_revisions, PRICE_KEY, "left")
    is_newer = F.col("held").isNull() | (precedence > F.col("held"))
    price_table.upsert(latest_revisions.filter(is_newer).select(*schema.names))
    return Table(data.spark, price_table.path).read()


def _build_price_versions(data: RetailData) -> DataFrame:
    """Union the base prices (null ``valid_from``) with the latest revision per key and date."""
    version_key = [*PRICE_KEY, "valid_from"]
    revisions = top_n_per_key(
        _get_valid_revisions(data), version_key, [F.desc("change_id")]
    )
    return union_by_name([data.store_prices, revisions])


def build_price_periods(data: RetailData) -> DataFrame:
    """Build contiguous validity periods per store and product, collapsing unchanged prices."""
    versions = materialize(_build_price_versions(data))
    window = SlicedWindow.fit(versions, PRICE_KEY, ["valid_from"])
    price_struct = F.struct(*PRICE_COLUMNS)
    with_previous = window.apply(
        versions, before=sliced_window.previous_value(price_struct)
    )
    changes = with_previous.filter(~price_struct.eqNullSafe(F.col("before")))
    periods = window.apply(
        changes, valid_to=sliced_window.next_value(F.col("valid_from"))
    )
    return periods.select(*PRICE_KEY, "valid_from", "valid_to", *PRICE_COLUMNS)


def with_cost_at_sale(lines: DataFrame, data: RetailData) -> DataFrame:
    """Add the ``sku_purchase_price`` effective at sale time, and its ``change_id``, to dated lines.

    This as-of join unions lines and price versions into one timeline per store and product, where
    each line takes the preceding version. Lines never fan out, however many versions there are.
    """
    versions = _build_price_versions(data).select(
        *PRICE_KEY,
        F.col("valid_from").alias("transaction_datetime"),
        F.lit(False).alias("is_sale"),
        F.struct("sku_purchase_price", "change_id").alias("version"),
    )
    events = materialize(
        union_by_name([lines.withColumn("is_sale", F.lit(True)), versions])
    )
    window = SlicedWindow.fit(
        events,
        PRICE_KEY,
        ["transaction_datetime", "is_sale"],
        spread_ties_by="transaction_id",
    )
    priced = window.apply(
        events, in_force=sliced_window.previous_value(F.col("version"))
    )
    return priced.filter("is_sale").select(*lines.columns, "in_force.*")


def compute_point_in_time_margins(data: RetailData) -> DataFrame:
    """Compute each customer-group pair's cost and margin from purchase prices at sale time."""
    lines = purchases.filter_known_groups(
        purchases.filter_dated(purchases.get_customer_lines(data))
    )
    sales = lines.groupBy(
        *PAIR_KEY, *PRICE_KEY, "transaction_id", "transaction_datetime"
    ).agg(
        F.count("*").alias("lines"),
        F.sum("sku_amount").alias("units"),
        F.sum("sku_summ_paid").alias("paid"),
    )
    cost = (F.col("sku_purchase_price") * F.col("units")).cast(money.COST)

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    return (
        with_cost_at_sale(sales, data)
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("lines").alias("line_count"),
            count_lines_where(F.col("change_id").isNotNull()).alias("revised_lines"),
            count_lines_where(F.col("sku_purchase_price").isNull()).alias(
                "unpriced_lines"
            ),
            money.or_zero(F.sum(cost)).cast("double").alias("group_cost"),
            money.or_zero(F.sum(money.margin(F.col("paid"), cost)))
            .cast("double")
            .alias("group_margin"),
        )
    )
