"""Chain-wide trend reports: segment transitions, cohort retention, margins and discount bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.functions.times import month_number, month_start
from tillwise.operators import customers, purchases
from tillwise.operators.purchases import filter_dated, filter_known_groups
from tillwise.schema import TIME
from tillwise.skew.keyed import union_by_name
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_single_row_df


def _aggregate_visits_at_cutoffs(data: RetailData, months: int) -> DataFrame:
    """Compute each buyer's visit totals before every cutoff, numbered 0 (earliest) to ``months``.

    Receipts are aggregated once, under the first cutoff that includes them, and only those partial
    aggregates are replicated to later cutoffs.
    """
    months_ago = month_number(data.analysis_time) - month_number(
        F.col("transaction_datetime")
    )
    receipts = purchases.get_customer_receipts(data).filter(months_ago > 0)
    receipts = receipts.withColumn(
        "cutoff", F.greatest(months + 1 - months_ago, F.lit(0))
    )
    return (
        customers.aggregate_visits(receipts, "cutoff")
        .withColumn("cutoff", F.explode(F.sequence("cutoff", F.lit(months))))
        .groupBy("customer_id", "cutoff")
        .agg(*customers.visit_rollup_aggs())
    )


def count_segment_transitions(data: RetailData, months: int) -> DataFrame:
    """Count customers by previous and current segment at the last ``months`` month starts."""
    cutoff_date = F.add_months(
        month_start(data.analysis_time), F.col("cutoff") - months
    )
    num_customers = data.customers.count()
    labelled = customers.with_rank_labels(
        _aggregate_visits_at_cutoffs(data, months), "cutoff", num_customers
    )
    labelled = customers.with_churn(labelled, cutoff_date.cast(TIME))
    previous_segment = F.lag("customer_segment").over(
        Window.partitionBy("customer_id").orderBy("cutoff")
    )
    buyer_transitions = materialize(
        customers.with_segment_number(labelled, data)
        .withColumn("previous_segment", previous_segment)
        .groupBy(
            "cutoff",
            "previous_segment",
            F.col("customer_segment").alias("current_segment"),
        )
        .count()
    )
    # Customers with no purchases yet have a null segment; count them as all customers minus buyers.
    cutoffs = F.explode(F.sequence(F.lit(0), F.lit(months))).alias("cutoff")
    total_counts = create_single_row_df(
        data.spark, cutoffs, F.lit(num_customers).alias("count")
    )
    negated_buyer_counts = buyer_transitions.select(
        "cutoff", (-F.col("count")).alias("count")
    )
    return (
        union_by_name([buyer_transitions, total_counts, negated_buyer_counts])
        .filter(F.col("cutoff") > 0)
        .groupBy(
            cutoff_date.alias("month_start"), "previous_segment", "current_segment"
        )
        .agg(F.sum("count").alias("customer_count"))
        .filter(F.col("customer_count") > 0)
    )


def compute_cohort_retention(data: RetailData) -> DataFrame:
    """Compute customer retention and spend by first-purchase month and months elapsed."""
    month = month_start(F.col("transaction_datetime")).alias("month")
    active_months = (
        filter_dated(purchases.get_customer_receipts(data))
        .groupBy("customer_id", month)
        .agg(money.total("transaction_summ").alias("summ"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = month_number(F.col("month")) - month_number(F.col("cohort_month"))
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy(
            "cohort_month", months_since.cast("long").alias("months_since")
        )
        .agg(F.count("*").alias("active_customers"), F.sum("summ").alias("summ"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            F.col("summ").cast("double").alias("receipts_summ"),
        )
    )


def _line_margin() -> Column:
    return money.margin(F.col("sku_summ_paid"), money.line_cost())


def _reported_sum(name: str) -> Column:
    return money.or_zero(F.sum(name)).cast("double").alias(name)


def compute_margin_rollup(data: RetailData) -> DataFrame:
    """Roll up revenue, discounts, margin and distinct customers by month, store and group.

    Amounts are summed in the same partitions where a store's lines are priced. Distinct counts are
    computed separately, on ids only, by aggregating first per receipt and then per customer.
    """
    month, store, group = dimensions = [
        "month_start",
        "transaction_store_id",
        "group_id",
    ]
    amount_cols = ["summ_paid", "discount", "margin"]
    subtotal_grains = ["store", "month", "total"]

    def prepare_lines(lines: DataFrame) -> DataFrame:
        return filter_known_groups(filter_dated(lines)).withColumn(
            month, month_start(F.col("transaction_datetime"))
        )

    def expand_to_grains(df: DataFrame, grains: Column) -> DataFrame:
        return df.withColumn("grain", F.explode(grains)).withColumns(
            {
                month: F.when(F.col("grain") != "total", F.col(month)),
                store: F.when(F.col("grain").isin("group", "store"), F.col(store)),
                group: F.when(F.col("grain") == "group", F.col(group)),
            }
        )

    sums = (
        prepare_lines(purchases.price_lines_by_store_bucket(data))
        .groupBy(*dimensions)
        .agg(
            F.sum("sku_summ_paid").alias("summ_paid"),
            F.sum("sku_discount").alias("discount"),
            F.sum(_line_margin()).alias("margin"),
            F.count_if(F.col("sku_purchase_price").isNull()).alias("unpriced_lines"),
        )
    )
    receipt_groups = (
        prepare_lines(purchases.get_customer_lines(data))
        .select("customer_id", "transaction_id", *dimensions)
        .withColumn(group, F.explode(F.array(group, F.lit(None))))
        .distinct()
    )
    # A receipt has one month and one store, so the null-group rows are additive at coarser grains.
    grains = F.when(F.col(group).isNotNull(), F.lit(["group"])).otherwise(
        F.lit(subtotal_grains)
    )
    counts = (
        expand_to_grains(receipt_groups, grains)
        .groupBy("customer_id", "grain", *dimensions)
        .count()
        .groupBy("grain", *dimensions)
        .agg(
            F.sum("count").alias("receipt_count"), F.count("*").alias("customer_count")
        )
    )
    return (
        union_by_name(
            [counts, expand_to_grains(sums, F.lit(["group", *subtotal_grains]))]
        )
        .groupBy("grain", *dimensions)
        .agg(
            F.sum("receipt_count").alias("receipt_count"),
            money.or_zero(F.sum("customer_count")).alias("customer_count"),
            *map(_reported_sum, amount_cols),
            F.sum("unpriced_lines").alias("unpriced_lines"),
        )
    )


def aggregate_discount_bands(data: RetailData) -> DataFrame:
    """Aggregate line count, distinct customers, units and margin by group and discount band."""
    lines = filter_known_groups(purchases.get_customer_lines(data)).filter(
        (F.col("sku_summ") > 0) & (F.col("sku_discount") >= 0)
    )
    depth = money.discount_depth(money.discount_rate()).try_cast("long")
    band = F.when(F.col("sku_discount") == 0, 0).otherwise(depth)
    group_line_count = F.sum("line_count").over(Window.partitionBy("group_id"))
    return (
        purchases.with_prices(lines, data)
        .withColumns(
            {"margin": _line_margin(), "units": F.col("sku_amount").cast(money.TOTAL)}
        )
        .groupBy("group_id", band.alias("depth_band"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            _reported_sum("units"),
            _reported_sum("margin"),
        )
        .select(
            "group_id",
            "depth_band",
            "line_count",
            "customer_count",
            "units",
            (F.col("line_count") / group_line_count).alias("line_share"),
            "margin",
        )
    )
