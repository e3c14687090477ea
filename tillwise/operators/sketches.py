"""Approximate aggregations using fixed-size sketches, which avoid shuffling the underlying rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.times import month_number, month_start
from tillwise.operators import customers, purchases
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize

# HyperLogLog sketches of 2**13 registers take 8 kB and have a standard error of about 1.2%.
SKETCH_BITS = 13
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_segment_cutoffs(data: RetailData) -> DataFrame:
    """Estimate the average check and visit frequency thresholds between segment labels."""
    metrics = customers.with_check_and_frequency(
        customers.aggregate_visits(purchases.get_customer_receipts(data))
    )
    metrics = materialize(
        metrics.select("customer_average_check", "customer_frequency")
    )
    num_buyers, num_dated_buyers = metrics.agg(*map(F.count, metrics.columns)).first()
    num_customers = data.customers.count()

    def estimate_cutoff(
        measure: str, num_values: int, population: int, percent: int, direction: int
    ) -> Column:
        rank = max(min(population * percent // 100, num_values), 1)
        sort_key = F.col(f"customer_{measure}") * direction
        estimate = F.percentile_approx(
            sort_key, (rank - 0.5) / max(num_values, 1), QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(measure).alias("measure_name"),
            F.lit(percent).cast("long").alias("top_percent"),
            F.lit(population).cast("long").alias("population"),
            (estimate * direction).alias("cutoff"),
        )

    percents = customers.RANK_PERCENTS
    cutoffs = [
        estimate_cutoff("average_check", num_buyers, num_buyers, percent, -1)
        for percent in percents
    ]
    cutoffs += [
        estimate_cutoff("frequency", num_dated_buyers, num_customers, percent, 1)
        for percent in percents
    ]
    return metrics.agg(F.array(*cutoffs).alias("cutoffs")).select(F.inline("cutoffs"))


def reach_sketches(data: RetailData) -> DataFrame:
    """Return the line count and a mergeable HLL ``sketch`` of customers per group and month."""
    lines = purchases.filter_known_groups(
        purchases.filter_dated(purchases.get_customer_lines(data))
    )
    month = month_start(F.col("transaction_datetime")).alias("month_start")
    return lines.groupBy("group_id", month).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )


def estimate_rolling_reach(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct customers per group for each month and its trailing ``months`` window."""
    group_window = Window.partitionBy("group_id").orderBy(
        month_number(F.col("month_start"))
    )
    rolling_sketch = F.hll_union_agg("sketch").over(
        group_window.rangeBetween(1 - months, 0)
    )
    return sketches.select(
        "group_id",
        "month_start",
        "line_count",
        F.hll_sketch_estimate("sketch").alias("month_customers"),
        F.hll_sketch_estimate(rolling_sketch).alias("year_customers"),
    )


def estimate_reach_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct customers per group over a range of months, using only stored sketches."""
    sketches_in_range = sketches.filter(
        F.col("month_start").between(first_month, last_month)
    )
    reach = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches_in_range.groupBy("group_id").agg(reach.alias("customers"))


def estimate_sku_shares(data: RetailData) -> DataFrame:
    """Estimate, for each product sold, the share of its group's receipts that contain it."""
    sku_sketches = (
        data.receipt_lines.groupBy("sku_id")
        .agg(F.hll_sketch_agg("transaction_id", SKETCH_BITS).alias("sketch"))
        .join(data.skus.select("sku_id", "group_id"), "sku_id")
    )
    group_estimates = sku_sketches.groupBy("group_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("group_receipts")
    )
    sku_receipts = F.hll_sketch_estimate("sketch")
    sku_estimates = sku_sketches.select(
        "sku_id", "group_id", sku_receipts.alias("sku_receipts")
    )
    return sku_estimates.join(group_estimates, "group_id").select(
        "sku_id",
        "group_id",
        "sku_receipts",
        "group_receipts",
        F.least(F.col("sku_receipts") / F.col("group_receipts"), F.lit(1.0)).alias(
            "ratio"
        ),
    )
