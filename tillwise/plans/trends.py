"""Chain-wide reporting jobs: trends, rollups and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import sketches, trends
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.tables import Table


def segment_migration(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Recompute customer segments at the start of each recent month and count the transitions."""
    return trends.count_segment_transitions(RetailData.read(spark, data_dir), months)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention and spend by months since first purchase."""
    return trends.compute_cohort_retention(RetailData.read(spark, data_dir))


def margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, discounts, margin and customer counts by month, store and product group."""
    return trends.compute_margin_rollup(RetailData.read(spark, data_dir))


def discount_depth_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and margin by product group and 5% discount band."""
    return trends.aggregate_discount_bands(RetailData.read(spark, data_dir))


def approx_segment_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate segment cutoffs so that customers can be labelled without a full ranking."""
    return sketches.estimate_segment_cutoffs(RetailData.read(spark, data_dir))


def approx_group_reach(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per product group, monthly and over a rolling 12-month window.

    Writes the ``reach_sketches`` table, which supports estimates for any other range of months.
    """
    sketch_table = Table(
        spark, f"{output_dir or new_scratch_path(spark)}/reach_sketches"
    )
    sketch_table.replace(sketches.reach_sketches(RetailData.read(spark, data_dir)))
    return sketches.estimate_rolling_reach(sketch_table.read())


def approx_sku_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's share of its group's receipts to shortlist cross-sell candidates."""
    return sketches.estimate_sku_shares(RetailData.read(spark, data_dir))
