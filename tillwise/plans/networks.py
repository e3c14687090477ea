"""Jobs for market basket analysis, household linkage and customer similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import baskets, group_sets, similarity
from tillwise.operators.households import link_households
from tillwise.sources.dataset import RetailData


def sku_pair_rules(spark: SparkSession, data_dir: str, *, top_n: int = 5) -> DataFrame:
    """Return each product's most frequently co-purchased products, with confidence and lift."""
    return baskets.get_top_co_purchases(RetailData.read(spark, data_dir), top_n)


def approx_frequent_sku_pairs(
    spark: SparkSession, data_dir: str, *, min_support: float = 0.002
) -> DataFrame:
    """Find the most frequently co-purchased product pairs chain-wide."""
    return baskets.find_frequent_pairs(RetailData.read(spark, data_dir), min_support)


def frequent_group_sets(
    spark: SparkSession, data_dir: str, *, min_support: float = 0.01
) -> DataFrame:
    """Mine receipts for all frequent itemsets of product groups, for use in bundle offers."""
    return group_sets.frequent_group_sets(RetailData.read(spark, data_dir), min_support)


def anchor_skus(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Score products as cross-sell anchors using PageRank on the co-purchase graph."""
    return baskets.compute_anchor_scores(
        RetailData.read(spark, data_dir), damping, tolerance
    )


def households(
    spark: SparkSession, data_dir: str, *, max_customers_per_contact: int = 10
) -> DataFrame:
    """Link customers into households by shared email or phone and report their average check."""
    return link_households(RetailData.read(spark, data_dir), max_customers_per_contact)


def similar_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_skus: int = 10,
    threshold: float = 0.5,
    hashes_per_band: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Find customers with similar product sets, such as lookalikes or duplicate accounts.

    There are no false positives. The false negative rate is about 2% at the threshold, lower for
    more similar pairs, and zero for identical sets. Whether a pair is found is independent of other
    customers. Each extra hash per band doubles the number of bands and cuts unrelated candidate
    pairs to about a fifth; increase ``hashes_per_band`` when those pairs outnumber the band rows.
    """
    data = RetailData.read(spark, data_dir)
    return similarity.find_similar_customers(
        data, min_skus, threshold, hashes_per_band, seed
    )
