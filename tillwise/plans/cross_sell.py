"""Jobs that generate cross-sell offers and their candidate lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cross_sell, groups
from tillwise.operators.cross_sell import (
    ANY_STORE_LIMITS,
    PRIMARY_STORE_LIMITS,
    CrossSellLimits,
)
from tillwise.sources.dataset import RetailData


def stable_group_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: CrossSellLimits = PRIMARY_STORE_LIMITS,
) -> DataFrame:
    """Select active customer-group pairs with regular purchases as cross-sell targets."""
    metrics = groups.pair_metrics(RetailData.read(spark, data_dir))
    return cross_sell.first_pairs(
        cross_sell.regular_pairs(metrics, limits), limits.groups
    )


def irregular_group_sample(
    spark: SparkSession, data_dir: str, *, limits: CrossSellLimits = ANY_STORE_LIMITS
) -> DataFrame:
    """Select active customer-group pairs with irregular purchases as cross-sell targets."""
    metrics = groups.pair_metrics(RetailData.read(spark, data_dir))
    return cross_sell.first_pairs(
        cross_sell.irregular_pairs(metrics, limits), limits.groups
    )


def any_store_sku_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced products each customer bought in each store, with unit margins."""
    return cross_sell.bought_products(RetailData.read(spark, data_dir))


def primary_store_sku_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced products each customer bought in their primary store, with margins."""
    return cross_sell.primary_store_products(RetailData.read(spark, data_dir))


def sku_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each primary-store candidate product's share of its group's receipts."""
    return cross_sell.primary_store_shares(RetailData.read(spark, data_dir))


def sku_share_integer(
    spark: SparkSession, data_dir: str, *, limits: CrossSellLimits = ANY_STORE_LIMITS
) -> DataFrame:
    """Flag the irregular pairs' products: 1 if present in every receipt of their group, else 0."""
    pairs = irregular_group_sample(spark, data_dir, limits=limits)
    candidates = cross_sell.any_store_candidates(
        RetailData.read(spark, data_dir), pairs
    )
    return candidates.select(*cross_sell.NAMED_PRODUCT, "ratio").distinct()


def cross_sell_primary_store(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: CrossSellLimits = PRIMARY_STORE_LIMITS,
) -> DataFrame:
    """Generate offers on products from regularly bought groups at the customer's primary store.

    ``limits.groups`` caps pairs chain-wide here, but per customer in ``cross_sell_best_sku``.
    """
    data = RetailData.read(spark, data_dir)
    return cross_sell.primary_store_offers(data, groups.pair_metrics(data), limits)


def cross_sell_any_store(
    spark: SparkSession, data_dir: str, *, limits: CrossSellLimits = ANY_STORE_LIMITS
) -> DataFrame:
    """Generate offers on products from irregularly bought groups, at any store of purchase."""
    data = RetailData.read(spark, data_dir)
    return cross_sell.any_store_offers(data, groups.pair_metrics(data), limits)


def cross_sell_best_sku(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: CrossSellLimits = PRIMARY_STORE_LIMITS,
) -> DataFrame:
    """Offer every customer the highest-margin product in each of their top regular groups."""
    data = RetailData.read(spark, data_dir)
    return cross_sell.best_sku_offers(data, groups.pair_metrics(data), limits)
