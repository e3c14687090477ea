"""Jobs that build purchase history and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import prices, purchases, refresh
from tillwise.sources.catalog import publish_view
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.tables import Table


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipt lines enriched with customer, time, store, product group and store prices.

    Customers without a card, unused cards and receipts without lines each add a null-padded row.
    """
    return purchases.build_purchase_lines(RetailData.read(spark, data_dir))


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cost, list amount and amount paid per customer, receipt and product group."""
    history = purchases.purchase_history(RetailData.read(spark, data_dir))
    return publish_view(history, "purchase_history")


def refresh_purchase_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored purchase history for late-arriving, updated and deleted receipts."""
    data = RetailData.read(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    return refresh.refresh_history(data, output_path).read()


def price_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the price list and its revisions as validity periods per store and product."""
    table = Table(spark, f"{output_dir or new_scratch_path(spark)}/price_history")
    table.replace(prices.build_price_periods(RetailData.read(spark, data_dir)))
    return table.read()


def margin_at_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin per customer and group using the purchase price as of each sale."""
    return prices.compute_point_in_time_margins(RetailData.read(spark, data_dir))
