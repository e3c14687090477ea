"""Data quality checks for consistency across stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.schema import LOADABLE_TABLES, TABLES
from tillwise.skew.keyed import union_by_name
from tillwise.sources.dataset import RetailData


def find_orphan_keys(data: RetailData) -> DataFrame:
    """Return foreign key values missing from their parent table, with a row count for each."""

    def find_missing_keys(table: str, column: str, parent: str) -> DataFrame:
        key_counts = (
            data.table(table).groupBy(column).agg(F.count("*").alias("row_count"))
        )
        return key_counts.join(data.table(parent), column, "left_anti").select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("missing_id"),
            "row_count",
        )

    return union_by_name(
        find_missing_keys(spec.name, column, parent)
        for spec in LOADABLE_TABLES
        for column, parent in spec.parents.items()
        if TABLES[parent].key == (column,)
    )


def find_unknown_stores(data: RetailData) -> DataFrame:
    """Return stored, inserted and updated receipts whose store has no price list."""
    stores = data.store_prices.select("transaction_store_id").distinct()

    def find_unmatched_rows(df: DataFrame, table: str, id_col: str) -> DataFrame:
        return df.join(stores, "transaction_store_id", "left_anti").select(
            F.lit(table).alias("table_name"),
            F.col(id_col).alias("row_id"),
            "transaction_id",
            "transaction_store_id",
        )

    upserts = data.receipt_changes.filter(F.col("change_kind").isin("insert", "update"))
    return find_unmatched_rows(data.receipts, "receipts", "transaction_id").union(
        find_unmatched_rows(upserts, "receipt_changes", "change_id").distinct()
    )


def find_unreconciled_receipts(data: RetailData) -> DataFrame:
    """Return receipts with no lines, a total that differs from their lines, or unbalanced lines."""
    is_unbalanced = F.col("sku_summ_paid") + F.col("sku_discount") != F.col("sku_summ")
    line_totals = data.receipt_lines.groupBy("transaction_id").agg(
        F.count("*").alias("line_count"),
        F.sum("sku_summ").alias("lines_summ"),
        F.count_if(is_unbalanced).alias("unbalanced_lines"),
    )
    lines_summ = money.or_zero(F.col("lines_summ"))
    reconciliation = data.receipts.join(line_totals, "transaction_id", "left").select(
        "transaction_id",
        "transaction_store_id",
        "transaction_summ",
        money.or_zero(F.col("line_count")).alias("line_count"),
        lines_summ.cast(money.TOTAL).alias("lines_summ"),
        (F.col("transaction_summ") - lines_summ).cast(money.TOTAL).alias("difference"),
        money.or_zero(F.col("unbalanced_lines")).alias("unbalanced_lines"),
    )
    return reconciliation.filter(
        "line_count = 0 OR difference <> 0 OR unbalanced_lines > 0"
    )


def find_mispriced_sales(data: RetailData) -> DataFrame:
    """Return products that a store sold with a missing, zero or below-cost retail price.

    Valid lines are filtered out first, so only the few mispriced lines are aggregated.
    """
    join_keys = ["transaction_store_id", "sku_id"]
    retail_price = F.col("sku_retail_price")
    pricing_issue = (
        F.when(retail_price.isNull(), "no_price")
        .when(retail_price == 0, "zero_retail")
        .when(retail_price < F.col("sku_purchase_price"), "below_cost")
    )
    return (
        data.receipt_lines.join(data.receipts, "transaction_id")
        .join(data.store_prices, join_keys, "left")
        .filter(pricing_issue.isNotNull())
        .groupBy(*join_keys, pricing_issue.alias("problem"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("transaction_id").alias("receipt_count"),
            money.total("sku_summ_paid").cast("double").alias("summ_paid"),
            F.max("transaction_datetime").alias("last_sold"),
        )
    )
