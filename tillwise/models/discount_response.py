"""Estimate how receipt line quantity responds to the discount rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.sources.dataset import RetailData


def quantity_response(data: RetailData) -> DataFrame:
    """Fit a least-squares regression of log quantity on discount rate for each product group.

    ``quantity_factor`` is the fitted quantity multiplier per ten percentage points of discount.
    """
    discount = F.col("sku_discount")
    lines = data.receipt_lines.filter(
        (F.col("sku_amount") > 0)
        & (F.col("sku_summ") > 0)
        & discount.between(0, F.col("sku_summ"))
    )
    # Divide as decimals so equal rates cast to identical doubles and a constant rate is detected.
    rate = F.when(discount == 0, 0.0).otherwise(money.discount_rate().cast("double"))
    observations = lines.join(data.skus, "sku_id").select(
        "group_id", rate.alias("x"), F.ln("sku_amount").alias("y")
    )
    has_variance = F.min("x") < F.max("x")
    fitted = observations.groupBy("group_id").agg(
        F.count("*").alias("line_count"),
        F.when(has_variance, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(has_variance, F.regr_slope("y", "x")).alias("slope"),
    )
    return fitted.withColumn("quantity_factor", F.exp(F.col("slope") / 10))
