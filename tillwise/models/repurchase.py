"""Predict the probability that a customer repurchases a product group within 30 days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.times import (
    days_after,
    days_before,
    days_between,
    in_lookback_window,
)
from tillwise.models.linear import Features, LinearModel, fit_logistic
from tillwise.operators import purchases
from tillwise.operators.purchases import PAIR_KEY
from tillwise.sources.dataset import RetailData

HORIZON_DAYS = 30
LOOKBACK_DAYS = (30, 90, 365)

_LINE_COUNTS = ["past_lines", *[f"lines_{days}" for days in LOOKBACK_DAYS]]


def pair_snapshot(data: RetailData, cutoff: Column) -> DataFrame:
    """Return one row per customer and product group, with the ``bought_again`` label.

    Features are aggregated up to ``cutoff`` at both the pair and the customer level.
    """
    time = F.col("transaction_datetime")
    pairs = (
        purchases.filter_known_groups(purchases.get_customer_lines(data))
        .filter(time <= days_after(cutoff, HORIZON_DAYS))
        .groupBy(*PAIR_KEY)
        .agg(
            F.count_if(time <= cutoff).alias("past_lines"),
            *[
                F.count_if(in_lookback_window(time, cutoff, days)).alias(
                    f"lines_{days}"
                )
                for days in LOOKBACK_DAYS
            ],
            days_between(F.min(time), cutoff).alias("tenure_days"),
            days_between(F.max(F.when(time <= cutoff, time)), cutoff).alias(
                "idle_days"
            ),
            F.bool_or(time > cutoff).alias("bought_again"),
        )
        .filter(F.col("past_lines") > 0)
    )
    agg_funcs = {
        **dict.fromkeys(_LINE_COUNTS, F.sum),
        "tenure_days": F.max,
        "idle_days": F.min,
    }
    customer_window = Window.partitionBy("customer_id")
    return pairs.withColumns(
        {
            f"customer_{name}": agg(name).over(customer_window)
            for name, agg in agg_funcs.items()
        }
    )


def _features() -> Features:
    pair_cols = [*_LINE_COUNTS, "tenure_days", "idle_days"]
    return {
        name: F.log1p(name)
        for name in [*pair_cols, *[f"customer_{name}" for name in pair_cols]]
    }


def train(data: RetailData, cutoff: Column, model_dir: str) -> None:
    """Train on the latest complete horizon as of ``cutoff`` and save the model."""
    snapshot = pair_snapshot(data, days_before(cutoff, HORIZON_DAYS))
    model = fit_logistic(snapshot, _features(), F.col("bought_again"))
    model.save(data.spark, f"{model_dir}/repurchase")


def score(data: RetailData, cutoff: Column, model_dir: str) -> DataFrame:
    """Return the snapshot at ``cutoff`` with the saved model's ``repurchase_score``."""
    model = LinearModel.load(data.spark, f"{model_dir}/repurchase")
    snapshot = pair_snapshot(data, cutoff)
    return snapshot.withColumn("repurchase_score", model.probability(_features()))
