"""Predict the probability that a customer makes no purchase in the next 90 days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.times import days_before
from tillwise.models.linear import LinearModel, fit_logistic
from tillwise.models.snapshots import HORIZON_DAYS, activity_features, customer_snapshot
from tillwise.sources.dataset import RetailData


def churned() -> Column:
    return F.col("next_receipts") == 0


def fit(snapshot: DataFrame) -> LinearModel:
    return fit_logistic(snapshot, activity_features(), churned())


def train(data: RetailData, cutoff: Column, model_dir: str) -> None:
    """Train on the latest complete horizon as of ``cutoff`` and save the model."""
    model = fit(customer_snapshot(data, days_before(cutoff, HORIZON_DAYS)))
    model.save(data.spark, f"{model_dir}/churn")


def score(data: RetailData, cutoff: Column, model_dir: str) -> DataFrame:
    """Return the snapshot at ``cutoff`` with the saved model's ``churn_score``."""
    model = LinearModel.load(data.spark, f"{model_dir}/churn")
    snapshot = customer_snapshot(data, cutoff)
    return snapshot.withColumn("churn_score", model.probability(activity_features()))
