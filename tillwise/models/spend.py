"""Forecast each customer's spend over the next 90 days.

The forecast targets the median, which minimises absolute error: zero if the churn probability
exceeds 50%, and otherwise a fitted linear combination of baseline and recent spend.
The model has no intercept, so it scales from the lowest spenders to the highest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.times import days_before
from tillwise.models import churn
from tillwise.models.linear import Features, LinearModel, fit_least_squares
from tillwise.models.snapshots import HORIZON_DAYS, activity_features, customer_snapshot
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize


def _features() -> Features:
    retention_weight = F.greatest(1 - 2 * F.col("churn_score"), F.lit(0.0))
    baseline = F.col("usual_spend")
    # Returns can make quarterly spend exceed annual spend, so cap it at the annual total.
    recent = F.least(
        F.greatest("previous_spend", F.lit(0.0)), F.greatest("year_spend", F.lit(0.0))
    )
    return {
        "usual_spend": retention_weight * baseline,
        "latest_spend": retention_weight * recent,
    }


def train(data: RetailData, cutoff: Column, model_dir: str) -> None:
    """Train and save the churn and spend models on the latest complete horizon as of ``cutoff``."""
    snapshot = materialize(customer_snapshot(data, days_before(cutoff, HORIZON_DAYS)))
    churn_model = churn.fit(snapshot)
    scored = snapshot.withColumn(
        "churn_score", churn_model.probability(activity_features())
    )
    # Variance grows in proportion to spend, so use inverse-variance weights.
    weight = 1 / (F.col("usual_spend") + 1)
    label = F.col("next_spend")
    spend_model = fit_least_squares(
        scored, _features(), label, weight=weight, intercept=False
    )
    churn_model.save(data.spark, f"{model_dir}/churn")
    spend_model.save(data.spark, f"{model_dir}/spend")


def score(data: RetailData, cutoff: Column, model_dir: str) -> DataFrame:
    """Return the snapshot at ``cutoff`` with the saved model's ``predicted_spend``."""
    spend_model = LinearModel.load(data.spark, f"{model_dir}/spend")
    forecast = F.greatest(spend_model.value(_features()), F.lit(0.0))
    return churn.score(data, cutoff, model_dir).withColumn("predicted_spend", forecast)
