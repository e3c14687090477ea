"""Jobs that train, evaluate and apply machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.times import days_before
from tillwise.models import (
    campaign_response,
    churn,
    clusters,
    recommendations,
    repurchase,
    spend,
    uplift,
)
from tillwise.models.discount_response import quantity_response
from tillwise.models.snapshots import HORIZON_DAYS
from tillwise.operators.purchases import PAIR_KEY
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize, new_scratch_path


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 8,
    seed: int = 0,
    model_dir: str | None = None,
) -> DataFrame:
    """Segment customers by clustering on check, frequency and churn instead of fixed thresholds."""
    features = materialize(clusters.log_measures(RetailData.read(spark, data_dir)))
    model = clusters.ClusterModel.fit(features, count, seed)
    model.save(spark, model_dir or new_scratch_path(spark))
    return model.label(features)


def churn_model(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train a 90-day churn model; test it on the last 90 days against the churn rate baseline."""
    data = RetailData.read(spark, data_dir)
    model_path = model_dir or new_scratch_path(spark)
    cutoff = days_before(data.analysis_time, HORIZON_DAYS)
    churn.train(data, cutoff, model_path)
    return churn.score(data, cutoff, model_path).select(
        "customer_id",
        churn.churned().alias("churned"),
        F.col("customer_churn_rate").alias("baseline_rate"),
        "churn_score",
    )


def spend_forecast(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train a 90-day customer spend model and test it on the last 90 days."""
    data = RetailData.read(spark, data_dir)
    model_path = model_dir or new_scratch_path(spark)
    cutoff = days_before(data.analysis_time, HORIZON_DAYS)
    spend.train(data, cutoff, model_path)
    return spend.score(data, cutoff, model_path).select(
        "customer_id",
        "previous_spend",
        F.col("next_spend").alias("actual_spend"),
        "predicted_spend",
    )


def group_repurchase_model(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train a 30-day group repurchase propensity model and test it on the last 30 days."""
    data = RetailData.read(spark, data_dir)
    model_path = model_dir or new_scratch_path(spark)
    cutoff = days_before(data.analysis_time, repurchase.HORIZON_DAYS)
    repurchase.train(data, cutoff, model_path)
    predictions = repurchase.score(data, cutoff, model_path)
    return predictions.select(
        *PAIR_KEY, "past_lines", "bought_again", "repurchase_score"
    )


def sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    rank: int = recommendations.RANK,
    seed: int = 0,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a recommender for products new to each customer and test it on the last 90 days."""
    data = RetailData.read(spark, data_dir)
    model_path = model_dir or new_scratch_path(spark)
    cutoff = days_before(data.analysis_time, HORIZON_DAYS)
    purchase_sets = materialize(recommendations.purchase_sets(data, cutoff))
    recommendations.train(purchase_sets, model_path, rank, seed)
    return (
        recommendations.recommend(purchase_sets, model_path, count)
        .join(purchase_sets, "customer_id")
        .withColumn("bought_later", F.array_contains("later", F.col("sku_id")))
        .drop("skus", "later")
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how purchase quantity responds to discounts for each product group."""
    return quantity_response(RetailData.read(spark, data_dir))


def offer_uplift_model(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: float = 5,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a spend uplift model and predict for whom a ``depth`` percent discount is profitable.

    Results on held-out customers are written to the ``uplift_validation`` table in ``model_dir``.
    """
    data = RetailData.read(spark, data_dir)
    model_path = model_dir or new_scratch_path(spark)
    receipts = materialize(uplift.receipt_summaries(data))
    uplift.train(data, receipts, data.analysis_time, model_path)
    return uplift.score(data, receipts, data.analysis_time, model_path, depth)


def campaign_response_model(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Estimate an offer's incremental 30-day spend using past campaigns' control groups.

    ``response`` is ``spends_more`` or ``spends_less`` when the estimate is significant relative to
    its error, and ``unclear`` otherwise. For each class, ``campaign_response_validation`` in
    ``model_dir`` compares predicted and observed effects on offers later than the training set.
    """
    data = RetailData.read(spark, data_dir)
    model_path = model_dir or new_scratch_path(spark)
    campaign_response.train(data, model_path)
    return campaign_response.score(data, model_path)
