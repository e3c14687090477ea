"""Batch scoring jobs that apply a saved model as of a dataset's analysis date.

The analysis date can be any time after the model was trained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.models import (
    campaign_response,
    churn,
    clusters,
    recommendations,
    repurchase,
    spend,
)
from tillwise.operators.purchases import PAIR_KEY
from tillwise.sources.dataset import RetailData


def score_clusters(spark: SparkSession, data_dir: str, *, model_dir: str) -> DataFrame:
    """Assign customers to clusters with the scaler and centroids saved by ``customer_clusters``."""
    features_df = clusters.log_measures(RetailData.read(spark, data_dir))
    return clusters.ClusterModel.load(spark, model_dir).label(features_df)


def score_churn(spark: SparkSession, data_dir: str, *, model_dir: str) -> DataFrame:
    """Predict 90-day churn probability with the model saved by ``churn_model``."""
    data = RetailData.read(spark, data_dir)
    return churn.score(data, data.analysis_time, model_dir).select(
        "customer_id", "churn_score"
    )


def score_spend(spark: SparkSession, data_dir: str, *, model_dir: str) -> DataFrame:
    """Predict customer spend over the next 90 days with the model saved by ``spend_forecast``."""
    data = RetailData.read(spark, data_dir)
    return spend.score(data, data.analysis_time, model_dir).select(
        "customer_id", "predicted_spend"
    )


def score_repurchase(
    spark: SparkSession, data_dir: str, *, model_dir: str
) -> DataFrame:
    """Predict group repurchase probability with the model saved by ``group_repurchase_model``."""
    data = RetailData.read(spark, data_dir)
    return repurchase.score(data, data.analysis_time, model_dir).select(
        *PAIR_KEY, "repurchase_score"
    )


def score_products(
    spark: SparkSession, data_dir: str, *, model_dir: str, count: int = 10
) -> DataFrame:
    """Recommend new products to each customer with the model saved by ``sku_recommendations``."""
    data = RetailData.read(spark, data_dir)
    purchases_df = recommendations.purchase_sets(data, data.analysis_time)
    return recommendations.recommend(purchases_df, model_dir, count)


def score_response(spark: SparkSession, data_dir: str, *, model_dir: str) -> DataFrame:
    """Predict an offer's spend uplift with the model saved by ``campaign_response_model``."""
    return campaign_response.score(RetailData.read(spark, data_dir), model_dir)
