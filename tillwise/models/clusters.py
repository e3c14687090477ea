"""K-means customer segmentation on average check, frequency and churn rate."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import customers, purchases
from tillwise.sources.dataset import RetailData
from tillwise.sources.tables import Table, create_single_row_df

# Maps each standardised feature to its source column in the customer profile.
FEATURE_COLUMNS = {
    "check_z": "customer_average_check",
    "frequency_z": "customer_frequency",
    "churn_z": "customer_churn_rate",
}
CUSTOMERS_PER_TASK = 250_000


def log_measures(data: RetailData) -> DataFrame:
    """Return unscaled log features for customers with a dated receipt, clipping negatives to 0."""
    visits = customers.aggregate_visits(purchases.get_customer_receipts(data)).dropna(
        subset=["last_visit"]
    )
    metrics = customers.with_churn(
        customers.with_check_and_frequency(visits), data.analysis_time
    )
    log_cols = [
        F.log1p(F.greatest(source, F.lit(0.0))).alias(name)
        for name, source in FEATURE_COLUMNS.items()
    ]
    return metrics.select("customer_id", *log_cols)


def _standardised(means: list[float], stddevs: list[float]) -> dict[str, Column]:
    return {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
    }


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (F.col(name) - value) ** 2 for name, value in zip(FEATURE_COLUMNS, centre)
    )


@dataclass(frozen=True)
class ClusterModel:
    """Feature means and standard deviations, and the cluster centres ordered by cluster id."""

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, features_df: DataFrame, num_clusters: int, seed: int) -> ClusterModel:
        """Fit the model on the output of :func:`log_measures`."""
        count, means, stddevs = features_df.agg(
            F.count("*"),
            F.array(*map(F.avg, FEATURE_COLUMNS)),
            F.array(*map(F.stddev_pop, FEATURE_COLUMNS)),
        ).first()
        if not any(stddevs):  # Empty input, or all features are constant.
            origin = [0.0] * len(FEATURE_COLUMNS)
            return cls(origin, origin, [origin])
        feature_vector = array_to_vector(
            F.array(*_standardised(means, stddevs).values())
        )
        # K-means samples initial centres per partition, so the layout must depend only on the data.
        train_df = (
            features_df.repartition(
                math.ceil(count / CUSTOMERS_PER_TASK) + 3, "customer_id"
            )
            .sortWithinPartitions("customer_id")
            .select(feature_vector.alias("features"))
        )
        fitted = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01).fit(train_df)
        return cls(
            means,
            stddevs,
            sorted(centre.tolist() for centre in fitted.clusterCenters()),
        )

    def label(self, features_df: DataFrame) -> DataFrame:
        """Standardise :func:`log_measures` output and add the nearest centre's ``cluster_id``."""
        distances = [
            F.struct(
                _squared_distance(centre).alias("distance"),
                F.lit(cluster_id).cast("long").alias("number"),
            )
            for cluster_id, centre in enumerate(self.centres)
        ]
        scaled = features_df.withColumns(_standardised(self.means, self.spreads))
        return scaled.withColumn(
            "cluster_id", F.array_min(F.array(*distances))["number"]
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        fields = [F.lit(value).alias(name) for name, value in asdict(self).items()]
        Table(spark, f"{model_dir}/clusters").replace(
            create_single_row_df(spark, *fields)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ClusterModel:
        return cls(**Table(spark, f"{model_dir}/clusters").read().first().asDict())
