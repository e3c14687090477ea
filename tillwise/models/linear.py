"""Linear models fitted with MLlib and scored with native column expressions."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Table, create_single_row_df

Features = Mapping[str, Column]

INTERCEPT = "intercept"
# L2 penalties keep logistic weights finite on separable data and make collinear linear fits unique.
LOGISTIC_RIDGE = 1e-3
LEAST_SQUARES_RIDGE = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """Model weights keyed by feature name; missing weights default to zero."""

    weights: Mapping[str, float]

    def value(self, features: Features) -> Column:
        terms = [
            column * self.weights.get(name, 0.0) for name, column in features.items()
        ]
        return sum(terms, F.lit(self.weights.get(INTERCEPT, 0.0)))

    def probability(self, features: Features) -> Column:
        return 1 / (1 + F.exp(-self.value(features)))

    def save(self, spark: SparkSession, path: str) -> None:
        entries = F.create_map(
            *[F.lit(part) for entry in self.weights.items() for part in entry]
        )
        Table(spark, path).replace(
            create_single_row_df(spark, F.explode(entries).alias("feature", "weight"))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(dict(Table(spark, path).read().collect()))


def _fit(
    estimator: Estimator,
    df: DataFrame,
    features: Features,
    label: Column,
    weight: Column,
    fallback_intercept: Callable[[float, int], float],
) -> LinearModel:
    """Fit on non-constant features only, as constant ones break MLlib's normal-equation solver.

    If the label or all features are constant, return an intercept-only model using
    ``fallback_intercept(label_sum, row_count)``.
    """
    columns = {**features, "label": label, "weight": weight}
    examples = materialize(
        df.select(
            *[column.cast("double").alias(name) for name, column in columns.items()]
        )
    )
    variance_checks = [(F.min(name) < F.max(name)).alias(name) for name in columns]
    totals = [F.sum("label").alias("total"), F.count("*").alias("size")]
    summary = examples.agg(*variance_checks, *totals).first()
    feature_cols = [name for name in features if summary[name]]
    if not (feature_cols and summary["label"]):
        return LinearModel(
            {INTERCEPT: fallback_intercept(summary["total"] or 0.0, summary["size"])}
        )
    fitted = estimator.fit(
        examples.withColumn("features", array_to_vector(F.array(*feature_cols)))
    )
    weights = zip(feature_cols, fitted.coefficients.toArray().tolist())
    return LinearModel({INTERCEPT: fitted.intercept, **dict(weights)})


def fit_logistic(df: DataFrame, features: Features, label: Column) -> LinearModel:
    """Fit a logistic regression, falling back to the smoothed base rate on degenerate input."""

    def log_odds(positives: float, row_count: int) -> float:
        return math.log((positives + 1) / (row_count - positives + 1))

    # Newton steps need far fewer passes than gradient steps, and don't amplify rounding errors.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=LOGISTIC_RIDGE, tol=1e-3
    )
    return _fit(estimator, df, features, label, F.lit(1), log_odds)


def fit_least_squares(
    df: DataFrame,
    features: Features,
    label: Column,
    *,
    weight: Column | float = 1,
    intercept: bool = True,
) -> LinearModel:
    """Fit weighted least squares in one pass, falling back to the mean on degenerate input."""

    def mean(total: float, row_count: int) -> float:
        return total / row_count if intercept and row_count else 0.0

    estimator = LinearRegression(
        regParam=LEAST_SQUARES_RIDGE,
        weightCol="weight",
        fitIntercept=intercept,
        solver="normal",
    )
    return _fit(estimator, df, features, label, F.lit(weight), mean)
