"""Estimate heterogeneous treatment effects with shrinkage and standard errors.

The inputs are R-learner residuals (Nie and Wager, 2021): ``surprise`` is the treatment minus its
propensity, and ``unexplained`` is the outcome minus its prediction. The effect is a weighted sum of
an intercept, main effects and interactions. Only their summed cross-products are collected to the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwise.sources.scratch import materialize

# Z-score of a one-sided 95% confidence bound.
CONFIDENCE_Z_SCORE = 1.645
# Prior standard deviations, as fractions of a customer's spend: a fixed value for the pooled
# effect, and candidates for the other terms, selected by marginal likelihood.
POOLED_PRIOR_STD = 0.25
INTERACTION_PRIOR_STDS = (1e-4, 0.02, 0.05, 0.1, 0.25)
FOLDS = 5


class FittedEffect(NamedTuple):
    """Model ``columns`` to save for :func:`estimate`, with cross-validation metrics."""

    columns: dict[str, Column]
    examples: int
    held_out_gain: float


def _fold_moments(
    residuals: DataFrame, terms: list[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each customer fold's row count and summed cross-products of terms and outcome."""
    values = [*(term * F.col("surprise") for term in terms), F.col("unexplained")]
    index_pairs = list(combinations_with_replacement(range(len(values)), 2))
    fold = F.pmod(F.xxhash64("customer_id"), F.lit(FOLDS)).alias("fold")
    sums = [F.sum(F.col("values")[i] * F.col("values")[j]) for i, j in index_pairs]
    values_df = materialize(residuals.select(fold, F.array(*values).alias("values")))
    sizes = np.zeros(FOLDS)
    moments = np.zeros((FOLDS, len(values), len(values)))
    row_idx, col_idx = zip(*index_pairs)
    for fold_id, size, *totals in (
        values_df.groupBy("fold").agg(F.count("*"), *sums).collect()
    ):
        sizes[fold_id] = size
        moments[fold_id][row_idx, col_idx] = moments[fold_id][col_idx, row_idx] = totals
    return sizes, moments


def _posterior(
    size: float, moments: np.ndarray, num_main_effects: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights' posterior mean and covariance, choosing the prior by empirical Bayes."""
    noise_variance = (
        moments[-1, -1] / size if size and moments[-1, -1] > 0 else math.inf
    )
    gram = moments[:-1, :-1] / noise_variance
    xty = moments[:-1, -1] / noise_variance
    term_counts = [1, num_main_effects, len(xty) - 1 - num_main_effects]

    def fit_with_prior(
        prior_stds: tuple[float, float],
    ) -> tuple[float, np.ndarray, np.ndarray]:
        prior_variances = np.repeat([POOLED_PRIOR_STD, *prior_stds], term_counts) ** 2
        covariance = np.linalg.inv(gram + np.diag(1 / prior_variances))
        mean = covariance @ xty
        log_evidence = (
            mean @ xty
            + np.linalg.slogdet(covariance)[1]
            - np.log(prior_variances).sum()
        )
        return log_evidence, mean, covariance

    return max(
        map(fit_with_prior, product(INTERACTION_PRIOR_STDS, repeat=2)),
        key=lambda x: x[0],
    )[1:]


def _held_out_gain(
    sizes: np.ndarray, moments: np.ndarray, num_main_effects: int
) -> float:
    """Return the fraction of residual variance explained by out-of-fold effect estimates."""
    total, squared_error = moments.sum(axis=0), 0.0
    for size, fold_moments in zip(sizes, moments):
        residual_coefs = np.append(
            -_posterior(sizes.sum() - size, total - fold_moments, num_main_effects)[0],
            1,
        )
        squared_error += residual_coefs @ fold_moments @ residual_coefs
    return float(1 - squared_error / total[-1, -1]) if total[-1, -1] else 0.0


def fit_effect(
    residuals: DataFrame, terms: list[Column], num_main_effects: int
) -> FittedEffect:
    """Fit weights for ``terms``, ordered as the intercept, main effects, then interactions."""
    sizes, moments = _fold_moments(residuals, terms)
    weights, covariance = _posterior(sizes.sum(), moments.sum(axis=0), num_main_effects)
    params = {
        "weights": weights,
        "error_root": np.linalg.cholesky(covariance).T.ravel(),
    }
    columns = {name: F.lit(values) for name, values in params.items()}
    return FittedEffect(
        columns, int(sizes.sum()), _held_out_gain(sizes, moments, num_main_effects)
    )


def estimate(model: Row, terms: Column) -> tuple[Column, Column]:
    """Return a saved model's effect estimate and standard error for an array of terms."""

    def weighted_sum(weights: Sequence[float]) -> Column:
        return sum(
            (terms[i] * float(w) for i, w in enumerate(weights) if w), F.lit(0.0)
        )

    cholesky_factor = np.reshape(model.error_root, (len(model.weights), -1))
    return weighted_sum(model.weights), F.sqrt(
        sum(weighted_sum(row) ** 2 for row in cholesky_factor)
    )
