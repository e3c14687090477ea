"""Estimate each customer's spend uplift from a discount.

Customers whose first receipt of an exposure period had a discount are compared with those whose
didn't. This is an R-learner (Nie and Wager, 2021): both the treatment and subsequent spend are
regressed on purchase history and the size of that receipt, and the effect is fitted to the
residuals. Per-customer effects are shrunk towards the pooled effect.
The data is observational, so unobserved confounders can't be ruled out; ``campaign_response``
uses randomised holdouts instead.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.functions.times import days_after, days_before, in_lookback_window
from tillwise.models.effects import CONFIDENCE_Z_SCORE, estimate, fit_effect
from tillwise.models.linear import Features, fit_least_squares, fit_logistic
from tillwise.models.snapshots import HORIZON_DAYS, activity_features, customer_snapshot
from tillwise.operators import purchases
from tillwise.skew.keyed import top_n_per_key
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Table, create_single_row_df

# The first receipt in this window determines treatment; the outcome covers the rest of the horizon.
EXPOSURE_DAYS = 30
# The effect is fitted separately for low, medium and high discount usage.
DISCOUNT_USAGE_BANDS = range(3)
# A feature is within the model's support up to this factor beyond its training range.
SUPPORT_FACTOR = 2


def receipt_summaries(data: RetailData) -> DataFrame:
    """Aggregate lines per dated receipt: line count, discounted lines, amount paid and margin."""
    lines = purchases.with_prices(
        purchases.filter_dated(purchases.get_customer_lines(data)), data
    )
    margin = money.margin(F.col("sku_summ_paid"), money.line_cost())
    return lines.groupBy(*purchases.RECEIPT_KEY).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("sku_discount") > 0).alias("discounted_lines"),
        F.sum("sku_summ_paid").alias("paid"),
        money.or_zero(F.sum(margin)).alias("margin"),
    )


def _build_customer_profiles(
    data: RetailData, receipts: DataFrame, cutoff: Column
) -> DataFrame:
    """Return the snapshot at ``cutoff`` with each customer's discount usage and margin rate."""
    purchase_stats = (
        receipts.filter(F.col("transaction_datetime") <= cutoff)
        .groupBy("customer_id")
        .agg(
            (F.sum("discounted_lines") / F.sum("lines")).alias("discount_share"),
            money.ratio(F.sum(F.abs("paid")), F.count("*")).alias("typical_check"),
            money.ratio(F.sum("margin"), F.sum("paid")).alias("margin_rate"),
        )
    )
    # Spend is normalised by this scale so that high spenders don't dominate the fit.
    scale = F.col("usual_spend") + F.col("typical_check") + 1
    snapshot = customer_snapshot(data, cutoff).drop("next_receipts", "next_spend")
    return snapshot.join(purchase_stats, "customer_id").withColumn("spend_scale", scale)


def _purchase_features() -> Features:
    return {
        "discount_share": F.col("discount_share"),
        "typical_check": F.log1p("typical_check"),
    }


def _effect_modifiers() -> Features:
    """Return the features, besides discount usage, that the treatment effect may depend on."""
    features = {**activity_features(), **_purchase_features()}
    return {
        name: features[name]
        for name in ("typical_check", "visits_expected", "visits_missed")
    }


def _usage_band_indicator(band_id: int) -> Column:
    """Return 1 if the customer's share of discounted lines falls into this band, otherwise 0."""
    band = F.least(
        F.floor(F.col("discount_share") * len(DISCOUNT_USAGE_BANDS)),
        F.lit(DISCOUNT_USAGE_BANDS[-1]),
    )
    return (band == band_id).cast("double")


def _effect_terms(feature_stats: Row) -> list[Column]:
    """Return the intercept, usage band indicators and band-by-modifier interactions.

    Modifiers are clipped to their training range and mean-centred.
    """
    modifiers = []
    for name, value in _effect_modifiers().items():
        low, high, mean = (F.lit(stat or 0.0) for stat in feature_stats[name])
        modifiers.append(F.least(F.greatest(value, low), high) - mean)
    bands = [_usage_band_indicator(band_id) for band_id in DISCOUNT_USAGE_BANDS]
    return [
        F.lit(1.0),
        *bands,
        *(band * modifier for band, modifier in product(bands, modifiers)),
    ]


def _build_training_examples(
    data: RetailData, receipts: DataFrame, cutoff: Column
) -> DataFrame:
    """Join profiles, exposure receipts and subsequent spend for the horizon before ``cutoff``."""
    start = days_before(cutoff, HORIZON_DAYS)
    exposure_end = days_after(start, EXPOSURE_DAYS)
    time = F.col("transaction_datetime")
    exposures = top_n_per_key(
        receipts.filter(in_lookback_window(time, exposure_end, EXPOSURE_DAYS)),
        ["customer_id"],
        [time, "transaction_id"],
    )
    outcomes = (
        receipts.filter((time > exposure_end) & (time <= cutoff))
        .groupBy("customer_id")
        .agg(money.total("paid").cast("double").alias("later_spend"))
    )
    profiles = _build_customer_profiles(data, receipts, start)
    return profiles.join(exposures, "customer_id").join(outcomes, "customer_id", "left")


def train(
    data: RetailData, receipts: DataFrame, cutoff: Column, model_dir: str
) -> None:
    """Fit the effect on the horizon before ``cutoff`` and save it with its covariance."""
    examples = materialize(_build_training_examples(data, receipts, cutoff))
    treated = (F.col("discounted_lines") > 0).cast("double")
    outcome = F.log1p(F.greatest("later_spend", F.lit(0.0)) / F.col("spend_scale"))
    covariates = {
        **activity_features(),
        **_purchase_features(),
        "exposure_lines": F.log("lines"),
    }
    treatment_residual = treated - fit_logistic(
        examples, covariates, treated
    ).probability(covariates)
    outcome_residual = outcome - fit_least_squares(examples, covariates, outcome).value(
        covariates
    )
    residuals = examples.withColumns(
        {"surprise": treatment_residual, "unexplained": outcome_residual}
    )

    aggs = [
        F.array(F.min(x), F.max(x), F.avg(x)).alias(name)
        for name, x in _effect_modifiers().items()
    ]
    feature_stats = materialize(examples.agg(*aggs))
    fitted = fit_effect(
        residuals, _effect_terms(feature_stats.first()), len(DISCOUNT_USAGE_BANDS)
    )
    Table(data.spark, f"{model_dir}/uplift").replace(
        feature_stats.withColumns(fitted.columns)
    )
    metrics = create_single_row_df(
        data.spark, F.lit(fitted.examples), F.lit(fitted.held_out_gain)
    )
    validation_table = Table(data.spark, f"{model_dir}/uplift_validation")
    validation_table.replace(metrics.toDF("customers", "held_out_gain"))


def score(
    data: RetailData,
    receipts: DataFrame,
    cutoff: Column,
    model_dir: str,
    discount_pct: float,
) -> DataFrame:
    """Predict each customer's incremental spend after a discount and whether it is profitable.

    An offer is recommended if the lower confidence bound of the incremental margin exceeds
    ``discount_pct`` percent of the customer's typical receipt. The bound uses each customer's own
    standard error, and customers outside the model's support never get an offer.
    """
    model = Table(data.spark, f"{model_dir}/uplift").read().first()
    terms = _effect_terms(model)

    def is_supported(name: str, value: Column) -> Column:
        low, high, _ = map(F.lit, model[name])
        return value.between(
            low - math.log(SUPPORT_FACTOR), high + math.log(SUPPORT_FACTOR)
        )

    effect, std_error = estimate(model, F.col("terms"))
    in_support = F.least(
        *[is_supported(*modifier) for modifier in _effect_modifiers().items()]
    )
    profiles = materialize(
        _build_customer_profiles(data, receipts, cutoff).withColumn(
            "terms", F.array(*terms)
        )
    )
    scored = profiles.withColumns({"uplift_score": effect, "uplift_error": std_error})

    def incremental_spend(error_bound: Column | float) -> Column:
        return F.expm1(F.col("uplift_score") - error_bound) * F.col("spend_scale")

    margin_rate = F.least(F.greatest("margin_rate", F.lit(0.0)), F.lit(1.0))
    cost = F.col("typical_check") * discount_pct / 100
    margin_lower_bound = (
        incremental_spend(CONFIDENCE_Z_SCORE * F.col("uplift_error")) * margin_rate
    )
    return scored.select(
        "customer_id",
        "uplift_score",
        "uplift_error",
        incremental_spend(0).alias("extra_spend"),
        (incremental_spend(0) * margin_rate).alias("extra_margin"),
        cost.alias("discount_cost"),
        (F.coalesce(in_support, F.lit(False)) & (margin_lower_bound > cost)).alias(
            "worth_offer"
        ),
    )
