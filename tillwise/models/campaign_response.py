"""Estimate each customer's change in spend after an offer, trained on the offer log.

Campaigns use a randomised holdout, so the difference between treatment and control is causal. The
effect is modelled on customer features as of the start of the offer's month. Spend is normalised
per customer so that neither high spenders nor the walk-in card dominate the fit, and every term
lies between -1 and 1 to keep the estimates bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillwise.functions.times import days_before, month_number
from tillwise.models.effects import CONFIDENCE_Z_SCORE, estimate, fit_effect
from tillwise.models.linear import Features, fit_least_squares
from tillwise.operators import experiments, purchases
from tillwise.skew.keyed import join_aggregate, union_by_name
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Table, create_single_row_df

# Lookback window, in months, for a customer's purchase rate (receipts per month).
PACE_MONTHS = 3
# The last this many days of completed offers are held out for validation.
TEST_DAYS = 120
# Prior mean and pseudo-count used to smooth the share of discounted lines.
USUAL_SHARE, PRIOR_LINES = 0.2, 4

_CUSTOMER_MONTH_KEYS = ["customer_id", "month"]


def _with_prior_totals(df: DataFrame, data: RetailData) -> DataFrame:
    """Add the customer's totals before each row's ``month``; null if they had no receipts.

    Data is pre-aggregated to one row per customer and month to keep window partitions small.
    """
    keys = ["customer_id", month_number(F.col("transaction_datetime")).alias("month")]
    receipts = purchases.filter_dated(purchases.get_customer_receipts(data)).select(
        *keys,
        F.lit(1).alias("receipts"),
        F.abs("transaction_summ").cast("double").alias("volume"),
    )
    discounted = (F.col("sku_discount") > 0).cast("int").alias("discounted")
    lines = purchases.filter_dated(purchases.get_customer_lines(data)).select(
        *keys, F.lit(1).alias("lines"), discounted
    )
    metric_cols = ["receipts", "volume", "lines", "discounted"]
    monthly_totals = (
        union_by_name([receipts, lines, df.select(*_CUSTOMER_MONTH_KEYS)])
        .groupBy(*_CUSTOMER_MONTH_KEYS)
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    prior_window = customer_window.rangeBetween(Window.unboundedPreceding, -1)
    prior_totals = monthly_totals.select(
        *_CUSTOMER_MONTH_KEYS,
        F.sum("receipts")
        .over(customer_window.rangeBetween(-PACE_MONTHS, -1))
        .alias("recent"),
        F.max(F.when(F.col("receipts") > 0, F.col("month")))
        .over(prior_window)
        .alias("last_month"),
        *[F.sum(name).over(prior_window).alias(name) for name in metric_cols],
    )
    return join_aggregate(df, prior_totals, _CUSTOMER_MONTH_KEYS)


def _total_or_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0))


def _customer_features() -> Features:
    share = (_total_or_zero("discounted") + USUAL_SHARE * PRIOR_LINES) / (
        _total_or_zero("lines") + PRIOR_LINES
    )
    return {
        "bargains": share - USUAL_SHARE,
        "activity": _total_or_zero("recent") / (_total_or_zero("recent") + PACE_MONTHS),
        "recency": F.coalesce(1 / (F.col("month") - F.col("last_month")), F.lit(0.0)),
    }


def _effect_terms() -> list[Column]:
    discount_usage, activity, recency = features = list(_customer_features().values())
    return [F.lit(1.0), *features, discount_usage * activity, discount_usage * recency]


def _spend_scale(chain_avg_check: float) -> Column:
    """Return typical monthly spend plus one receipt, smoothed towards the chain's average check."""
    avg_check = (_total_or_zero("volume") + chain_avg_check) / (
        _total_or_zero("receipts") + 1
    )
    return avg_check * (1 + _total_or_zero("recent") / PACE_MONTHS)


def examples(data: RetailData) -> DataFrame:
    """Return each completed offer with its ``spend`` and the customer's prior totals."""
    offers = experiments.get_completed_offers(data).withColumn(
        "month", month_number(F.col("sent_at"))
    )
    return materialize(
        _with_prior_totals(offers.filter(F.col("held_back").isNotNull()), data)
    )


def fit(offers: DataFrame) -> DataFrame:
    """Fit the model and return it as a single row.

    Campaigns missing a treatment or control group do not contribute to the effect.
    """
    stats = offers.agg(F.avg(F.col("volume") / F.col("receipts"))).first()
    chain_avg_check = stats[0] or 1.0
    treated = (~F.col("held_back")).cast("double")
    outcome = F.col("spend") / _spend_scale(chain_avg_check)
    covariates = {
        **_customer_features(),
        "receipts": F.log1p(_total_or_zero("receipts")),
    }
    prediction = fit_least_squares(offers, covariates, outcome).value(covariates)
    propensities = offers.groupBy("campaign_id").agg(F.avg(treated).alias("chance"))
    residuals = join_aggregate(offers, propensities, ["campaign_id"]).withColumns(
        {"surprise": treated - F.col("chance"), "unexplained": outcome - prediction}
    )
    fitted = fit_effect(residuals, _effect_terms(), len(_customer_features()))
    model = create_single_row_df(
        offers.sparkSession, F.lit(chain_avg_check).alias("chain_check")
    )
    return model.withColumns(fitted.columns)


def _with_response(df: DataFrame, model: Row) -> DataFrame:
    effect, std_error = (
        value * _spend_scale(model.chain_check)
        for value in estimate(model, F.col("terms"))
    )
    extra_spend = F.col("extra_spend")
    threshold = CONFIDENCE_Z_SCORE * F.col("extra_spend_error")
    response = F.when(extra_spend > threshold, "spends_more").when(
        extra_spend < -threshold, "spends_less"
    )
    return (
        df.withColumn("terms", F.array(*_effect_terms()))
        .withColumns({"extra_spend": effect, "extra_spend_error": std_error})
        .withColumn("response", response.otherwise("unclear"))
    )


def train(data: RetailData, model_dir: str) -> None:
    """Save out-of-time validation metrics and a model fitted on all completed offers."""
    offers = examples(data)
    cutoff = days_before(data.analysis_time, experiments.OFFER_DAYS + TEST_DAYS)
    train_offers = offers.filter(
        F.col("sent_at") <= days_before(cutoff, experiments.OFFER_DAYS)
    )
    predictions = _with_response(
        offers.filter(F.col("sent_at") > cutoff), fit(train_offers).first()
    )
    metrics = [
        F.avg("extra_spend").alias("predicted_effect"),
        *experiments.treatment_vs_control_aggs(),
    ]
    validation = predictions.groupBy("response").agg(*metrics)
    Table(data.spark, f"{model_dir}/campaign_response_validation").replace(validation)
    Table(data.spark, f"{model_dir}/campaign_response").replace(fit(offers))


def score(data: RetailData, model_dir: str) -> DataFrame:
    """Predict offer response at the analysis date for customers who bought before that month."""
    model = Table(data.spark, f"{model_dir}/campaign_response").read().first()
    customers = data.customers.select(
        "customer_id", month_number(data.analysis_time).alias("month")
    )
    scored = _with_response(
        _with_prior_totals(customers, data).filter("receipts > 0"), model
    )
    return scored.select("customer_id", "extra_spend", "extra_spend_error", "response")
