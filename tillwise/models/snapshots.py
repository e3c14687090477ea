"""Point-in-time customer features, with labels from the following horizon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.functions.times import days_after, days_between, in_lookback_window
from tillwise.models.linear import Features
from tillwise.operators import customers, purchases
from tillwise.sources.dataset import RetailData

HORIZON_DAYS = 90
YEAR_DAYS = 365
LOOKBACK_DAYS = (30, HORIZON_DAYS, 180, YEAR_DAYS)


def customer_snapshot(data: RetailData, cutoff: Column) -> DataFrame:
    """Return one row per customer with a dated receipt at or before ``cutoff``.

    ``next_receipts`` and ``next_spend`` are labels covering the horizon after the cutoff. All
    other columns use only receipts up to the cutoff.
    """
    time = F.col("transaction_datetime")
    in_history = time <= cutoff
    in_horizon = time > cutoff

    def sum_spend(condition: Column) -> Column:
        return money.total(F.when(condition, F.col("transaction_summ"))).cast("double")

    totals = (
        purchases.get_customer_receipts(data)
        .filter(time <= days_after(cutoff, HORIZON_DAYS))
        .groupBy("customer_id")
        .agg(
            F.count_if(in_history).alias("receipt_count"),
            F.min(time).alias("first_visit"),
            F.max(F.when(in_history, time)).alias("last_visit"),
            *[
                F.count_if(in_lookback_window(time, cutoff, days)).alias(
                    f"receipts_{days}"
                )
                for days in LOOKBACK_DAYS
            ],
            sum_spend(in_lookback_window(time, cutoff, HORIZON_DAYS)).alias(
                "previous_spend"
            ),
            sum_spend(in_lookback_window(time, cutoff, YEAR_DAYS)).alias("year_spend"),
            F.count_if(in_horizon).alias("next_receipts"),
            sum_spend(in_horizon).alias("next_spend"),
        )
        .filter(F.col("receipt_count") > 0)
    )
    tenure = days_between(F.col("first_visit"), cutoff)
    days_observed = F.least(F.greatest(tenure, F.lit(HORIZON_DAYS)), F.lit(YEAR_DAYS))
    baseline_spend = F.greatest("year_spend", F.lit(0.0)) * HORIZON_DAYS / days_observed
    return customers.with_churn(totals, cutoff).withColumns(
        {"tenure_days": tenure, "usual_spend": baseline_spend}
    )


def activity_features() -> Features:
    """Return log-transformed purchase frequency, tenure and recency features."""
    daily_visits = F.col("receipt_count") / (F.col("tenure_days") + HORIZON_DAYS)
    feature_cols = [
        "receipt_count",
        "tenure_days",
        "customer_inactive_period",
        "customer_churn_rate",
    ]
    feature_cols += [f"receipts_{days}" for days in LOOKBACK_DAYS]
    raw_features = {
        **{name: F.col(name) for name in feature_cols},
        "visits_expected": daily_visits * HORIZON_DAYS,
        "visits_missed": daily_visits * F.col("customer_inactive_period"),
    }
    return {name: F.log1p(value) for name, value in raw_features.items()}
