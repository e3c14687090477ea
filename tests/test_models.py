"""Trained models beat their fixed baselines on a holdout period, without data leakage."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_results_equal,
    run_reference_query,
    read_table,
    run_sql,
    sample_dir,
    copy_with_tables,
    write_tables,
)
from tillwise.models import recommendations
from tillwise.plans import predictions, scoring
from tillwise.sources.tables import Table


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


def with_age(data_dir, query_name):
    """Return customer receipts or lines with their ``age`` in days as of the analysis date."""
    pdf = run_reference_query(data_dir, query_name).to_pandas()
    analysis_date = (
        read_table(data_dir, "analysis_date").to_pandas().analysis_formation.max()
    )
    return pdf.assign(
        age=(analysis_date - pdf.transaction_datetime) / timedelta(days=1)
    )


def write_as_of_snapshot(data_dir, output_dir, days_back):
    """Write a snapshot as of ``days_back`` days before the analysis date, reordering receipts."""
    cutoff_sql = (
        f"SELECT max(analysis_formation) - INTERVAL {days_back} DAY FROM analysis_date"
    )
    receipts_sql = f"FROM receipts WHERE transaction_datetime <= ({cutoff_sql}) ORDER BY hash(transaction_id)"
    analysis_date = run_sql(data_dir, cutoff_sql).rename_columns(["analysis_formation"])
    return copy_with_tables(
        data_dir,
        output_dir,
        receipts=run_sql(data_dir, receipts_sql),
        analysis_date=analysis_date,
    )


def area_under_curve(labels, scores):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


def backtest(spark, data_dir, tmp_path, job, scorer, holdout_days):
    """Run a job, checking for holdout leakage and that the saved model reproduces its scores."""
    model_dir = str(tmp_path / "model")
    result = job(spark, data_dir, model_dir=model_dir).toArrow()
    snapshot_dir = write_as_of_snapshot(data_dir, tmp_path / "past", holdout_days)
    scores = scorer(spark, snapshot_dir, model_dir=model_dir).toArrow()
    assert_results_equal(scores, result.select(scores.column_names))
    analysis_date = read_table(data_dir, "analysis_date")
    no_holdout_df = job(
        spark,
        copy_with_tables(snapshot_dir, tmp_path / "blind", analysis_date=analysis_date),
    )
    assert_results_equal(no_holdout_df.select(scores.column_names), scores)
    return result.to_pandas()


def test_churn_model(spark, data_dir, tmp_path):
    scored = backtest(
        spark, data_dir, tmp_path, predictions.churn_model, scoring.score_churn, 90
    )
    receipts = with_age(data_dir, "owned_receipts")
    existing_ids = set(receipts.query("age >= 90").customer_id)
    active_ids = set(receipts.query("0 <= age < 90").customer_id)
    assert set(scored.customer_id) == existing_ids
    assert set(scored.query("churned").customer_id) == existing_ids - active_ids
    rates = (
        run_reference_query(str(tmp_path / "past"), "churn_rate")
        .to_pandas()
        .set_index("customer_id")
    )
    expected_rates = list(rates.customer_churn_rate[scored.customer_id])
    assert list(scored.baseline_rate) == pytest.approx(expected_rates)
    baseline_auc = area_under_curve(scored.churned, scored.baseline_rate)
    assert area_under_curve(scored.churned, scored.churn_score) > baseline_auc
    assert scored.churn_score.mean() == pytest.approx(scored.churned.mean(), abs=0.1)


def test_spend_forecast(spark, data_dir, tmp_path):
    job = predictions.spend_forecast
    scorer = scoring.score_spend
    scored = backtest(spark, data_dir, tmp_path, job, scorer, 90)
    receipts = with_age(data_dir, "owned_receipts")
    for column, age_filter in (
        ("actual_spend", "0 <= age < 90"),
        ("previous_spend", "90 <= age < 180"),
    ):
        spend = (
            receipts.query(age_filter)
            .groupby("customer_id")
            .transaction_summ.sum()
            .astype(float)
        )
        expected = spend.reindex(scored.customer_id, fill_value=0)
        assert list(scored[column]) == pytest.approx(list(expected))
    assert scored.predicted_spend.min() >= 0
    errors = (
        scored[["predicted_spend", "previous_spend"]]
        .sub(scored.actual_spend, axis=0)
        .abs()
    )
    assert errors.predicted_spend.mean() < 0.95 * errors.previous_spend.mean()


def test_repurchase_model(spark, data_dir, tmp_path):
    job = predictions.group_repurchase_model
    scorer = scoring.score_repurchase
    keys = ["customer_id", "group_id"]
    scored = backtest(spark, data_dir, tmp_path, job, scorer, 30).set_index(keys)
    lines = with_age(data_dir, "owned_lines")
    assert (
        scored.past_lines.to_dict()
        == lines.query("age >= 30").groupby(keys).size().to_dict()
    )
    holdout_pairs = lines.query("0 <= age < 30").groupby(keys).size().index
    assert list(scored.bought_again) == list(scored.index.isin(holdout_pairs))
    baseline_auc = area_under_curve(scored.bought_again, scored.past_lines)
    assert area_under_curve(scored.bought_again, scored.repurchase_score) > baseline_auc
    assert scored.repurchase_score.mean() == pytest.approx(
        scored.bought_again.mean(), abs=0.05
    )


def test_recommendations_beat_best_sellers(spark, data_dir, tmp_path):
    job = predictions.sku_recommendations
    scorer = scoring.score_products
    scored = backtest(spark, data_dir, tmp_path, job, scorer, 90)
    lines = with_age(data_dir, "owned_lines").dropna(subset="group_id")
    train_lines = lines.query("age >= 90")
    train_skus = train_lines.groupby("customer_id").sku_id.agg(set)
    holdout_skus = lines.query("0 <= age < 90").groupby("customer_id").sku_id.agg(set)
    buyer_counts = train_lines.groupby("sku_id").customer_id.nunique()
    best_sellers = list(buyer_counts.sort_values(ascending=False, kind="stable").index)

    baseline_hits = 0
    assert set(scored.customer_id) == set(train_skus.index)
    for customer_id, rows in scored.groupby("customer_id"):
        rows = rows.sort_values(["score", "sku_id"], ascending=[False, True])
        next_purchases = holdout_skus.get(customer_id, set())
        assert list(rows.sku_rank) == list(range(1, 11))
        assert len(set(rows.sku_id) - train_skus[customer_id]) == 10
        assert list(rows.bought_later) == [sku in next_purchases for sku in rows.sku_id]
        unseen_skus = [
            sku for sku in best_sellers if sku not in train_skus[customer_id]
        ]
        baseline_hits += len(next_purchases.intersection(unseen_skus[:10]))
    assert scored.bought_later.sum() > 1.1 * baseline_hits


def test_recommendations_are_independent_of_block_size(
    spark, awkward_dir, tmp_path, monkeypatch
):
    model_dir = str(tmp_path)
    ranked = predictions.sku_recommendations(
        spark, awkward_dir, rank=3, model_dir=model_dir
    )
    ranked = ranked.toPandas()
    single_block_scores = scoring.score_products(
        spark, awkward_dir, model_dir=model_dir
    ).toArrow()
    monkeypatch.setattr(recommendations, "BLOCK_PRODUCTS", 4)
    monkeypatch.setattr(recommendations, "BLOCK_CUSTOMERS", 2)
    assert_results_equal(
        scoring.score_products(spark, awkward_dir, model_dir=model_dir),
        single_block_scores,
    )
    product_factors = spark.read.parquet(f"{tmp_path}/product_factors/*").collect()
    assert {len(row.as_bought) for row in product_factors} == {3}
    train_lines = (
        with_age(awkward_dir, "owned_lines")
        .dropna(subset="group_id")
        .query("age >= 90")
    )
    expected_counts = (
        len(product_factors) - train_lines.groupby("customer_id").sku_id.nunique()
    ).clip(upper=10)
    assert (
        ranked.groupby("customer_id").size().to_dict()
        == expected_counts[expected_counts > 0].to_dict()
    )


def test_clusters_are_compact_and_deterministic(spark, data_dir, tmp_path):
    result = predictions.customer_clusters(
        spark, data_dir, model_dir=str(tmp_path)
    ).toArrow()
    labelled = result.to_pandas().set_index("customer_id").sort_index()
    points = labelled.drop(columns="cluster_id").to_numpy()
    profiles = (
        run_reference_query(data_dir, "customer_profile")
        .to_pandas()
        .sort_values("customer_id")
    )
    features = profiles[
        ["customer_average_check", "customer_frequency", "customer_churn_rate"]
    ]
    log_features = np.log1p(features.dropna().clip(lower=0).to_numpy())
    assert points == pytest.approx(
        (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    )

    centroids = labelled.groupby("cluster_id").mean()
    assert list(centroids.index) == list(range(8))
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == labelled.cluster_id).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(points)), labelled.cluster_id].sum()
        <= 0.35 * (points**2).sum()
    )

    assert_results_equal(
        scoring.score_clusters(spark, data_dir, model_dir=str(tmp_path)), result
    )
    receipts = run_sql(data_dir, "FROM receipts ORDER BY hash(transaction_id)")
    shuffled = copy_with_tables(data_dir, tmp_path / "shuffled", receipts=receipts)
    assert_results_equal(predictions.customer_clusters(spark, shuffled), result)


def run_synthetic_uplift(spark, tmp_path, shuffled):
    """Fit the uplift model on confounded synthetic data; return its scores and holdout gain.

    Only price-sensitive customers respond to a discount. High spenders are treated more often,
    but spend level does not determine who responds.
    If ``shuffled``, the recorded treatment is random and independent of the outcome.
    """
    rng = random.Random(3)
    analysis_date = datetime(2025, 12, 1)
    customers = pd.DataFrame(
        {"hunter": np.arange(3000) % 2 == 0, "big": np.arange(3000) % 3 == 0}
    )
    receipts, lines = [], []

    def add_purchase(customer_id, age, amount, discounted):
        discount = amount // 10 if discounted else 0
        lines.append((len(receipts), 1, 1, amount, amount - discount, discount))
        receipts.append(
            (len(receipts), customer_id, amount, analysis_date - timedelta(days=age), 1)
        )

    for customer_id, price_sensitive, high_spender in customers.itertuples():
        base_amount = 1000 if high_spender else 100
        for age in (100, 130, 160, 190):
            add_purchase(
                customer_id,
                age,
                base_amount,
                rng.random() < (0.9 if price_sensitive else 0.05),
            )
        treated = rng.random() < (0.8 if high_spender else 0.3)
        add_purchase(
            customer_id, 80, base_amount, rng.random() < 0.5 if shuffled else treated
        )
        growth = (
            (3 if high_spender else 1)
            * (2 if price_sensitive and treated else 1)
            * rng.uniform(0.8, 1.2)
        )
        add_purchase(customer_id, 20, int(base_amount * growth), False)

    data_dir = write_tables(
        tmp_path,
        analysis_date=[(analysis_date,)],
        customers=[(key, None, None, None, None) for key in customers.index],
        cards=[(key, key) for key in customers.index],
        skus=[(1, "Tea", 1)],
        store_prices=[(1, 1, 50, 100)],
        receipts=receipts,
        receipt_lines=lines,
    )
    scored = predictions.offer_uplift_model(
        spark, data_dir, model_dir=data_dir
    ).toPandas()
    gain = Table(spark, f"{data_dir}/uplift_validation").read().first().held_out_gain
    return scored.join(customers, "customer_id"), gain


def test_uplift_makes_no_offers_on_shuffled_discounts(spark, tmp_path):
    scored, held_out_gain = run_synthetic_uplift(spark, tmp_path, shuffled=True)
    assert scored.worth_offer.mean() < 0.01 and abs(held_out_gain) < 0.01


def test_uplift_is_bounded_by_customer_spend(spark, data_dir, awkward_dir):
    for input_dir in (data_dir, awkward_dir):
        scored = (
            predictions.offer_uplift_model(spark, input_dir)
            .toPandas()
            .set_index("customer_id")
        )
        lines = run_reference_query(input_dir, "owned_lines").to_pandas()
        receipts = run_reference_query(input_dir, "owned_receipts").to_pandas()
        spend = lines.sku_summ_paid.abs().groupby(lines.customer_id).sum()
        spend += receipts.transaction_summ.abs().groupby(receipts.customer_id).sum()
        assert scored.uplift_score.abs().max() < 0.5
        assert (
            scored.extra_spend.abs() <= spend[scored.index].astype(float) / 2 + 1
        ).all()


def test_uplift_detects_synthetic_effect_despite_confounding(spark, tmp_path):
    scored, held_out_gain = run_synthetic_uplift(spark, tmp_path, shuffled=False)
    assert held_out_gain > 0.5
    assert area_under_curve(scored.hunter, scored.uplift_score) > 0.95
    assert scored.query("not hunter").uplift_score.mean() == pytest.approx(0, abs=0.04)
    assert scored.query("hunter").worth_offer.mean() > 0.95
    assert scored.query("not hunter").worth_offer.mean() < 0.25


@pytest.mark.parametrize(
    "job",
    [
        predictions.customer_clusters,
        predictions.spend_forecast,
        predictions.group_repurchase_model,
        predictions.offer_uplift_model,
    ],
)
def test_models_handle_insufficient_training_data(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path,
        analysis_date=[("2025-06-01",)],
        customers=[(1, None, None, None, None)],
        cards=[(1, 1)],
        skus=[(1, "Tea", 1)],
        receipts=[(1, 1, -5, "2025-03-01", 1), (2, 1, 5, None, 1)],
        receipt_lines=[(1, 1, -1, -5, -5, 0)],
    )
    (row,) = job(spark, data_dir).collect()
    assert np.isfinite(row).all()
