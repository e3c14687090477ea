"""Tests for the campaign response model on injected effects, no effect and the sample offer log."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tests.support import assert_results_equal, sample_dir, write_tables
from tillwise.plans.predictions import campaign_response_model
from tillwise.plans.scoring import score_response
from tillwise.sources.tables import Table

CUSTOMERS = range(1000)


def _write_synthetic_campaigns(
    output_dir, hunter_effect: int, other_effect: int
) -> str:
    """Write a campaign dataset in which customers with even IDs buy on discount.

    Seasonality is a confounder: high-spend months also have a higher treatment rate.
    """
    rng = random.Random(0)
    receipts = []
    lines = []
    offer_log = []
    for month in range(1, 12):
        is_peak_month = month % 2
        sent_at = datetime(2025, month, 5)
        for customer_id in CUSTOMERS:
            is_discount_buyer = customer_id % 2 == 0
            amount = 200 + 60 * is_peak_month + rng.randint(-20, 20)
            if month > 3:
                is_control = rng.random() < (0.2 if is_peak_month else 0.6)
                amount += (
                    0
                    if is_control
                    else hunter_effect if is_discount_buyer else other_effect
                )
                offer_log.append(
                    (len(offer_log), month, customer_id, 1, 10.0, sent_at, is_control)
                )
            lines.append(
                (
                    len(receipts),
                    1,
                    1,
                    amount,
                    amount - is_discount_buyer,
                    int(is_discount_buyer),
                )
            )
            receipts.append(
                (len(receipts), customer_id, amount, sent_at + timedelta(days=9), 1)
            )
    return write_tables(
        output_dir,
        analysis_date=[("2025-12-17",)],
        customers=[(key, None, None, None, None) for key in CUSTOMERS],
        cards=[(key, key) for key in CUSTOMERS],
        receipts=receipts,
        receipt_lines=lines,
        offer_log=offer_log + offer_log[::50],
    )


def test_recovers_injected_effects_and_generalizes_to_later_offers(spark, tmp_path):
    data_dir = _write_synthetic_campaigns(tmp_path, hunter_effect=80, other_effect=-30)
    scored_df = campaign_response_model(spark, data_dir, model_dir=data_dir)
    expected_effects = {"spends_more": 80, "spends_less": -30}
    actual = scored_df.sort("customer_id").collect()
    assert [row.response for row in actual] == list(expected_effects) * (
        len(CUSTOMERS) // 2
    )
    assert all(
        row.extra_spend == pytest.approx(expected_effects[row.response], rel=0.5)
        for row in actual
    )
    validation_rows = (
        Table(spark, f"{data_dir}/campaign_response_validation").read().collect()
    )
    measured_effects = {row.response: row.effect for row in validation_rows}
    assert measured_effects["spends_more"] - measured_effects[
        "spends_less"
    ] == pytest.approx(110, abs=10)
    assert_results_equal(score_response(spark, data_dir, model_dir=data_dir), scored_df)


def test_seasonality_is_not_mistaken_for_uplift(spark, tmp_path):
    scored_pdf = campaign_response_model(
        spark, _write_synthetic_campaigns(tmp_path, 0, 0)
    ).toPandas()
    assert scored_pdf.extra_spend.abs().max() < 4 and set(scored_pdf.response) == {
        "unclear"
    }


def test_predicted_responders_in_sample_log_show_uplift_in_validation(spark, tmp_path):
    campaign_response_model(spark, sample_dir("sf0.1"), model_dir=str(tmp_path))
    validation_rows = (
        Table(spark, f"{tmp_path}/campaign_response_validation").read().collect()
    )
    rows_by_response = {row.response: row for row in validation_rows}
    spends_more = rows_by_response["spends_more"]
    spends_less = rows_by_response["spends_less"]
    assert (
        spends_more.effect > 3 * spends_more.standard_error and spends_less.effect < 0
    )


def test_response_is_unclear_without_offers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        analysis_date=[("2025-06-01",)],
        customers=[(1, None, None, None, None), (2, None, None, None, None)],
        cards=[(1, 1)],
        receipts=[(1, 1, 0, "2025-03-01", 1), (2, 1, 5, None, 1)],
    )
    (row,) = campaign_response_model(spark, data_dir).collect()
    assert (row.customer_id, row.extra_spend, row.response) == (1, 0, "unclear")
