"""Tests against hand-calculated results for four receipts, to catch bugs the SQL also has."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import arrow_table, sorted_rows, write_tables
from tillwise.operators.offers import RewardLimits
from tillwise.plans import customers, groups, history, offers, trends

LIMITS = RewardLimits(churn=5, discount_share=1, margin_share=20)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("shop"),
        analysis_date=[("2022-01-31",)],
        customers=[(key, None, None, None, None) for key in (1, 2, 3, 4)],
        cards=[(11, 1), (12, 1), (21, 2), (31, 3)],
        sku_groups=[(1, "Tea"), (2, "Bread")],
        skus=[(101, "Green", 1), (102, "Black", 1), (201, "Rye", 2)],
        store_prices=[
            (1, 101, 6, 10),
            (1, 102, 18, 20),
            (1, 201, 4, 5),
            (2, 101, 7, 10),
            (2, 201, 3, 5),
        ],
        receipts=[
            (1, 11, 50, "2022-01-01", 1),
            (2, 12, 10, "2022-01-11", 1),
            (3, 11, 30, "2022-01-21", 2),
            (4, 21, 20, "2022-01-26", 2),
        ],
        receipt_lines=[
            (1, 101, 2, 20, 18, 2),
            (1, 102, 1, 20, 20, 0),
            (1, 201, 2, 10, 10, 0),
            (2, 201, 2, 10, 7.5, 2.5),
            (3, 101, 1, 10, 8, 2),
            (3, 102, 1, 20, 20, 0),
            (4, 201, 4, 20, 20, 0),
        ],
    )
    Path(
        data_dir, "segments.parquet"
    ).unlink()  # Fall back to the default segment numbering.
    return data_dir


def rounded_rows(df):
    return [
        tuple(round(value, 4) if isinstance(value, float) else value for value in row)
        for row in sorted_rows(df)
    ]


def test_customer_profile_is_queryable_from_sql(spark, shop):
    customers.customer_profile(spark, shop)
    assert rounded_rows(spark.sql("SELECT * FROM customer_profile")) == [
        (1, 30, "Low", 6.6667, "Rarely", 10, 1.5, "Low", 1, 2),
        (2, 20, "Low", 0, "Occasionally", 5, 5, "Medium", 5, 2),
        (3, *[None] * 9),
        (4, *[None] * 9),
    ]


def test_unpriced_lines_add_no_cost(spark, shop):
    assert rounded_rows(
        history.purchase_history(spark, shop).drop("transaction_datetime")
    ) == [
        (1, 1, 1, 30, 40, 38),
        (1, 1, 2, 8, 10, 10),
        (1, 2, 2, 8, 10, 7.5),
        (1, 3, 1, 7, 30, 28),
        (2, 4, 2, 12, 20, 20),
        (3, *[None] * 5),
        (4, *[None] * 5),
    ]


def test_groups_report(spark, shop):
    assert rounded_rows(groups.groups_report(spark, shop)) == [
        (1, 1, 1, 1.9048, 2.8095, 29, 0.5, 0.1, 0.8667),
        (1, 2, 0.6667, 3.6364, 0.8182, 1.5, 0.5, 0.25, 0.75),
        (2, 2, 1, 5, 1, 8, 0, None, None),
        (3, None, None, None, None, 0, None, None, None),
        (4, None, None, None, None, 0, None, None, None),
    ]


@pytest.mark.parametrize(
    ("parameters", "margins"),
    [
        ({"method": 1, "days": 20}, [21, -0.5, 8, 0, 0]),
        ({"method": 2, "count": 3}, [21, 0, 8, 0, 0]),
        ({"method": 2, "count": 0}, [0] * 5),
        ({"method": 3}, [0] * 5),
    ],
)
def test_margin_methods(spark, shop, parameters, margins):
    report = groups.groups_report(spark, shop, **parameters)
    rows = rounded_rows(report.select("customer_id", "group_id", "group_margin"))
    assert [margin for _, _, margin in rows] == margins


def test_negative_margin_requires_deep_discount(spark, shop):
    assert rounded_rows(offers.reward_group(spark, shop, limits=LIMITS)) == [(1, 2, 25)]


def test_offer_by_period(spark, shop):
    offers_df = offers.check_offer_period(
        spark, shop, period="01.01.1990 02.01.1990", limits=LIMITS
    )
    assert rounded_rows(offers_df) == [(1, 25.875, "Bread", 25)]


def test_offer_within_period_includes_start_and_end_dates(spark, shop):
    period = "11.01.2022 21.01.2022"
    offers_df = offers.check_offer_within_period(
        spark, shop, period=period, limits=LIMITS
    )
    assert rounded_rows(offers_df) == [(1, 23, "Bread", 25)]


def test_padding_rows_count_toward_recent_row_limit(spark, shop):
    offers_df = offers.check_offer_recent(spark, shop, count=4, limits=LIMITS)
    assert rounded_rows(offers_df) == [(1, 34.5, "Bread", 25)]


@pytest.mark.parametrize(
    ("job", "parameters"),
    [
        (offers.check_offer_period, {"method": 2}),
        (offers.check_offer_recent, {"method": 1}),
        (offers.check_offer_period, {"period": "01.01.2022"}),
        (offers.check_offer_within_period, {"period": "30.02.2022 01.03.2022"}),
        (offers.period_bounds, {"periods": [""]}),
    ],
)
def test_rejects_invalid_method_or_period(spark, shop, job, parameters):
    with pytest.raises(ValueError):
        job(spark, shop, **parameters)


def test_visit_offer_requires_one_visit_above_baseline(spark, shop):
    """Three visits in 20 days scale to 2.1 in 14. Tea's 10% discount is below the margin share."""
    offers_df = offers.visit_offer(spark, shop, days=14, limits=LIMITS)
    assert sorted_rows(offers_df) == [(1, 2, 3, "Bread", 25)]


def test_offer_budget_uses_reward_group_of_each_scenario(spark, shop):
    """Churn rate, discount depth and spend are 1.9, 10% and 70 for tea; 3.6, 25% and 20 for bread."""
    budget = offers.offer_budget(
        spark, shop, churn_limits=(2, 5), margin_shares=(10, 20)
    )
    assert sorted_rows(budget) == [
        (2, 10, 1, 10, 70, 7),
        (2, 20, 0, None, 0, 0),
        (5, 10, 1, 10, 70, 7),
        (5, 20, 1, 25, 20, 5),
    ]


@pytest.fixture(scope="module")
def shop_in_march(shop, tmp_path_factory):
    data_dir = shutil.copytree(shop, tmp_path_factory.mktemp("march") / "shop")
    analysis_date = arrow_table("analysis_date", [("2022-03-21",)])
    pq.write_table(analysis_date, data_dir / "analysis_date.parquet")
    return str(data_dir)


def test_inactive_customers_migrate_to_high_churn_segment(spark, shop_in_march):
    """The churn rates are 1.65 and 6 on 1 February, rising to 5.85 and 34 on 1 March."""
    february = date(2022, 2, 1)
    march = date(2022, 3, 1)
    assert sorted_rows(trends.segment_migration(spark, shop_in_march, months=2)) == [
        (february, None, 1, 1),
        (february, None, 6, 1),
        (february, None, None, 2),
        (march, 1, 3, 1),
        (march, 6, 6, 1),
        (march, None, None, 2),
    ]


def test_margin_lookback_in_months_starts_on_same_day_of_month(spark, shop_in_march):
    report = groups.groups_report(spark, shop_in_march, months=2)
    margins = report.select("customer_id", "group_id", "group_margin").dropna()
    assert sorted_rows(margins) == [(1, 1, 21), (1, 2, 0), (2, 2, 8)]
