"""Tests for boundary values where floating-point arithmetic would give the wrong result."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import sorted_rows, write_tables
from tillwise.functions import fields, money, times
from tillwise.functions.contacts import contact_format_violations
from tillwise.plans import customers, offers
from tillwise.schema import AMOUNT, ID, TIME


def evaluate(spark, expression, values, schema):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def write_receipt_dataset(output_dir, receipts):
    """Write a dataset from (customer ID, total, timestamp) tuples and return its path."""
    customer_ids = {customer_id for customer_id, _, _ in receipts}
    return write_tables(
        output_dir,
        analysis_date=[("2025-01-31",)],
        customers=[(key, None, None, None, None) for key in customer_ids],
        cards=[(key, key) for key in customer_ids],
        receipts=[
            (receipt_id, *receipt, 1) for receipt_id, receipt in enumerate(receipts)
        ],
    )


@pytest.mark.parametrize(
    ("checks", "labels"),
    [
        (range(180), {"High": 18, "Medium": 45, "Low": 117}),
        ([9, 9, *range(8)], {"High": 2, "Medium": 1, "Low": 7}),
        (range(9), {"Medium": 3, "Low": 6}),
        ([5] * 50, {"High": 50}),
    ],
)
def test_average_check_segment_counts(spark, tmp_path, checks, labels):
    data_dir = write_receipt_dataset(
        tmp_path, [(key, total, None) for key, total in enumerate(checks)]
    )
    for job in (customers.average_check_segment, customers.customer_profile):
        rows = job(spark, data_dir).collect()
        assert Counter(row.customer_average_check_segment for row in rows) == labels


def test_rank_distinguishes_means_beyond_double_precision(spark, tmp_path):
    larger_total = "90000.0000000000001"
    totals = {
        1: [larger_total, 90000],
        2: [larger_total, 90000, 90000],
        3: [larger_total, larger_total, 90000, 90000],
    }
    data_dir = write_receipt_dataset(
        tmp_path, [(key, total, None) for key in totals for total in totals[key]]
    )
    ranks_df = customers.average_check_rank(spark, data_dir).select(
        "customer_id", "avg_check_rank"
    )
    assert sorted_rows(ranks_df) == [(1, 1), (2, 3), (3, 1)]


def test_churn_of_exactly_two_is_low_and_five_is_medium(spark, tmp_path):
    days = {1: ["26", "27", "29"], 2: ["23", "24", "26"], 3: ["25 23:59:59"]}
    data_dir = write_receipt_dataset(
        tmp_path, [(key, 1, f"2025-01-{day}") for key in days for day in days[key]]
    )
    segments_df = customers.churn_segment(spark, data_dir).select(
        "customer_id", "customer_churn_segment"
    )
    assert sorted_rows(segments_df) == [(1, "Low"), (2, "Medium"), (3, "High")]


def test_discount_depth_rounds_up_exactly(spark):
    cases = {
        ("55", "100"): 55,
        ("55.01", "100"): 60,
        ("-3", "-20"): 15,
        ("0.0000000000001", "99999"): 5,
        ("4999.9999999999999", "99999.9999999999979"): 10,
    }
    values = [tuple(map(Decimal, case)) for case in cases]
    schema = "sku_discount decimal(18,13), sku_summ decimal(18,13)"
    depth = money.discount_depth(money.discount_rate())
    assert evaluate(spark, depth, values, schema) == list(cases.values())


def test_ceil_quotient_for_all_signs(spark):
    numbers = [
        Decimal(text) for text in ("-6", "-0.0000000000001", "3", "6.0000000000001")
    ]
    pairs = list(product([*numbers, Decimal(0)], numbers))
    quotient = money.ceil_quotient(F.col("a"), F.col("b"))
    results = evaluate(spark, quotient, pairs, "a decimal(18,13), b decimal(18,13)")
    assert results == [math.ceil(Fraction(a) / Fraction(b)) for a, b in pairs]


def test_timestamp_functions_ignore_daylight_saving(spark):
    timestamps = [
        datetime(2025, 3, 30, 2, 29, 59, 500_000),
        datetime(1969, 12, 31, 0, 0, 0, 499_999),
    ]
    rounded = evaluate(
        spark, times.round_to_second(F.col("t")), timestamps, "t timestamp_ntz"
    )
    assert rounded == [datetime(2025, 3, 30, 2, 30), datetime(1969, 12, 31)]
    elapsed_days = times.days_between(
        times.time_literal(datetime(2025, 3, 29, 2, 30)), F.col("t")
    )
    assert evaluate(spark, elapsed_days, rounded[:1], "t timestamp_ntz") == [1]


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            ID,
            {
                " +007 ": 7,
                "-9223372036854775808": -(2**63),
                "9223372036854775808": None,
            },
        ),
        (ID, {"1.0": None, "1\n": None, "\t1": None, "١": None, "": None}),
        (
            AMOUNT,
            {"-0.00000000000005": Decimal("-1e-13"), "99999.99999999999995": None},
        ),
        (AMOUNT, {"1e3": None, ".5": None, "5.": None, "1,5": None}),
        (
            TIME,
            {
                "01.02.2025 3:04:05": datetime(2025, 2, 1, 3, 4, 5),
                "29.2.2025 0:00:00": None,
            },
        ),
        (
            TIME,
            {
                "2025-1-1 0:00:60": None,
                "2025-01-01T00:00:00": None,
                "1.1.0000 0:00:00": None,
            },
        ),
    ],
)
def test_parse_value_returns_typed_value_or_null(spark, kind, cases):
    parsed_value = fields.parse_value(F.col("text"), kind)
    assert evaluate(spark, parsed_value, cases, "text string") == list(cases.values())


def test_split_record_handles_quoted_fields(spark):
    long_field = '"' + 'a""' * 200_000 + '"'
    cases = {
        '1,"a,""b",': ["1", '"a,""b"', ""],
        "": [""],
        '"",\\': ['""', "\\"],
        'a"b': None,
        '"a" ,b': None,
        f"1,{long_field}": ["1", long_field],
        f"1,{long_field[:-1]}": None,
    }
    split_fields = fields.split_record(F.col("text"), F.lit(","), [","])
    assert evaluate(spark, split_fields, cases, "text string") == list(cases.values())


def test_strict_email_validation_requires_dot_in_domain(spark):
    column_name, emails = "customer_primary_email", [
        "a@bcde",
        "a@b.example",
        None,
    ]  # Synthetic addresses
    for strict, expected in (
        (False, [False, False, None]),
        (True, [True, False, None]),
    ):
        is_invalid = contact_format_violations(strict_email=strict)[column_name]
        assert evaluate(spark, is_invalid, emails, f"{column_name} string") == expected


def test_no_reward_when_margin_is_one_ulp_below_threshold(spark, tmp_path):
    """A discount depth of 5 requires a margin of 25% of the list amount (10), capping cost at 7."""
    price_and_quantity = {1: (7, 1), 2: ("7.0000000000007", "0.9999999999999")}
    lines = [
        (key, key, quantity, 10, "9.5", "0.5")
        for key, (_, quantity) in price_and_quantity.items()
    ]
    lines += [(3, 1, 1, 10, "9.5", "0.5"), (3, 3, "0.0000000000001", 0, 0, 0)]
    prices = {
        **{key: price for key, (price, _) in price_and_quantity.items()},
        3: "0.0000000000001",
    }
    data_dir = write_tables(
        tmp_path,
        analysis_date=[("2025-01-31",)],
        customers=[(key, None, None, None, None) for key in prices],
        cards=[(key, key) for key in prices],
        skus=[(key, "Tea", 1) for key in prices],
        store_prices=[(1, key, price, 10) for key, price in prices.items()],
        receipts=[(key, key, 10, "2025-01-31", 1) for key in prices],
        receipt_lines=lines,
    )
    assert sorted_rows(offers.reward_group_by_cost(spark, data_dir)) == [
        (1, 1, 0.25, 5),
        (2, 1, 0.25, 5),
    ]
