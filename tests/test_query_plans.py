"""Check that physical query plans scale to large datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_results_equal, sample_dir, settings
from tillwise import RetailData
from tillwise.operators import customers, groups, purchases
from tillwise.plans import discover_jobs
from tillwise.skew import sliced_window
from tillwise.sources.catalog import with_bucketed_lines
from tillwise.sources.scratch import materialize

# Make Spark plan and partition the small sample dataset as if it were large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def executed_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_job_plan(spark, job: str) -> str:
    with settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        return executed_plan(discover_jobs()[job](spark, sample_dir("sf0.001")))


@pytest.mark.parametrize(
    "job",
    [
        "purchase_history",
        "groups_report",
        "check_offer_period",
        "margin_rollup",
        "sku_share",
    ],
)
def test_plan_has_no_broadcast_cartesian_single_partition_or_python_udf(spark, job):
    plan = get_job_plan(spark, job)
    assert not re.search("Broadcast|CartesianProduct|SinglePartition|Python", plan)


def test_affinity_prunes_amount_and_price_columns(spark):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (\S+)", get_job_plan(spark, "group_affinity"))
    )
    assert "sku_id" in read_schemas and "decimal" not in read_schemas


def test_filters_are_pushed_down_to_scans(spark):
    assert "Not(EqualTo(sku_discount" in get_job_plan(spark, "line_paid_ratio")
    assert "EqualTo(target_table,customers)" in get_job_plan(spark, "validate_contacts")


@pytest.mark.parametrize(
    "job", ["check_offer_period", "check_offer_within_period", "offer_budget"]
)
def test_offers_scan_line_amounts_once(spark, job):
    assert len(re.findall(r"ReadSchema: \S*sku_summ", get_job_plan(spark, job))) == 1


def test_sliced_report_joins_lines_to_receipts_once(
    spark, sliced, awkward_dir, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return materialize(df)

    for module in (purchases, sliced_window):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    plans.append(executed_plan(discover_jobs()["groups_report"](spark, awkward_dir)))
    assert "_band" in plans[-1]
    assert len(re.findall(r"ReadSchema: \S*sku_summ", " ".join(plans))) == 1


def test_recent_offers_compute_metrics_only_for_targeted_customers(spark, monkeypatch):
    inputs = []
    original_pair_metrics = groups.pair_metrics
    monkeypatch.setattr(
        groups,
        "pair_metrics",
        lambda data: inputs.append(data) or original_pair_metrics(data),
    )
    discover_jobs()["check_offer_recent"](spark, sample_dir("sf0.01"), count=10)
    assert (
        0
        < purchases.get_customer_lines(*inputs).select("customer_id").distinct().count()
        <= 10
    )


def test_skew_join_optimization_is_enabled_unless_overridden(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.unset(conf_key)
    RetailData.read(session, sample_dir("sf0.001"))
    assert session.conf.get(conf_key) == "true"
    session.conf.set(conf_key, "false")
    RetailData.read(session, sample_dir("sf0.001"))
    assert session.conf.get(conf_key) == "false"


def test_last_receipts_are_limited_before_the_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_job_plan(spark, "primary_store")
    )


@pytest.mark.parametrize(
    ("build", "hot_joins"),
    [
        (purchases.purchase_history, ["customer_card_id", "transaction_id", "sku_id"]),
        (customers.store_shares, ["_key"]),
    ],
)
def test_joins_on_hot_keys_split_skewed_partitions(spark, build, hot_joins):
    data = RetailData.read(spark, sample_dir("sf0.01"))

    def inject_skew(df, *columns):
        for column in columns:
            hot_key = df.agg(F.mode(column, True)).first()[0]
            is_sampled = F.xxhash64(F.lit(column), *df.columns) % 2 == 0
            df = df.withColumn(
                column, F.when(is_sampled, hot_key).otherwise(F.col(column))
            )
        return materialize(df.repartition(8))

    data = data.replace(
        receipts=inject_skew(data.receipts, "customer_card_id"),
        receipt_lines=inject_skew(data.receipt_lines, "transaction_id", "sku_id"),
    )
    with settings(spark, LARGE_DATA_CONF):
        plan = executed_plan(build(data))
    for join_key in hot_joins:
        assert re.search(rf"Join\(skew=true\) \[{join_key}#", plan), join_key


def test_bucketed_lines_are_not_shuffled(spark, awkward_dir):
    data = RetailData.read(spark, awkward_dir)
    bucketed_data = with_bucketed_lines(data, "bucketed_lines", buckets=8)
    unbucketed_df, bucketed_df = (
        purchases.aggregate_purchases(dataset) for dataset in (data, bucketed_data)
    )
    assert executed_plan(unbucketed_df).count("Exchange hashpartitioning") == 2
    assert executed_plan(bucketed_df).count("Exchange hashpartitioning") == 1
    assert_results_equal(bucketed_df, unbucketed_df)
