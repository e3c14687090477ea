"""Jobs shuffle and materialize only the rows they need. All test data here is synthetic."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    arrow_table,
    assert_results_equal,
    run_reference_query,
    nullable,
    read_table,
    copy_with_tables,
)
from tillwise import RetailData, session
from tillwise.operators import groups, offers, purchases
from tillwise.operators.similarity import _find_candidate_pairs
from tillwise.plans import discover_jobs
from tillwise.schema import RECEIPTS
from tillwise.skew import keyed
from tillwise.skew.sliced_window import MIN_SLICE_ROWS_SETTING
from tillwise.sources import tables
from tillwise.sources.scratch import materialize

SALTED_STORE_EXCHANGE = r"Exchange hashpartitioning\(transaction_store_id#\w+, lot#"
STORE_SKU_EXCHANGE = r"Exchange hashpartitioning\(transaction_store_id#\w+, sku_id#"


def _executed_plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large(spark, monkeypatch):
    """Return an isolated session that partitions small data as if it were large."""
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_spark.conf.set(MIN_SLICE_ROWS_SETTING, "5")
    monkeypatch.setattr(purchases, "RECEIPTS_PER_LOT", 20)
    return isolated_spark


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the DataFrames written to Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


@pytest.mark.parametrize(
    "job",
    [
        "changes_to_reports",
        "files_to_offers",
    ],
)
def test_pipeline_materializes_history_once(spark, sliced, written, awkward_dir, job):
    discover_jobs()[job](spark, awkward_dir)
    history_dfs = [
        df for df in written if {"transaction_id", "line_count"} <= set(df.columns)
    ]
    assert len(history_dfs) == 1
    assert len(re.findall(SALTED_STORE_EXCHANGE, _executed_plan(history_dfs[0]))) == 1


def test_pipeline_joins_receipts_to_cards_once(large, written, awkward_dir):
    discover_jobs()["files_to_offers"](large, awkward_dir)
    plans = "\n".join(map(_executed_plan, written))
    assert len(re.findall(r"Join \[customer_card_id#\w+\], \S+, Inner", plans)) == 1
    metrics_df = next(df for df in written if "group_affinity_index" in df.columns)
    assert "group_summ" not in metrics_df.columns


def test_pipeline_pads_reports_without_redundant_scans(large, written, awkward_dir):
    large.conf.set("spark.sql.maxMetadataStringLength", "5000")
    discover_jobs()["changes_to_reports"](large, awkward_dir)
    plans = "\n".join(map(_executed_plan, written))
    assert len(re.findall(r"Join \[customer_card_id#\w+\], \S+, LeftAnti", plans)) == 1
    periods_df = next(df for df in written if "group_frequency" in df.columns)
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (\S+)", _executed_plan(periods_df))
    )
    assert (
        "last_group_purchase_date" in read_schemas
        and "transaction_datetime" not in read_schemas
    )


def test_merge_skips_unchanged_receipts(large, written, awkward_dir):
    large.conf.set("spark.sql.maxMetadataStringLength", "5000")
    discover_jobs()["apply_receipt_changes"](large, awkward_dir)
    assert re.search(
        r"PushedFilters: .*IsNotNull\(change_id\)", _executed_plan(written[-1])
    )


def test_pipeline_report_padding_matches_standalone_jobs(spark, awkward_dir, tmp_path):
    # Unused, duplicate and orphaned cards; empty, undated and duplicate receipts; unknown SKUs.
    dated = [
        (1, 1, 10),
        (2, 1, 15),
        (3, 1, 25),
        (3, 1, 25),
        (5, 2, 12),
        (None, 2, 20),
        (7, 7, 11),
    ]
    rows_by_table = {
        "customers": [
            (key, None, None, None, None) for key in (1, 2, 3, 4, 5, 5, None)
        ],
        "cards": [
            (1, 1),
            (2, 2),
            (3, 3),
            (4, 4),
            (4, 4),
            (5, 1),
            (6, 1),
            (7, None),
            (None, 2),
        ],
        "receipts": [
            (key, card, 10, day and f"2025-01-{day}", 1)
            for key, card, day in [*dated, (4, 1, None), (6, 3, None)]
        ],
        "receipt_lines": [
            (key, sku, 1, 10, 9, 1)
            for key, sku in [
                (1, 1),
                (1, 9),
                (1, 9),
                (2, None),
                (4, 9),
                (6, 9),
                (7, 1),
                (None, 1),
            ]
        ],
        "skus": [(1, "Tea", 1)],
        "receipt_changes": [],
        "price_changes": [],
    }
    overrides = {
        name: nullable(arrow_table(name, rows)) for name, rows in rows_by_table.items()
    }
    data_dir = copy_with_tables(awkward_dir, tmp_path, **overrides)
    discover_jobs()["changes_to_reports"](spark, data_dir)
    data = RetailData.read(spark, data_dir)
    assert_results_equal(spark.table("group_periods"), groups.group_periods(data))
    assert_results_equal(
        spark.table("purchase_history"), purchases.purchase_history(data)
    )


def test_offers_from_materialized_history_shuffle_only_selected_pairs(
    large, awkward_dir
):
    data = purchases.materialize_customer_receipts(RetailData.read(large, awkward_dir))
    history_df = materialize(purchases.build_receipt_history(data))
    metrics_df = materialize(
        groups.pair_metrics(data, history_df, stored=True).drop("group_summ")
    )
    terms = (offers.DEFAULT_MULTIPLIER, offers.DEFAULT_REWARD_LIMITS)
    offers_df = offers.select_offer_columns(
        offers.build_full_history_offers(data, metrics_df, *terms, history=history_df)
    )
    assert re.search(r"WindowGroupLimit .*Partial", _executed_plan(offers_df))
    assert_results_equal(
        offers_df, run_reference_query(awkward_dir, "check_offer_period")
    )


def test_backtest_does_not_shuffle_rows_replicated_per_month(
    large, written, awkward_dir
):
    backtest_df = discover_jobs()["offer_backtest"](large, awkward_dir)
    assert not backtest_df.isEmpty()
    offers_df = next(df for df in written if "required_check_measure" in df.columns)
    assert not re.search(
        r"Exchange hashpartitioning\(.*month_start#", _executed_plan(offers_df)
    )


def test_split_by_possible_match_preserves_rows_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(keyed, "SIEVE_WORDS", 8)
    df = spark.range(2000).select(F.nullif("id", F.lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key % 50 = 0")
    candidates, unmatched = (
        [row.key or 0 for row in split_df.collect()]
        for split_df in keyed.split_by_possible_match(df, keys_df)
    )
    assert sorted(candidates + unmatched) == list(range(2000))
    assert set(range(0, 2000, 50)) < set(candidates) and len(candidates) < 400


def test_refresh_joins_only_possibly_changed_rows(
    large, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SIFT_BYTES", 0)
    monkeypatch.setattr(keyed, "SIEVE_WORDS", 8)
    refreshed_df = discover_jobs()["refresh_purchase_history"](large, awkward_dir)
    assert "bit_or" in _executed_plan(refreshed_df)
    receipts = run_reference_query(awkward_dir, "apply_receipt_changes").select(
        list(RECEIPTS.columns)
    )
    changed_dir = copy_with_tables(awkward_dir, tmp_path, receipts=receipts)
    assert_results_equal(
        refreshed_df, run_reference_query(changed_dir, "purchase_history")
    )


@pytest.mark.parametrize(
    "job",
    [
        "group_affinity",
        "group_span_activity",
        "interval_deviation",
        "purchase_intervals",
        "group_stability",
        "margin_at_sale_price",
        "check_offer_last_receipts",
        "check_offer_period",
    ],
)
def test_shuffle_partition_count_scales_with_table_size(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(session, "TABLE_BYTES_PER_PARTITION", 500)
    isolated_spark = spark.newSession()
    plan = _executed_plan(discover_jobs()[job](isolated_spark, awkward_dir))
    partition_counts = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
    assert min(map(int, partition_counts)) > int(
        isolated_spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert (
        isolated_spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        == "12m"
    )


@pytest.mark.parametrize(
    "job",
    [
        "reward_group_by_cost",
        "segment_summary",
        "groups_report",
        "margin_rollup",
        "stream_purchase_history",
        "purchase_history",
    ],
)
def test_price_join_keeps_receipt_lines_colocated(large, written, awkward_dir, job):
    result_df = discover_jobs()[job](large, awkward_dir)
    plans = "\n".join(map(_executed_plan, [*written, result_df]))
    assert len(re.findall(SALTED_STORE_EXCHANGE, plans)) == 1 and not re.search(
        STORE_SKU_EXCHANGE, plans
    )
    assert_results_equal(result_df, run_reference_query(awkward_dir, job))


@pytest.mark.parametrize(
    ("job", "for_targets"),
    [
        ("check_offer_last_receipts", set()),
        ("check_offer_period", {"group_summ"}),
    ],
)
def test_offers_aggregate_only_required_amount_columns(
    large, written, awkward_dir, job, for_targets
):
    offers_df = discover_jobs()[job](large, awkward_dir)
    history_df = next(df for df in written if "transaction_id" in df.columns)
    amount_columns = {
        name for name, dtype in history_df.dtypes if dtype.startswith("decimal")
    }
    assert amount_columns == {"paid_over_list", "least_positive_discount"} | for_targets
    assert_results_equal(offers_df, run_reference_query(awkward_dir, job))


def test_campaign_launch_materializes_only_required_metrics(
    spark, written, awkward_dir
):
    discover_jobs()["launch_campaign"](spark, awkward_dir)
    metrics_df = next(df for df in written if "group_affinity_index" in df.columns)
    assert {"summ_paid", "discounted_summ", "least_nonzero_discount"}.isdisjoint(
        metrics_df.columns
    )
    baskets_df = next(df for df in written if "basket" in df.columns)
    assert re.search(SALTED_STORE_EXCHANGE, _executed_plan(baskets_df))


def test_campaign_launch_joins_cards_once_with_dirty_data(
    spark, written, awkward_dir, tmp_path
):
    extra_rows = {
        "cards": arrow_table("cards", [(None, 1), (900_001, None)]),
        "receipts": arrow_table(
            "receipts",
            [(900_001, 900_001, 10, None, 1), (900_001, None, 10, "2025-01-01", 1)],
        ),
        "receipt_lines": read_table(awkward_dir, "receipt_lines").slice(0, 200),
        "offer_log": read_table(awkward_dir, "offer_log"),
    }
    overrides = {
        name: pa.concat_tables(map(nullable, (read_table(awkward_dir, name), rows)))
        for name, rows in extra_rows.items()
    }
    data_dir = copy_with_tables(awkward_dir, tmp_path, **overrides)
    campaign_df = discover_jobs()["launch_campaign"](spark, data_dir)
    assert {row.offer_kind for row in campaign_df.collect()} == {"check", "cross_sell"}
    assert_results_equal(
        campaign_df.drop("held_back"),
        run_reference_query(data_dir, "campaign_decisions"),
    )
    plans = "\n".join(map(_executed_plan, written))
    assert len(re.findall(r"Join \[customer_card_id#\w+\], \S+, Inner", plans)) == 1


@pytest.mark.parametrize("threshold", [0.5, 0.6])
def test_false_positive_candidates_are_pruned_within_buckets(spark, threshold):
    sku_sets = {
        n: set(range(4 * n, 4 * n + (12, 16, 24)[n // 100])) for n in range(300)
    }
    rows = [(n, sorted(skus)) for n, skus in sku_sets.items()]
    df = materialize(spark.createDataFrame(rows, "customer_id long, skus array<long>"))
    candidates = set(
        map(tuple, _find_candidate_pairs(df, F.array(F.lit(0)), threshold).collect())
    )
    similar_pairs = {
        (a, b)
        for b in sku_sets
        for a in range(b)
        if len(sku_sets[a] & sku_sets[b]) / len(sku_sets[a] | sku_sets[b]) >= threshold
    }
    assert (
        similar_pairs
        and similar_pairs <= candidates
        and len(candidates) < 4 * len(similar_pairs)
    )
