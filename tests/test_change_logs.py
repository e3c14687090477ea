"""Tests that full, incremental, out-of-order and replayed change logs produce the same tables."""

from __future__ import annotations

import pyarrow.compute as pc
import pytest

from tests.support import (
    assert_results_equal,
    run_reference_query,
    read_table,
    sorted_rows,
    run_sql,
    stop_before_writing,
    copy_with_tables,
)
from tillwise.operators.customers import PROFILE_COLUMNS
from tillwise.operators.receipt_changes import refused_changes
from tillwise.plans import customers, history, loading, nightly
from tillwise.plans.sql import render_sql
from tillwise.sources.catalog import open_reports
from tillwise.sources.scratch import scratch_scope
from tillwise.sources.tables import Table


def pieces(data_dir, output_dir, log_name):
    """Split a change log across two dataset copies and return their paths, later changes first."""
    changes = read_table(data_dir, log_name)
    is_late = pc.field("change_id") >= 100
    batches = {"late": changes.filter(is_late), "early": changes.filter(~is_late)}
    return [
        copy_with_tables(data_dir, output_dir / name, **{log_name: batch})
        for name, batch in batches.items()
    ]


@pytest.fixture(scope="module")
def changed_dir(awkward_dir, tmp_path_factory):
    """Build a dataset with receipt changes applied and the analysis date at the latest change."""
    receipts = run_reference_query(awkward_dir, "apply_receipt_changes").drop_columns(
        "change_id"
    )
    dates = run_sql(
        awkward_dir, "FROM analysis_date UNION SELECT changed_at FROM receipt_changes"
    )
    output_dir = tmp_path_factory.mktemp("changed")
    return copy_with_tables(
        awkward_dir, output_dir, receipts=receipts, analysis_date=dates
    )


@pytest.mark.parametrize(
    ("job", "log", "table"),
    [
        (loading.apply_receipt_changes, "receipt_changes", "receipts"),
        (loading.upsert_store_prices, "price_changes", "store_prices"),
    ],
)
def test_merge_handles_out_of_order_and_replayed_changes(
    spark, awkward_dir, tmp_path, job, log, table
):
    late_dir, early_dir = pieces(awkward_dir, tmp_path, log)
    output_dir = str(tmp_path / "out")
    expected = run_reference_query(awkward_dir, job.__name__)
    job(spark, late_dir, output_dir=output_dir)
    assert_results_equal(job(spark, early_dir, output_dir=output_dir), expected)
    assert_results_equal(job(spark, awkward_dir, output_dir=output_dir), expected)
    assert_results_equal(Table(spark, f"{output_dir}/{table}").read(), expected)


def test_reports_from_merged_logs_persist_across_sessions(spark, awkward_dir, tmp_path):
    prices = run_reference_query(awkward_dir, "upsert_store_prices").drop_columns(
        "change_id"
    )
    repriced_dir = copy_with_tables(
        awkward_dir, tmp_path / "repriced", store_prices=prices
    )
    receipts = run_reference_query(repriced_dir, "apply_receipt_changes").drop_columns(
        "change_id"
    )
    merged_dir = copy_with_tables(repriced_dir, tmp_path / "merged", receipts=receipts)
    output_dir = str(tmp_path / "out")
    with scratch_scope(spark):
        overview = nightly.changes_to_reports(
            spark, awkward_dir, output_dir=output_dir, margin_days=5000
        ).toArrow()
        customers.customer_profile(spark, output_dir)
    assert_results_equal(
        spark.table("customer_profile"),
        run_reference_query(merged_dir, "customer_profile"),
    )
    with stop_before_writing("completed_run"):
        nightly.changes_to_reports(
            spark, awkward_dir, output_dir=output_dir, margin_months=0
        )

    new_session = spark.newSession()
    reports = open_reports(new_session, output_dir)
    assert len(reports) == 5
    for name in reports:
        assert_results_equal(
            new_session.table(name), run_reference_query(merged_dir, name)
        )
    ctes = ", ".join(f"published_{name} AS ({render_sql(name)})" for name in reports)
    overview_sql = f"""
        WITH {ctes}
        SELECT
            customer_id, group_id, report.group_churn_rate, group_margin, customer_average_check,
            customer_segment, customer_primary_store, group_purchase_count, group_rank, total_cost
        FROM published_groups_report AS report
        JOIN published_customer_profile USING (customer_id)
        LEFT JOIN published_group_periods USING (customer_id, group_id)
        LEFT JOIN published_ranked_groups USING (customer_id, group_id)
        LEFT JOIN (
            SELECT customer_id, group_id, sum(group_cost) AS total_cost
            FROM published_purchase_history GROUP BY ALL
        ) USING (customer_id, group_id)
    """
    assert_results_equal(overview, run_sql(merged_dir, overview_sql))


def test_customer_added_between_refreshes_gets_profile(
    spark, awkward_dir, changed_dir, tmp_path
):
    initial_customers = run_sql(
        awkward_dir, "FROM customers WHERE customer_id NOT IN (1, 70)"
    )
    initial_dir = copy_with_tables(
        awkward_dir, tmp_path / "data", customers=initial_customers
    )
    output_dir = str(tmp_path / "out")
    for data_dir in (initial_dir, awkward_dir):
        customers.refresh_customer_profile(spark, data_dir, output_dir=output_dir)
    stored_df = (
        Table(spark, f"{output_dir}/customer_profile").read().select(*PROFILE_COLUMNS)
    )
    assert_results_equal(
        stored_df, run_reference_query(changed_dir, "customer_profile")
    )


def test_rejected_changes_are_recorded_once_with_reasons(spark, awkward_dir, tmp_path):
    for _ in range(2):
        loading.apply_receipt_changes(spark, awkward_dir, output_dir=str(tmp_path))
    rejected_rows = (
        refused_changes(spark, f"{tmp_path}/refused_changes").read().collect()
    )
    assert len({row.change_id for row in rejected_rows}) == len(rejected_rows)
    expected_reasons = {
        "has_lines",
        "unknown_kind",
        "missing_sum",
        "unknown_card",
        "unknown_store",
    }
    assert {row.reason for row in rejected_rows} == expected_reasons


def test_incremental_history_refresh_matches_full_rebuild(
    spark, awkward_dir, changed_dir, tmp_path
):
    late_dir, early_dir = pieces(awkward_dir, tmp_path, "receipt_changes")
    output_dir = str(tmp_path / "out")
    expected = run_reference_query(changed_dir, "purchase_history")
    with stop_before_writing("purchase_history_changes"):
        history.refresh_purchase_history(spark, late_dir, output_dir=output_dir)
    history.refresh_purchase_history(spark, late_dir, output_dir=output_dir)
    assert_results_equal(
        history.refresh_purchase_history(spark, early_dir, output_dir=output_dir),
        expected,
    )
    assert_results_equal(
        history.refresh_purchase_history(spark, awkward_dir, output_dir=output_dir),
        expected,
    )
    assert_results_equal(
        Table(spark, f"{output_dir}/purchase_history").read(), expected
    )
    latest_version = Table(spark, f"{output_dir}/purchase_history").current()[-1]
    assert spark.read.parquet(latest_version.path).isEmpty()


def test_incremental_profile_refresh_matches_full_rebuild(
    spark, awkward_dir, changed_dir, tmp_path
):
    late_dir, early_dir = pieces(awkward_dir, tmp_path, "receipt_changes")
    output_dir = str(tmp_path / "out")
    with stop_before_writing("customer_profile_changes"):
        customers.refresh_customer_profile(spark, late_dir, output_dir=output_dir)
    customers.refresh_customer_profile(spark, late_dir, output_dir=output_dir)
    changes_df = customers.refresh_customer_profile(
        spark, early_dir, output_dir=output_dir
    )

    old_profiles, new_profiles = (
        run_reference_query(data_dir, "customer_profile")
        for data_dir in (awkward_dir, changed_dir)
    )
    assert_results_equal(
        Table(spark, f"{output_dir}/customer_profile").read().select(*PROFILE_COLUMNS),
        new_profiles,
    )
    columns = ["customer_id", "customer_segment", "customer_primary_store"]
    row_pairs = zip(
        sorted_rows(old_profiles.select(columns)),
        sorted_rows(new_profiles.select(columns)),
    )
    expected_changes = [
        (*before, *after[1:]) for before, after in row_pairs if before != after
    ]
    actual_df = changes_df.select(
        "customer_id", "old_segment", "old_store", "new_segment", "new_store"
    )
    assert expected_changes and sorted_rows(actual_df) == expected_changes
