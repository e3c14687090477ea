"""Check campaign launches and offer backtests against the standalone jobs' reference SQL."""

from __future__ import annotations

import pyarrow as pa

from tests.support import (
    assert_results_equal,
    run_reference_query,
    read_table,
    sorted_rows,
    run_sql,
    sample_dir,
    stop_before_writing,
    copy_with_tables,
)
from tillwise import RetailData
from tillwise.plans import experiments
from tillwise.plans.sql import render_sql
from tillwise.sources.tables import Table


def test_interrupted_campaign_is_logged_exactly_once(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    output_dir = str(tmp_path)
    with stop_before_writing("send_list"):
        experiments.launch_campaign(spark, data_dir, output_dir=output_dir)
    campaign_df = experiments.launch_campaign(
        spark, data_dir, output_dir=output_dir, seed=1
    )
    assert_results_equal(
        campaign_df.drop("held_back"),
        run_reference_query(data_dir, "campaign_decisions"),
    )

    decisions = campaign_df.toPandas()
    logged = decisions.query("status == 'logged'")
    assert (
        decisions.held_back.notna().tolist() == (decisions.status == "logged").tolist()
    )
    profiles = run_reference_query(data_dir, "customer_profile").to_pandas()
    for _, segment in logged.merge(profiles).groupby("customer_segment", dropna=False):
        assert abs(segment.held_back.sum() - len(segment) / 10) < 1
    send_list_df = Table(spark, f"{output_dir}/send_list").read().select("offer_id")
    assert sorted_rows(send_list_df) == sorted_rows(
        campaign_df.where("NOT held_back").select("offer_id")
    )

    initial_log = read_table(data_dir, "offer_log")
    log_df = RetailData.read(spark, output_dir).offer_log
    appended_df = log_df.where(
        log_df.campaign_id > max(initial_log["campaign_id"].to_pylist())
    )
    assert log_df.count() - len(initial_log) == appended_df.count() == len(logged) > 0


def _backtest_month(data_dir, work_dir, months_back: int) -> pa.Table:
    """Generate offers from a snapshot as of the cutoff and evaluate them on the full dataset."""
    cutoff = f"""(
        SELECT (date_trunc('month', max(analysis_formation)) - INTERVAL {months_back} MONTH)::TIMESTAMP
        FROM analysis_date
    )"""
    snapshot_dir = copy_with_tables(
        data_dir,
        work_dir,
        receipts=run_sql(
            data_dir, f"FROM receipts WHERE transaction_datetime < {cutoff}"
        ),
        analysis_date=run_sql(data_dir, f"SELECT {cutoff} AS analysis_formation"),
    )
    offers_sql = f"FROM ({render_sql('check_offer_period')}) NATURAL JOIN ({render_sql('reward_group')})"
    run_sql(snapshot_dir, offers_sql).to_pandas().to_parquet(work_dir / "made")
    return run_sql(
        data_dir,
        f"""
        WITH judged AS (
            SELECT
                made.*, transaction_id,
                transaction_summ >= required_check_measure AS met,
                (
                    SELECT greatest(sum(sku_summ), 0)
                    FROM receipt_lines AS line JOIN skus USING (sku_id)
                    WHERE line.transaction_id = receipt.transaction_id
                        AND skus.group_id = made.group_id
                ) * offer_discount_depth / 100 AS due
            FROM read_parquet('{work_dir}/made') AS made
            LEFT JOIN ({render_sql("owned_receipts")}) AS receipt
                ON receipt.customer_id = made.customer_id
                AND date_trunc('month', transaction_datetime) = {cutoff}
        )
        SELECT
            {cutoff}::DATE AS month_start,
            customer_id, group_id, required_check_measure, offer_discount_depth,
            count(transaction_id) AS receipt_count,
            count(*) FILTER (met) AS met_count,
            ifnull(sum(due) FILTER (met), 0) AS discount_due
        FROM judged GROUP BY customer_id, group_id, required_check_measure, offer_discount_depth
        """,
    )


def test_backtest_matches_month_by_month_reference(spark, sliced, tmp_path):
    data_dir = sample_dir("sf0.001")
    expected = pa.concat_tables(
        _backtest_month(data_dir, tmp_path / str(months_back), months_back)
        for months_back in range(1, 13)
    )
    assert sum(expected["discount_due"].to_pylist()) > 0
    assert_results_equal(experiments.offer_backtest(spark, data_dir), expected)
