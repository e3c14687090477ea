"""Spark catalog helpers for publishing reports as SQL views and bucketing receipt lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import folders
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import retain_scratch_tables
from tillwise.sources.tables import Table


def publish_view(report_df: DataFrame, name: str) -> DataFrame:
    """Register a report as a session-scoped temporary view and return it."""
    retain_scratch_tables(report_df)
    report_df.createOrReplaceTempView(name)
    return report_df


def open_reports(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Publish the reports of the last completed run in ``output_dir`` as views in any session."""
    run_id = (
        Table(spark, f"{output_dir}/completed_run")
        .read()
        .first()
        .reports.rpartition("/")[2]
    )
    reports_dir = f"{output_dir}/reports/{run_id}"
    report_names = folders.list_child_names(spark, reports_dir)
    return {
        name: publish_view(Table(spark, f"{reports_dir}/{name}").read(), name)
        for name in report_names
    }


def with_bucketed_lines(data: RetailData, table_name: str, buckets: int) -> RetailData:
    """Save receipt lines as a new table bucketed by receipt and return a dataset that uses it.

    Joining lines to receipts is the largest shuffle in every line-level report. With bucketing,
    only the receipts are shuffled, which pays off from the second report onwards.
    """
    lines_df = data.receipt_lines.repartition(buckets, "transaction_id")
    lines_df.write.bucketBy(buckets, "transaction_id").sortBy(
        "transaction_id"
    ).saveAsTable(table_name)
    return data.replace(receipt_lines=data.spark.table(table_name))
