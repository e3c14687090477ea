"""Test that random keys are unique, uniform and deterministic, even with duplicate rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_native_plan,
    documents,
    edge_case_rows,
    collect_checked_rows,
    with_conflicting_columns,
)
from tillwise.llm import lots
from tillwise.llm.columns import unwrap_row_struct


def test_duplicate_rows_get_unique_keys_independent_of_partitioning(spark):
    rows = [*edge_case_rows(), *[(None, None)] * 1000, *[(7, "same")] * 1001]
    df = with_conflicting_columns(documents(spark, rows), "copies", "first", "copy")
    keyed_df = lots.with_random_keys(df, "doc_id")
    assert_native_plan(keyed_df)
    assert Counter(
        (row["doc_id"], row["text"])
        for row in collect_checked_rows(unwrap_row_struct(keyed_df))
    ) == Counter(rows)
    rows_by_key = {row.lot: row.row for row in keyed_df.collect()}
    assert len(rows_by_key) == len(rows)
    assert max(Counter(key % 10 for key in rows_by_key).values()) < 0.13 * len(rows)
    repartitioned_df = lots.with_random_keys(df.repartition(5), "doc_id")
    assert {row.lot: row.row for row in repartitioned_df.collect()} == rows_by_key


@pytest.mark.parametrize("colliding", [False, True])
def test_distinct_rows_with_same_string_form_are_not_merged(
    spark, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(lots, "row_hash", lambda row: F.lit(0))
    rows = [
        (1, "a, b", "c"),
        (1, "a", "b, c"),
        (1, None, "null"),
        (1, "null", None),
    ] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    df = df.withColumn("tags", F.create_map(F.lit("weight"), F.lit(0.5)))
    actual = unwrap_row_struct(lots.with_random_keys(df, "doc_id")).collect()
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert all(row.tags == {"weight": 0.5} for row in actual)


def test_keys_for_unique_ids_need_no_text_scan_or_shuffle(spark, tmp_path):
    path = str(tmp_path / "documents")
    documents(spark, [(doc_id, "same") for doc_id in range(20)]).write.parquet(path)
    keys_df = lots.with_random_keys(spark.read.parquet(path), "doc_id").select("lot")
    plan = keys_df._jdf.queryExecution().executedPlan().toString()
    assert "struct<doc_id:bigint>" in plan and "Exchange" not in plan
