"""Loads are idempotent and resumable, and feed the reports. All delivered data is synthetic."""

from __future__ import annotations

from pathlib import Path

from tests.support import (
    assert_results_equal,
    run_reference_query,
    read_table,
    sorted_rows,
    stop_before_writing,
    write_tables,
)
from tillwise import RetailData
from tillwise.operators.loading import Warehouse
from tillwise.plans import customers, loading
from tillwise.schema import LOADABLE_TABLES
from tillwise.sources.tables import Table

OUTPUTS = [
    "customer_profile",
    "purchase_history",
    "group_periods",
    "groups_report",
    "check_offer_period",
    "check_offer_recent",
    "cross_sell_primary_store",
    "cross_sell_any_store",
]


def test_interrupted_load_resumes_without_duplicates(spark, awkward_dir, tmp_path):
    Warehouse(spark, str(tmp_path)).copy_in(RetailData.read(spark, awkward_dir))
    with stop_before_writing("receipts"):
        loading.load_dataset(spark, awkward_dir, output_dir=str(tmp_path))
    resumed_df = loading.load_dataset(spark, awkward_dir, output_dir=str(tmp_path))
    assert_results_equal(resumed_df, run_reference_query(awkward_dir, "load_dataset"))
    report = Table(spark, f"{tmp_path}/load_report").read().collect()
    assert all(bool(row.reasons) != row.loaded for row in report)


def test_records_are_loaded_or_quarantined_once_across_reruns(
    spark, awkward_dir, tmp_path
):
    expected = run_reference_query(awkward_dir, "load_with_quarantine")
    for _ in range(2):
        result_df = loading.load_with_quarantine(
            spark, awkward_dir, output_dir=str(tmp_path)
        )
        assert_results_equal(result_df, expected)
    warehouse = Warehouse(spark, str(tmp_path))
    expected_rows = sorted_rows(expected)
    quarantined_df = warehouse.quarantine.read().select(*expected.column_names)
    assert sorted_rows(quarantined_df) == [
        row for row in expected_rows if row[2] != "loaded"
    ]
    for spec in LOADABLE_TABLES:
        loaded_count = sum(row[1:] == (spec.name, "loaded") for row in expected_rows)
        assert (
            warehouse.rows(spec.name).count()
            == len(read_table(awkward_dir, spec.name)) + loaded_count
        )


def test_initial_load_defers_files_until_parent_rows_arrive(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "warehouse")

    def load_delivery(delivery_name, files):
        (landing_dir / delivery_name).mkdir(parents=True, exist_ok=True)
        for name, body in files.items():
            (landing_dir / delivery_name / name).write_text(f"header\n{body}")
        report_df = loading.load_dataset(
            spark, str(tmp_path), delivery_dir=str(landing_dir), output_dir=output_dir
        )
        return {
            Path(row.file_name).name for row in report_df.collect() if not row.loaded
        }

    first_delivery = {
        "sku_groups.csv": "1,Tea\n",
        "skus.csv": '1,"Green\ntea",1\n',
        "store_prices.tsv": "7\t1\t2\t3\n",
        "cards.tsv": "10\t1\n",
        "receipts.tsv": "100\t10\t30\t1.2.2025 9:00:00\t7\n",
        "receipt_lines.csv": "100,1,10,30,30,0\n",
        "analysis_date.csv": "",
        "notes.csv": "not a table\n",
    }
    assert load_delivery("monday", first_delivery) == {
        "cards.tsv",
        "receipts.tsv",
        "receipt_lines.csv",
    }
    (landing_dir / "monday" / "sku_groups.csv").write_text("header\n2,Bread\n3,Milk\n")
    assert load_delivery("tuesday", {"customers_new.csv": "1,Ann,,,\n"}) == set()
    assert sorted_rows(customers.average_check(spark, output_dir)) == [(1, 30)]
    assert sorted_rows(RetailData.read(spark, output_dir).skus) == [
        (1, "Green\ntea", 1)
    ]
    assert RetailData.read(spark, output_dir).sku_groups.count() == 3


def test_generated_customer_ids_are_stable_across_retries_and_deliveries(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    raw_lines = [
        ("customers", text) for text in (",Ann,,,", ",B0b,,,", "7,Eve,,,", ",Ann,,,")
    ]
    raw_lines += [
        ("cards", "1,8"),
        ("receipt_lines", "1,1,2,30"),
        ("receipt_lines", "2,1"),
    ]

    def load_delivery(delivery_name, indexed_lines):
        records = [
            (n, delivery_name, table, ",", n + 2, text, "2026-01-01")
            for n, (table, text) in indexed_lines
        ]
        existing_tables = {"receipts": [(1, 1, 30, None, 1)], "skus": [(1, "Tea", 1)]}
        data_dir = write_tables(
            tmp_path / delivery_name, import_records=records, **existing_tables
        )
        result_df = loading.load_incomplete_records(
            spark, data_dir, output_dir=output_dir
        )
        return sorted_rows(
            result_df.select("record_id", "verdict", "customer_id", "table_rows")
        )

    with stop_before_writing("deliveries"):
        load_delivery("monday", enumerate(raw_lines))
    for _ in range(2):
        assert load_delivery("monday", enumerate(raw_lines)) == [
            (0, "loaded", 8, 3),
            (1, "bad_contact", None, 3),
            (3, "loaded", 10, 3),
            (5, "loaded", None, 1),
            (6, "missing_parent", None, 1),
        ]
    assert load_delivery("tuesday", [(0, raw_lines[0])]) == [(0, "loaded", 11, 4)]
    quarantined_df = (
        Warehouse(spark, output_dir).quarantine.read().select("record_id", "verdict")
    )
    assert sorted_rows(quarantined_df) == [
        (1, "bad_contact"),
        (4, "missing_parent"),
        (6, "missing_parent"),
    ]
