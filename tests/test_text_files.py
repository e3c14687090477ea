"""Tests for delimited file I/O on disk, using synthetic valid and malformed records."""

from __future__ import annotations

import gzip
import random
import re
from pathlib import Path

import pytest

from tests.awkward import NAMES
from tests.support import (
    assert_results_equal,
    read_table,
    sorted_rows,
    settings,
    stop_before_writing,
    write_tables,
)
from tillwise.operators.loading import Warehouse
from tillwise.plans import loading
from tillwise.schema import SKUS
from tillwise.sources import delimited
from tillwise.sources.tables import Table


def test_reads_multiline_records_across_input_splits(spark, sliced, tmp_path):
    names = {key: "line\n" * (key % 4) + f'"{key}",' for key in range(300)}
    records = [
        '{},"{}",1'.format(key, name.replace('"', '""')) for key, name in names.items()
    ]
    (tmp_path / "big.csv").write_bytes(
        "\r\n".join(["id,name,group", *records]).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows = (
            delimited.read_records(spark, SKUS, str(tmp_path), ",")
            .sort("record_id")
            .collect()
        )
    assert [row.record_text for row in rows] == ["id,name,group", *records]
    assert [row.line_no for row in rows[:5]] == [1, 2, 3, 5, 8]


def _reference_records(lines: list[str]) -> list[str]:
    """Group lines into the shortest validly quoted records, falling back to a single line."""
    field = '(?:"(?:[^"]|"")*"|[^",\\n]*)'
    records, start = [], 0
    while start < len(lines):
        candidates = (
            "\n".join(lines[start:end]) for end in range(start + 1, len(lines) + 1)
        )
        well_formed = (
            text for text in candidates if re.fullmatch(f"{field}(?:,{field})*", text)
        )
        records.append(next(well_formed, lines[start]))
        start += records[-1].count("\n") + 1
    return records


def test_random_quoting_matches_sequential_parser(spark, sliced, tmp_path):
    rng, expected = random.Random(0), {}
    for name in ("a", "b"):
        lines = ["".join(rng.choices('"",,x', k=rng.randrange(5))) for _ in range(400)]
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        expected[name] = _reference_records(lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        rows = (
            delimited.read_records(spark, SKUS, str(tmp_path), ",")
            .sort("record_id")
            .collect()
        )
    for name, records in expected.items():
        assert sum("\n" in record for record in records) > 20
        assert [
            row.record_text for row in rows if row.file_name.endswith(name)
        ] == records


def test_isolates_lines_with_stray_quotes_and_loads_large_fields(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    long_name = "x\n" * 100_000
    input_dir.mkdir()
    (input_dir / "skus_a.csv").write_text(
        'h\n1,5" nail,1\n2,"two\nlines",1\n3,"top\n99,ghost,1\nend",1\n4,ok,1\n5,"open,1\n6,ok,1'
    )
    (input_dir / "skus_b.csv").write_text(f'id,size 5",g\n7,"{long_name}",1\n')
    (input_dir / "sku_groups.csv.gz").write_bytes(gzip.compress(b"h\n1,Tools\n"))
    (input_dir / "skus.xlsx").write_text("no delimited text")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        result_df = loading.load_with_quarantine(
            spark, str(tmp_path), delivery_dir=str(input_dir), output_dir=output_dir
        )
    assert sorted_rows(result_df.groupBy("verdict").count()) == [
        ("loaded", 6),
        ("malformed", 2),
    ]
    assert sorted_rows(Warehouse(spark, output_dir).rows("skus").drop("group_id")) == [
        (2, "two\nlines"),
        (3, "top\n99,ghost,1\nend"),
        (4, "ok"),
        (6, "ok"),
        (7, long_name),
    ]
    (skipped_file,) = Table(spark, f"{output_dir}/passed_over").read().collect()
    assert skipped_file.file_name.endswith("/skus.xlsx")


def test_rejects_only_files_with_malformed_records(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "good.csv.gz").write_bytes(
        gzip.compress(b'any header\n1;"";2\n1;NULL;2\n')
    )
    (input_dir / "bad.csv").write_bytes(
        b'h\n5;ok;1\n6;5" nail;1\n7;ok;1\n\n8;2" nail;1\n9;caf\xe9;1\n'
    )

    def run_import():
        df = loading.import_csv(
            spark, "", path=str(input_dir), delimiter=";", output_dir=output_dir
        )
        return sorted_rows(df.drop("file_name"))

    assert run_import() == [(1, "", 2), (1, "NULL", 2)]
    quarantine = Warehouse(spark, output_dir).quarantine
    errors_df = quarantine.read().select("line_no", "faults")
    assert sorted_rows(errors_df) == [
        (3, ":quoting"),
        (5, ":field_count"),
        (6, ":quoting"),
        (7, ":encoding"),
    ]

    (input_dir / "bad.csv").write_text("h\n5;mended;1\n")
    (input_dir / "good.csv.gz").write_bytes(
        gzip.compress(b"h\n6;new under an old name;1\n")
    )
    assert run_import() == [
        (1, "", 2),
        (1, "NULL", 2),
        (5, "mended", 1),
        (6, "new under an old name", 1),
    ]
    assert quarantine.read().isEmpty()


@pytest.mark.parametrize(
    "table", ["skus", "customers", "receipt_lines", "analysis_date"]
)
def test_export_import_round_trip_is_lossless(spark, tmp_path, table):
    texts = [*NAMES, "\\N", '"', '""', "\r", "\n", " ", "\0", "﻿x", 'x"\n' * 20_000]
    data_dir = write_tables(
        tmp_path / "data",
        skus=[(key, text, -key) for key, text in enumerate(texts)],
        customers=[
            (key, None, "", text, text) for key, text in enumerate([*texts, None])
        ],
        receipt_lines=[(1, 2, 0, "-0.0000000000001", "99999.9999999999999", "-99999.5")]
        * 2,
        analysis_date=[
            ("2025-03-30 02:30:00.000001",),
            ("0987-01-01",),
            ("1582-10-10",),
        ],
    )
    expected = read_table(data_dir, table)
    path = str(tmp_path / "export")
    assert_results_equal(
        loading.export_table(spark, data_dir, table=table, path=path), expected
    )
    loading.export_table(spark, data_dir, table=table, path=path)
    imported_df = loading.import_tsv_dmy(spark, data_dir, table=table, path=path)
    assert_results_equal(imported_df.drop("file_name"), expected)


def test_export_replaces_previous_and_interrupted_exports(spark, tmp_path):
    path = str(tmp_path / "export")
    old_dir = write_tables(
        tmp_path / "first", receipts=[(1, 1, 1, None, 1), (2, 1, 1, None, 1)]
    )
    new_dir = write_tables(tmp_path / "second", receipts=[(3, 4, "-0.5", None, 5)])
    loading.export_table(spark, old_dir, path=path)
    with stop_before_writing("export"):
        loading.export_table(spark, new_dir, path=path)
    assert loading.export_table(spark, new_dir, path=path).count() == 1
    (part_file,) = Path(delimited.get_latest_export_folder(spark, path)).glob("part-*")
    assert part_file.read_text().splitlines() == [
        "\t".join(read_table(new_dir, "receipts").column_names),
        "3\t4\t-0.5000000000000\t\t5",
    ]
