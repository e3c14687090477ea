"""Tests for output tables and scratch storage."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.support import sorted_rows, settings, stop_before_writing
from tillwise.session import run_concurrently
from tillwise.sources import tables
from tillwise.sources.scratch import materialize, scratch_scope, get_checkpoint_root
from tillwise.sources.tables import Table

SCHEMA = "key long, value string"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


@pytest.fixture
def keyed(spark, tmp_path):
    return Table(spark, f"{tmp_path}/things", StructType.fromDDL(SCHEMA), ["key"])


def test_missing_table_reads_empty_with_schema_and_raises_without(spark, keyed):
    assert sorted_rows(keyed.read()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, keyed.path).read()


def test_uncommitted_write_is_not_visible(keyed, frame):
    keyed.replace(frame((1, "old")))
    with stop_before_writing("things"):
        keyed.replace(frame((1, "lost")))
    snapshot_df = keyed.read()
    keyed.replace(frame((1, "new")))
    assert sorted_rows(snapshot_df) == [(1, "old")]
    assert sorted_rows(keyed.read()) == [(1, "new")]
    assert [Path(path).exists() for path in keyed.superseded()] == [True, True]


def test_writes_commit_when_success_markers_are_disabled(spark, keyed, frame):
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        keyed.replace(frame((1, "a")))
    assert sorted_rows(keyed.read()) == [(1, "a")]


def test_upsert_inserts_updates_and_deletes_keys(keyed, frame):
    keyed.create(frame((1, "a"), (2, "b"), (3, "c"), (None, "d")))
    keyed.create(frame((9, "ignored")))
    keyed.upsert(
        frame((None, "e"), (1, "f")), instead_of=frame((1, ""), (2, ""), (4, ""))
    )
    keyed.upsert(frame((4, "g"), (1, "h")))
    assert sorted_rows(keyed.read()) == [(1, "h"), (3, "c"), (4, "g"), (None, "e")]


def test_tagged_writes_stay_idempotent_after_compaction(keyed, frame, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    for batch_id in (0, 1, 2, 0):
        keyed.upsert(
            frame((1, f"v{batch_id}"), (batch_id + 10, "x")), f"batch-{batch_id}"
        )
    assert len(keyed.current()) == 1
    assert sorted_rows(keyed.read()) == [(1, "v2"), (10, "x"), (11, "x"), (12, "x")]


def test_small_deltas_are_compacted_without_rewriting_base(
    spark, keyed, frame, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    keyed.create(frame(*[(key, "old") for key in range(100)]))
    (base_version,) = keyed.current()
    keyed.upsert(frame((0, "a")), instead_of=frame((1, "")))
    keyed.upsert(frame((2, "b")))
    keyed.upsert(frame((0, "c")))
    assert [version.kind for version in keyed.current()] == ["full", "digest"]
    assert keyed.current()[0] == base_version
    assert sorted_rows(Table(spark, keyed.path).read())[:3] == [
        (0, "c"),
        (2, "b"),
        (3, "old"),
    ]


def test_append_preserves_duplicate_rows(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path))
    for tag in ("first", "second", "second"):
        table.append(frame((1, "a")), tag)
    assert sorted_rows(table.read()) == [(1, "a")] * 2


def test_scratch_scope_deletes_only_its_own_files(spark, frame):
    def materialize_to_files(df):
        return [
            Path(uri.removeprefix("file://")) for uri in materialize(df).inputFiles()
        ]

    (outer_file,) = materialize_to_files(frame((1, "a")))
    with scratch_scope(spark):
        ((inner_file,),) = run_concurrently(
            spark, materialize_to_files, [frame((2, "b"))]
        )
        assert inner_file.is_relative_to(
            get_checkpoint_root(spark).removeprefix("file:")
        )
    assert outer_file.exists() and not inner_file.exists()
