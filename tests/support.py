"""Building small data folders, and comparing results with plain SQL."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.plans.sql import render_sql
from tillwise.schema import AMOUNT, TABLES, TIME
from tillwise.sources.tables import VersionedFolder


def sample_dir(name: str) -> str:
    """One of the sample data sets, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"], name).resolve())


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Rows as a table of the declared schema; amounts and times may be given as numbers or text."""

    def convert(value, kind):
        if value is not None and kind == AMOUNT:
            return Decimal(str(value))
        return (
            datetime.fromisoformat(value)
            if isinstance(value, str) and kind == TIME
            else value
        )

    columns = TABLES[name].columns
    records = [
        {
            name: convert(value, columns[name])
            for name, value in zip(columns, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(TABLES[name].schema))


def nullable(table: pa.Table) -> pa.Table:
    """The same rows, in a form that can be written with nulls in required columns."""
    return table.cast(pa.schema(field.with_nullable(True) for field in table.schema))


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """A data folder with the given rows, and no rows in the other tables."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def copy_with_tables(data_dir: str, folder: Path, **tables: pa.Table) -> str:
    """A copy of a data folder with some tables replaced."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        table = tables[name] if name in tables else read_table(data_dir, name)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over a data folder's tables."""
    with duckdb.connect() as database:
        for name in TABLES:
            database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(database.sql(sql))


def run_reference_query(data_dir: str, job: str) -> pa.Table:
    """What plain SQL says that a job returns."""
    return run_sql(data_dir, render_sql(job))


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """A result's rows in an order that rounding errors in doubles don't disturb."""
    table = _as_arrow(result)
    doubles = [pa.types.is_floating(kind) for kind in table.schema.types]
    exact_first = sorted(range(table.num_columns), key=doubles.__getitem__)

    def order(row: tuple) -> list:
        values = [
            round(row[i], 6) if doubles[i] and row[i] else row[i] for i in exact_first
        ]
        return [(value is None, value) for value in values]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=order)


def _agree(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_results_equal(
    actual: DataFrame | pa.Table, wanted: DataFrame | pa.Table
) -> None:
    """Both have the same columns, types and rows, in any row order."""
    actual = _as_arrow(actual)
    wanted = _as_arrow(wanted)
    assert actual.column_names == wanted.column_names, (
        actual.column_names,
        wanted.column_names,
    )
    assert actual.schema.types == wanted.schema.types, (
        actual.schema.types,
        wanted.schema.types,
    )
    assert len(actual) == len(wanted), f"{len(actual)} rows instead of {len(wanted)}"
    for got, want in zip(sorted_rows(actual), sorted_rows(wanted)):
        assert all(map(_agree, got, want)), f"{got} instead of {want}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Change session settings for the length of a block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Stands for a job being killed."""


@contextmanager
def stop_before_writing(table_name: str) -> Iterator[None]:
    """Kill the job inside the block while it writes the named table, leaving a torn folder."""
    next_version = VersionedFolder.next_version

    def torn(folder: VersionedFolder, *arguments):
        version = next_version(folder, *arguments)
        if folder.path.endswith(f"/{table_name}"):
            Path(version.path).mkdir(parents=True)
            Path(version.path, "part-0.parquet").write_text(
                "a made-up, half-written file"
            )
            raise Stopped(Stopped.__name__)
        return version

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=Stopped.__name__
    ):
        patch.setattr(VersionedFolder, "next_version", torn)
        yield
