"""Jobs that import, load and export data and merge change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import completion, loading, prices, receipt_changes
from tillwise.operators.control_totals import compute_control_totals
from tillwise.operators.loading import Warehouse
from tillwise.schema import LOADABLE_TABLES, RECEIPTS, SKUS, TableSpec, get_table_spec
from tillwise.session import run_concurrently
from tillwise.skew.keyed import union_by_name
from tillwise.sources import delimited, folders
from tillwise.sources.dataset import RetailData, inherit_missing_tables
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.tables import Table


def _import_table(
    data: RetailData,
    spec: TableSpec,
    path: str | None,
    delimiter: str,
    output_dir: str | None,
) -> DataFrame:
    spark = data.spark
    records = (
        delimited.read_records(spark, spec, path, delimiter)
        if path
        else data.import_records
    )
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark))
    loading.import_files(records, spec, delimiter, warehouse)
    return warehouse.table(spec).read().select("file_name", *spec.columns)


def import_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = SKUS.name,
    path: str | None = None,
    delimiter: str = ",",
    output_dir: str | None = None,
) -> DataFrame:
    """Import CSV files with a header into a typed table, preserving quoted text exactly.

    Reads the files under ``path``, falling back to ``import_records``. A malformed record is
    quarantined and its entire file is rejected. Primary and foreign keys are not validated.
    """
    return _import_table(
        RetailData.read(spark, data_dir),
        get_table_spec(table),
        path,
        delimiter,
        output_dir,
    )


def import_tsv_dmy(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = RECEIPTS.name,
    path: str | None = None,
    delimiter: str = "\t",
    output_dir: str | None = None,
) -> DataFrame:
    """Import TSV files with day-first or ISO timestamps; otherwise the same as ``import_csv``."""
    return _import_table(
        RetailData.read(spark, data_dir),
        get_table_spec(table),
        path,
        delimiter,
        output_dir,
    )


def _prepare_load(
    spark: SparkSession, data_dir: str, delivery_dir: str | None, output_dir: str | None
) -> tuple[DataFrame, RetailData, Warehouse]:
    if not folders.exists(spark, data_dir):
        raise FileNotFoundError(
            f"no data folder {data_dir}; a first load needs an empty one"
        )
    data = RetailData.read(spark, data_dir)
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark))
    records = (
        delimited.read_delivery(spark, delivery_dir)
        if delivery_dir
        else data.import_records
    )
    if delivery_dir:
        skipped_files = delimited.passed_over(spark, delivery_dir)
        Table(spark, f"{warehouse.path}/passed_over").replace(skipped_files)
    return records, data, warehouse


def load_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load incoming files into copies of the eight stored tables, all-or-nothing per file.

    Reads the files under ``delivery_dir``, falling back to ``import_records``. Returns one row per
    file. The ``load_report`` table adds rejection reasons, ``quarantine`` holds invalid records,
    and ``passed_over`` lists files skipped because their names match no table.
    """
    records, data, warehouse = _prepare_load(spark, data_dir, delivery_dir, output_dir)
    rejected = loading.load(records, data, warehouse, whole_files=True)
    report = Table(spark, f"{warehouse.path}/load_report")
    report.replace(loading.build_file_report(records, rejected, warehouse))
    return report.read().drop("reasons")


def load_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load valid incoming records, quarantine the rest, and return each record's load status."""
    records, data, warehouse = _prepare_load(spark, data_dir, delivery_dir, output_dir)
    rejected = loading.load(records, data, warehouse, whole_files=False)
    return loading.get_record_verdicts(records, rejected)


def load_incomplete_records(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load like ``load_with_quarantine``, then also load incomplete sign-ups and receipt lines.

    Sign-ups without an ID are assigned one greater than every stored or incoming ID, and missing
    trailing amounts default to 0. Returns the load status and stored values of each incomplete
    record.
    """
    records, data, warehouse = _prepare_load(spark, data_dir, delivery_dir, output_dir)
    return completion.load_and_complete(records, data, warehouse).select(
        "record_id",
        "target_table",
        "verdict",
        "customer_id",
        "customer_name",
        "transaction_id",
        "sku_summ",
        "sku_discount",
        "table_rows",
    )


def apply_receipt_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log of inserts, updates and deletes into a copy of the receipts table.

    A receipt requires a total, a known card and a store with prices, and cannot be deleted while it
    has lines. Changes that violate a constraint are written to ``refused_changes``. The output can
    be used as the data directory for any report.
    """
    data = RetailData.read(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    inherit_missing_tables(spark, output_path, data_dir)
    return receipt_changes.merge_change_log(data, output_path)


def upsert_store_prices(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert price revisions up to the analysis date into a copy of the price list.

    The output can be used as the data directory for any report.
    """
    data = RetailData.read(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    inherit_missing_tables(spark, output_path, data_dir)
    return prices.merge_revisions(data, output_path)


def _export_and_read_back(
    data: RetailData, spec: TableSpec, path: str, delimiter: str
) -> DataFrame:
    delimited.write_export(data.table(spec.name), spec, path, delimiter)
    return delimited.read_export(data.spark, spec, path, delimiter)


def export_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = RECEIPTS.name,
    path: str | None = None,
    delimiter: str = "\t",
) -> DataFrame:
    """Export a table as delimited text that round-trips losslessly; return the rows read back."""
    data = RetailData.read(spark, data_dir)
    return _export_and_read_back(
        data, get_table_spec(table), path or new_scratch_path(spark), delimiter
    )


def export_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    delimiter: str = "\t",
) -> DataFrame:
    """Export the eight stored tables, one directory each; return the exports' control totals."""
    data = RetailData.read(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)

    def export(spec: TableSpec) -> DataFrame:
        return compute_control_totals(
            _export_and_read_back(data, spec, f"{output_path}/{spec.name}", delimiter),
            spec,
        )

    return union_by_name(run_concurrently(spark, export, LOADABLE_TABLES))
