"""Validate delivered records and load them into warehouse tables, parent tables first."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillwise.functions.contacts import contact_format_violations
from tillwise.operators import records as delivered
from tillwise.operators.records import RECORD_COLUMNS
from tillwise.schema import (
    CUSTOMERS,
    ID,
    IMPORT_RECORDS,
    LOAD_STAGES,
    LOADABLE_TABLES,
    STORE_PRICES,
    TABLES,
    TEXT,
    TableSpec,
)
from tillwise.session import run_concurrently
from tillwise.skew.keyed import join_aggregate, with_match_flag, union_by_name
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Table

FILE_KEY = ["file_name", "target_table"]
# Redelivered files and records are deduplicated by location and content hash.
FILE_DEDUP_KEY = [*FILE_KEY, "file_hash"]
RECORD_DEDUP_KEY = [*FILE_KEY, "line_no", "record_hash"]
LOADED = "loaded"

_LINEAGE_FIELDS = [
    StructField("file_name", TEXT),
    *(StructField(name, ID) for name in ("line_no", "file_hash", "record_hash")),
]
_QUARANTINE_SCHEMA = (
    StructType([IMPORT_RECORDS.schema[name] for name in RECORD_COLUMNS])
    .add("verdict", TEXT)
    .add("faults", TEXT)
)


@dataclass(frozen=True)
class Warehouse:
    """A directory with the eight loadable tables and a quarantine table for rejected records.

    Loaded rows carry their source file and line, with hashes of both. Each table therefore acts as
    its own load log, so an interrupted load cannot leave the data and the log out of sync.
    """

    spark: SparkSession
    path: str

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark,
            f"{self.path}/{spec.name}",
            StructType([*spec.schema, *_LINEAGE_FIELDS]),
        )

    @property
    def quarantine(self) -> Table:
        return Table(self.spark, f"{self.path}/quarantine", _QUARANTINE_SCHEMA)

    def copy_in(self, data: RetailData) -> None:
        """Initialize each missing table from ``data``, or create it empty if ``data`` lacks it."""

        def initialize_table(spec: TableSpec) -> None:
            try:
                rows = data.table(spec.name)
            except FileNotFoundError:
                rows = self.rows(spec.name)
            self.table(spec).create(rows)

        run_concurrently(self.spark, initialize_table, LOADABLE_TABLES)

    def rows(self, name: str) -> DataFrame:
        """Read a table's declared columns."""
        return self.table(TABLES[name]).read().select(*TABLES[name].columns)

    def origins(self, spec: TableSpec) -> DataFrame:
        """Return all rows that loads have appended to a table, with their lineage columns."""
        return (
            self.table(spec)
            .read_appended()
            .withColumn("target_table", F.lit(spec.name))
        )

    def unloaded(
        self, records: DataFrame, specs: Sequence[TableSpec], dedup_key: Sequence[str]
    ) -> DataFrame:
        """Return the :func:`with_hashes` records whose ``dedup_key`` is not in the tables yet."""
        loaded_keys = union_by_name(
            self.origins(spec).select(*dedup_key) for spec in specs
        ).distinct()
        return join_aggregate(records, loaded_keys, dedup_key, "left_anti")

    def add(self, spec: TableSpec, rows: DataFrame) -> None:
        """Append parsed records to their table in a single write."""
        table = self.table(spec)
        table.append(rows.select(*table.schema.names))

    def set_aside(self, rejected: DataFrame, validated_keys: DataFrame) -> None:
        """Quarantine records, replacing entries for the files or lines in ``validated_keys``."""
        retained = self.quarantine.read().join(
            validated_keys.distinct(), validated_keys.columns, "left_anti"
        )
        self.quarantine.replace(
            rejected.select(*_QUARANTINE_SCHEMA.names).unionByName(retained)
        )


def content_hash() -> Column:
    """Return an order-independent aggregate hash that changes when any record changes."""
    record_hash = F.xxhash64(*FILE_KEY, "line_no", "record_text")
    return F.xxhash64(F.count("*"), F.sum(record_hash.cast("decimal(28,0)")))


def with_hashes(records: DataFrame) -> DataFrame:
    """Add ``file_hash`` and ``record_hash``, which distinguish new content from redeliveries."""
    file_hashes = materialize(
        records.groupBy(*FILE_KEY).agg(content_hash().alias("file_hash"))
    )
    return join_aggregate(records, file_hashes, FILE_KEY).withColumn(
        "record_hash", F.xxhash64("record_text")
    )


def import_files(
    records: DataFrame, spec: TableSpec, delimiter: str, warehouse: Warehouse
) -> None:
    """Append one table's files, validating formats only.

    Files already loaded with the same name and content are skipped. A malformed record is
    quarantined and causes its whole file to be rejected.
    """
    records = with_hashes(
        delivered.filter_by_target_table(records, [spec], [delimiter])
    )
    new_records = warehouse.unloaded(records, [spec], FILE_DEDUP_KEY)
    pending = materialize(delivered.parse_records(new_records, spec, [delimiter]))
    rejected = pending.filter(~delivered.is_well_formed()).withColumn(
        "verdict", F.lit("malformed")
    )
    warehouse.set_aside(rejected, pending.select(*FILE_KEY))
    warehouse.add(
        spec,
        join_aggregate(
            pending, rejected.select(*FILE_KEY).distinct(), FILE_KEY, "left_anti"
        ),
    )


def _find_rejected_records(
    rows: DataFrame,
    spec: TableSpec,
    duplicate_record_ids: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Return one table's invalid records, each with its first failed rule as ``verdict``."""
    verdict = F.when(~delivered.is_well_formed(), "malformed")
    if spec is CUSTOMERS:
        verdict = verdict.when(
            F.greatest(*contact_format_violations().values()), "bad_contact"
        )
    if spec.key:
        rows = rows.join(
            duplicate_record_ids.withColumn("key_taken", F.lit(True)),
            "record_id",
            "left",
        )
        verdict = verdict.when(F.col("key_taken"), "duplicate_key")
    for foreign_key, parent in spec.parents.items():
        parent_keys = warehouse.rows(parent).select(foreign_key)
        reason = "missing_parent"
        if parent == STORE_PRICES.name:
            parent_keys = parent_keys.distinct()
            reason = "unknown_store"
        rows = with_match_flag(rows, parent_keys, f"in_{parent}")
        verdict = verdict.when(~F.col(f"in_{parent}"), reason)
    validated = rows.withColumn("verdict", verdict).select(*_QUARANTINE_SCHEMA.names)
    return validated.filter(F.col("verdict").isNotNull())


def _stage_pending_records(
    records: DataFrame, warehouse: Warehouse, dedup_key: Sequence[str]
) -> dict[str, DataFrame]:
    """Stage the delivery once and return each table's parsed records that are not loaded yet."""
    hashed = with_hashes(delivered.filter_by_target_table(records, LOADABLE_TABLES))
    staged = materialize(
        warehouse.unloaded(hashed, LOADABLE_TABLES, dedup_key), "target_table"
    )

    def parse_table(spec: TableSpec) -> tuple[str, DataFrame]:
        return spec.name, materialize(delivered.parse_records(staged, spec))

    return dict(run_concurrently(warehouse.spark, parse_table, LOADABLE_TABLES))


def load(
    records: DataFrame, data: RetailData, warehouse: Warehouse, *, whole_files: bool
) -> DataFrame:
    """Load delivered records, then quarantine and return the invalid ones.

    Missing warehouse tables are initialized from ``data``. With ``whole_files``, an invalid record
    causes its whole file to be rejected; otherwise only that record is. Either way, the rejection
    cascades to dependent rows. Previously loaded data is skipped and everything else is validated
    again, so an interrupted load can be rerun, and a rejected file loads once its parent rows have
    arrived. A file or record with changed content counts as new, regardless of its name.
    """
    dedup_key = FILE_DEDUP_KEY if whole_files else RECORD_DEDUP_KEY
    rejection_key = "file_name" if whole_files else "record_id"
    setup_tasks = [
        lambda: _stage_pending_records(records, warehouse, dedup_key),
        lambda: warehouse.copy_in(data),
    ]
    pending, _ = run_concurrently(warehouse.spark, call, setup_tasks)
    existing_data = RetailData(warehouse.spark, warehouse.rows)
    duplicate_record_ids = materialize(
        delivered.find_duplicate_keys(pending, existing_data).select("record_id")
    )

    def load_table(spec: TableSpec) -> DataFrame:
        rows = pending[spec.name]
        invalid = materialize(
            _find_rejected_records(rows, spec, duplicate_record_ids, warehouse)
        )
        warehouse.add(
            spec,
            join_aggregate(
                rows,
                invalid.select(rejection_key).distinct(),
                [rejection_key],
                "left_anti",
            ),
        )
        return invalid

    rejected = union_by_name(
        invalid
        for stage in LOAD_STAGES
        for invalid in run_concurrently(warehouse.spark, load_table, stage)
    )
    warehouse.set_aside(
        rejected, records.select(*FILE_KEY, *([] if whole_files else ["line_no"]))
    )
    return rejected


def get_record_verdicts(records: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the verdict for every data record in a load."""
    data_records = delivered.filter_by_target_table(records, LOADABLE_TABLES).filter(
        delivered.is_data_record()
    )
    return (
        data_records.select("record_id", "target_table")
        .join(rejected.select("record_id", "verdict"), "record_id", "left")
        .fillna({"verdict": LOADED})
    )


def build_file_report(
    records: DataFrame, rejected: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Report record counts, load status and rejection reasons per file of a whole-file load."""
    file_counts = (
        delivered.filter_by_target_table(records, LOADABLE_TABLES)
        .groupBy(*FILE_KEY)
        .agg(F.count_if(delivered.is_data_record()).alias("data_records"))
    )
    file_errors = rejected.groupBy(*FILE_KEY).agg(
        F.count("*").alias("bad_records"),
        F.sort_array(F.collect_set("verdict")).alias("reasons"),
    )
    return (
        file_counts.join(file_errors, FILE_KEY, "left")
        .join(F.broadcast(count_table_rows(warehouse)), "target_table", "left")
        .fillna({"bad_records": 0, "table_rows": 0})
        .select(
            *FILE_KEY,
            "data_records",
            "bad_records",
            (F.col("bad_records") == 0).alias(LOADED),
            "table_rows",
            "reasons",
        )
    )


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each of the eight loadable tables, omitting empty ones."""
    table_names = union_by_name(
        warehouse.rows(spec.name).select(F.lit(spec.name).alias("target_table"))
        for spec in LOADABLE_TABLES
    )
    return table_names.groupBy("target_table").agg(F.count("*").alias("table_rows"))
