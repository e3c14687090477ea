"""Load incomplete records by generating missing IDs or defaulting missing amounts to zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.contacts import contact_format_violations
from tillwise.operators import loading
from tillwise.operators import records as delivered
from tillwise.operators.loading import FILE_KEY, LOADED, RECORD_DEDUP_KEY, Warehouse
from tillwise.schema import CUSTOMERS, RECEIPT_LINES, TableSpec
from tillwise.session import run_concurrently
from tillwise.skew.keyed import with_match_flag, union_by_name
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Table, create_single_row_df


def _load_complete_records(
    records: DataFrame, data: RetailData, warehouse: Warehouse
) -> None:
    """Load a delivery only once, since a reload could link orphaned cards to newly assigned IDs."""
    deliveries = Table(warehouse.spark, f"{warehouse.path}/deliveries")
    tag = f"delivery-{records.agg(loading.content_hash()).first()[0] % 2**64:x}"
    if not deliveries.has_written(tag):
        loading.load(records, data, warehouse, whole_files=False)
        deliveries.append(
            create_single_row_df(warehouse.spark, F.lit(tag).alias("delivery")), tag
        )


def _validate_sign_ups(pending: DataFrame, warehouse: Warehouse) -> DataFrame:
    ids = delivered.with_new_ids(pending, warehouse.rows(CUSTOMERS.name), CUSTOMERS)
    sign_ups = (
        _get_incomplete_records(pending, CUSTOMERS)
        .drop("customer_id")
        .join(ids, "record_id")
    )
    has_invalid_contact = F.greatest(*contact_format_violations().values())
    return sign_ups.withColumn("verdict", F.when(has_invalid_contact, "bad_contact"))


def _validate_lines(pending: DataFrame, warehouse: Warehouse) -> DataFrame:
    lines = _get_incomplete_records(pending, RECEIPT_LINES)
    for column, parent in RECEIPT_LINES.parents.items():
        lines = with_match_flag(
            lines, warehouse.rows(parent).select(column), f"in_{parent}"
        )
    has_parents = F.least(
        *[f"in_{parent}" for parent in RECEIPT_LINES.parents.values()]
    )
    return lines.withColumn("verdict", F.when(~has_parents, "missing_parent"))


def _get_incomplete_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    if spec is CUSTOMERS:
        return delivered.parse_records(records, spec).filter(delivered.lacks_id(spec))
    return delivered.parse_with_defaults(records, spec).filter("defaulted_fields > 0")


def _join_stored_rows(
    records: DataFrame, spec: TableSpec, warehouse: Warehouse
) -> DataFrame:
    """Left join each incomplete record to its stored row in the target table."""

    def number_duplicates(order_col: str) -> Column:
        return (
            F.row_number()
            .over(Window.partitionBy(*RECORD_DEDUP_KEY).orderBy(order_col))
            .alias("twin")
        )

    incomplete = _get_incomplete_records(records, spec).select(
        "record_id", *RECORD_DEDUP_KEY, number_duplicates("record_id")
    )
    stored = warehouse.origins(spec).join(incomplete, RECORD_DEDUP_KEY, "left_semi")
    stored = stored.select("*", number_duplicates(next(iter(spec.columns))))
    row_count = F.lit(warehouse.rows(spec.name).count()).cast("long")
    return incomplete.join(stored, [*RECORD_DEDUP_KEY, "twin"], "left").withColumn(
        "table_rows", row_count
    )


def load_and_complete(
    records: DataFrame, data: RetailData, warehouse: Warehouse
) -> DataFrame:
    """Load valid records, then incomplete sign-ups and lines, and return verdicts for the latter.

    Completed records are removed from quarantine; rejected ones remain with an updated verdict.
    Already loaded records are skipped, so IDs are stable and an interrupted run is safe to retry.
    """
    _load_complete_records(records, data, warehouse)
    specs = [CUSTOMERS, RECEIPT_LINES]
    records = loading.with_hashes(delivered.filter_by_target_table(records, specs))
    pending = materialize(warehouse.unloaded(records, specs, RECORD_DEDUP_KEY))

    def validate_and_load(spec: TableSpec) -> DataFrame:
        validate = _validate_sign_ups if spec is CUSTOMERS else _validate_lines
        validated = materialize(validate(pending, warehouse))
        warehouse.add(spec, validated.filter("verdict IS NULL"))
        return validated.filter("verdict IS NOT NULL")

    rejected = union_by_name(
        run_concurrently(warehouse.spark, validate_and_load, specs)
    )
    results = materialize(
        union_by_name(_join_stored_rows(records, spec, warehouse) for spec in specs)
    )
    warehouse.set_aside(rejected, results.select(*FILE_KEY, "line_no"))
    verdicts = rejected.select("record_id", "verdict")
    return results.join(verdicts, "record_id", "left").fillna({"verdict": LOADED})
