"""Data quality jobs that validate incoming records and stored tables and fill in missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import audits, records
from tillwise.schema import CUSTOMERS, RECEIPT_LINES, get_table_spec
from tillwise.sources.dataset import RetailData


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming records that are malformed, lack a required value or fail type parsing."""
    return records.find_value_faults(RetailData.read(spark, data_dir).import_records)


def validate_contacts(
    spark: SparkSession, data_dir: str, *, strict_email: bool = False
) -> DataFrame:
    """Find incoming customer names, surnames, emails and phone numbers with an invalid format."""
    import_records = RetailData.read(spark, data_dir).import_records
    return records.find_contact_faults(import_records, strict_email=strict_email)


def validate_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming records that duplicate the primary key of a stored row or earlier record."""
    data = RetailData.read(spark, data_dir)
    parsed_by_table = {
        spec.name: records.parse_records(data.import_records, spec)
        for spec in records.KEYED_TABLES
    }
    return records.find_duplicate_keys(parsed_by_table, data)


def validate_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the stored tables that reference a missing parent row."""
    return audits.find_orphan_keys(RetailData.read(spark, data_dir))


def validate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored, inserted and updated receipts that reference a store with no price list."""
    return audits.find_unknown_stores(RetailData.read(spark, data_dir))


def conform_defaults(
    spark: SparkSession, data_dir: str, *, table: str = RECEIPT_LINES.name
) -> DataFrame:
    """Parse incoming records into typed rows, defaulting missing trailing amounts to 0."""
    return records.with_defaults(
        RetailData.read(spark, data_dir).import_records, get_table_spec(table)
    )


def assign_ids(
    spark: SparkSession, data_dir: str, *, table: str = CUSTOMERS.name
) -> DataFrame:
    """Assign increasing IDs to records without one, starting above all stored and incoming IDs."""
    data = RetailData.read(spark, data_dir)
    return records.with_new_ids(
        data.import_records, data.table(table), get_table_spec(table)
    )


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts whose total does not match their lines.

    Customer reports use totals and group reports use lines, so these explain any discrepancy.
    """
    return audits.find_unreconciled_receipts(RetailData.read(spark, data_dir))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products sold without a valid price at that store; these distort margins and offers."""
    return audits.find_mispriced_sales(RetailData.read(spark, data_dir))
