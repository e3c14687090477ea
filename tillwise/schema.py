"""Table schemas: columns, data types, primary keys and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
AMOUNT = DecimalType(18, 13)
TIME = TimestampNTZType()

# Labels for the three customer metrics, ordered from best to worst.
CHECK_LABELS = ("High", "Medium", "Low")
FREQUENCY_LABELS = ("Often", "Occasionally", "Rarely")
CHURN_LABELS = ("Low", "Medium", "High")


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, in file order, and its constraints.

    ``parents`` maps each foreign key column to the table it references by the same column name.
    ``zero_by_default`` lists the amount columns that default to 0 when missing from a record.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    zero_by_default: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, dtype, name in self.optional)
                for name, dtype in self.columns.items()
            ]
        )


SKU_GROUPS = TableSpec(
    "sku_groups", {"group_id": ID, "group_name": TEXT}, key=("group_id",)
)

CUSTOMERS = TableSpec(
    "customers",
    {
        "customer_id": ID,
        "customer_name": TEXT,
        "customer_surname": TEXT,
        "customer_primary_email": TEXT,
        "customer_primary_phone": TEXT,
    },
    key=("customer_id",),
    optional=(
        "customer_name",
        "customer_surname",
        "customer_primary_email",
        "customer_primary_phone",
    ),
)

SKUS = TableSpec(
    "skus",
    {"sku_id": ID, "sku_name": TEXT, "group_id": ID},
    key=("sku_id",),
    parents={"group_id": "sku_groups"},
)

CARDS = TableSpec(
    "cards",
    {"customer_card_id": ID, "customer_id": ID},
    key=("customer_card_id",),
    parents={"customer_id": "customers"},
)

STORE_PRICES = TableSpec(
    "store_prices",
    {
        "transaction_store_id": ID,
        "sku_id": ID,
        "sku_purchase_price": AMOUNT,
        "sku_retail_price": AMOUNT,
    },
    key=("transaction_store_id", "sku_id"),
    parents={"sku_id": "skus"},
    zero_by_default=("sku_retail_price",),
)

ANALYSIS_DATE = TableSpec("analysis_date", {"analysis_formation": TIME})

# There is no store dimension table, so store IDs are validated against store_prices.
RECEIPTS = TableSpec(
    "receipts",
    {
        "transaction_id": ID,
        "customer_card_id": ID,
        "transaction_summ": AMOUNT,
        "transaction_datetime": TIME,
        "transaction_store_id": ID,
    },
    key=("transaction_id",),
    optional=("transaction_datetime",),
    parents={"customer_card_id": "cards", "transaction_store_id": "store_prices"},
    zero_by_default=("transaction_summ",),
)

RECEIPT_LINES = TableSpec(
    "receipt_lines",
    {
        "transaction_id": ID,
        "sku_id": ID,
        "sku_amount": AMOUNT,
        "sku_summ": AMOUNT,
        "sku_summ_paid": AMOUNT,
        "sku_discount": AMOUNT,
    },
    parents={"transaction_id": "receipts", "sku_id": "skus"},
    zero_by_default=("sku_amount", "sku_summ", "sku_summ_paid", "sku_discount"),
)

SEGMENTS = TableSpec(
    "segments",
    {
        "segment_id": ID,
        "average_check": TEXT,
        "frequency_of_purchases": TEXT,
        "churn_probability": TEXT,
    },
    key=("segment_id",),
)

IMPORT_RECORDS = TableSpec(
    "import_records",
    {
        "record_id": ID,
        "file_name": TEXT,
        "target_table": TEXT,
        "field_delimiter": TEXT,
        "line_no": ID,
        "record_text": TEXT,
        "arrived_at": TIME,
    },
    key=("record_id",),
)

RECEIPT_CHANGES = TableSpec(
    "receipt_changes",
    {"change_id": ID, "change_kind": TEXT, **RECEIPTS.columns, "changed_at": TIME},
    optional=(
        "customer_card_id",
        "transaction_summ",
        "transaction_datetime",
        "transaction_store_id",
    ),
)

PRICE_CHANGES = TableSpec(
    "price_changes",
    {"change_id": ID, **STORE_PRICES.columns, "valid_from": TIME},
    optional=("sku_purchase_price", "sku_retail_price", "valid_from"),
)

OFFER_LOG = TableSpec(
    "offer_log",
    {
        "offer_id": ID,
        "campaign_id": ID,
        "customer_id": ID,
        "group_id": ID,
        "offer_discount_depth": DoubleType(),
        "sent_at": TIME,
        "held_back": BooleanType(),
    },
    optional=("sent_at",),
)

# Tables loadable from input files, in dependency order: foreign keys only reference earlier stages.
LOAD_STAGES = (
    (SKU_GROUPS, CUSTOMERS, ANALYSIS_DATE),
    (SKUS, CARDS),
    (STORE_PRICES,),
    (RECEIPTS,),
    (RECEIPT_LINES,),
)
LOADABLE_TABLES = tuple(spec for stage in LOAD_STAGES for spec in stage)

TABLES = {
    spec.name: spec
    for spec in (
        *LOADABLE_TABLES,
        SEGMENTS,
        IMPORT_RECORDS,
        RECEIPT_CHANGES,
        PRICE_CHANGES,
        OFFER_LOG,
    )
}


def get_table_spec(name: str) -> TableSpec:
    """Return the spec for the named table, or raise ``ValueError`` if it is unknown."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {', '.join(TABLES)}")
    return TABLES[name]
