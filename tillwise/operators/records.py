"""Parse and validate raw text records into typed rows.

The input follows the ``import_records`` schema: one row per record of a source file. Records are
parsed in their existing partitions, so one large file costs no more than many small ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import fields
from tillwise.functions.contacts import contact_format_violations
from tillwise.functions.fields import DELIMITERS
from tillwise.functions.times import round_to_second
from tillwise.schema import CUSTOMERS, ID, LOADABLE_TABLES, RECEIPTS, TableSpec
from tillwise.skew import sliced_window
from tillwise.skew.keyed import join_aggregate, with_match_flag, union_by_name
from tillwise.skew.sliced_window import SlicedWindow
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize

HEADER_LINE = 1
KEYED_TABLES = [spec for spec in LOADABLE_TABLES if spec.key]
RECORD_COLUMNS = ["record_id", "file_name", "target_table", "line_no", "record_text"]

# Record-level fault codes, which have no column name prefix.
_ENCODING = ":encoding"
_QUOTING = ":quoting"
_FIELD_COUNT = ":field_count"


def filter_by_target_table(
    records: DataFrame,
    specs: Sequence[TableSpec],
    delimiters: Sequence[str] = DELIMITERS,
) -> DataFrame:
    """Return records that target one of the given tables and use one of the given delimiters."""
    return records.filter(
        F.col("target_table").isin(*[spec.name for spec in specs])
        & F.col("field_delimiter").isin(*delimiters)
    )


def is_data_record() -> Column:
    """Match non-header records. A file's first record is always treated as its header."""
    return F.col("line_no") != HEADER_LINE


def _split(records: DataFrame, spec: TableSpec, delimiters: Sequence[str]) -> DataFrame:
    field_array = fields.split_record(
        F.col("record_text"), F.col("field_delimiter"), delimiters
    )
    data_records = filter_by_target_table(records, [spec], delimiters).filter(
        is_data_record()
    )
    return data_records.withColumn("fields", field_array).drop(
        "field_delimiter", "arrived_at"
    )


def _cast_fields(split_df: DataFrame, spec: TableSpec) -> DataFrame:
    text_cols, typed_cols, column_faults = {}, {}, []
    for position, (name, data_type) in enumerate(spec.columns.items()):
        text = F.col(f"{name}_text")
        text_cols[f"{name}_text"] = fields.unquote(F.get("fields", position))
        typed_cols[name] = fields.parse_value(text, data_type)
        missing_fault = None if name in spec.optional else f"{name}:missing"
        column_faults.append(
            F.when(text.isNull(), missing_fault).when(
                F.col(name).isNull(), f"{name}:invalid"
            )
        )
    faults = (
        F.when(~F.is_valid_utf8("record_text"), _ENCODING)
        .when(F.col("fields").isNull(), _QUOTING)
        .when(F.size("fields") != len(spec.columns), _FIELD_COUNT)
        .otherwise(F.concat_ws(" ", *column_faults))
    )
    # The generator stops Spark from inlining the parse expressions into every downstream filter.
    parsed = F.inline(F.array(F.struct(*spec.columns, faults.alias("faults"))))
    typed_df = (
        split_df.withColumns(text_cols)
        .withColumns(typed_cols)
        .select(*split_df.columns, parsed)
    )
    return typed_df.drop("fields")


def _to_stored_precision(typed_df: DataFrame, spec: TableSpec) -> DataFrame:
    if spec is not RECEIPTS:
        return typed_df
    return typed_df.withColumn(
        "transaction_datetime", round_to_second(F.col("transaction_datetime"))
    )


def parse_records(
    records: DataFrame, spec: TableSpec, delimiters: Sequence[str] = DELIMITERS
) -> DataFrame:
    """Parse one table's data records into typed columns by position, and add ``faults``.

    ``faults`` is empty for a well-formed record. Otherwise it is ``:encoding``, ``:quoting`` or
    ``:field_count``, or lists the failing columns as ``<column>:missing`` and ``<column>:invalid``.
    """
    return _to_stored_precision(
        _cast_fields(_split(records, spec, delimiters), spec), spec
    )


def is_well_formed() -> Column:
    return F.col("faults") == ""


def _has_all_fields() -> Column:
    return ~F.col("faults").isin(_ENCODING, _QUOTING, _FIELD_COUNT)


def find_value_faults(records: DataFrame) -> DataFrame:
    """Return one row per fault found by :func:`parse_records`, across all loadable tables."""
    parsed = union_by_name(
        parse_records(records, spec).select("record_id", "target_table", "faults")
        for spec in LOADABLE_TABLES
    )
    return (
        parsed.filter(~is_well_formed())
        .withColumn("fault", F.explode(F.split("faults", " ")))
        .select(
            "record_id",
            "target_table",
            F.substring_index("fault", ":", 1).alias("column_name"),
            F.substring_index("fault", ":", -1).alias("rule_name"),
        )
    )


def find_contact_faults(records: DataFrame, *, strict_email: bool = False) -> DataFrame:
    """Return one row per incoming name, surname, email or phone that fails format validation."""
    violations = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(is_invalid, F.col(name)).alias("bad_value"),
        )
        for name, is_invalid in contact_format_violations(
            strict_email=strict_email
        ).items()
    ]
    complete_records = parse_records(records, CUSTOMERS).filter(_has_all_fields())
    return complete_records.select("record_id", F.inline(F.array(*violations))).dropna()


def find_duplicate_keys(
    parsed_by_table: Mapping[str, DataFrame], data: RetailData
) -> DataFrame:
    """Find well-formed records whose key is already ``stored`` or ``repeated`` from an earlier one.

    ``parsed_by_table`` maps the name of each keyed table to its parsed records.
    """
    key_columns = ["table_number", "first_id", "second_id"]

    def normalize_key(spec: TableSpec) -> list[Column]:
        parts = [
            F.lit(KEYED_TABLES.index(spec)),
            *map(F.col, spec.key),
            F.lit(None).cast(ID),
        ]
        return [part.alias(name) for part, name in zip(parts, key_columns)]

    stored_keys = union_by_name(
        data.table(spec.name).select(*normalize_key(spec)) for spec in KEYED_TABLES
    )
    incoming_keys = union_by_name(
        parsed_by_table[spec.name]
        .filter(is_well_formed())
        .select("record_id", *normalize_key(spec))
        for spec in KEYED_TABLES
    )
    key_stats = incoming_keys.groupBy(*key_columns).agg(
        F.min("record_id").alias("first_record_id"), F.count("*").alias("claims")
    )
    flagged_keys = with_match_flag(key_stats, stored_keys, "is_stored")
    return (
        join_aggregate(
            incoming_keys, flagged_keys.filter("is_stored OR claims > 1"), key_columns
        )
        .filter("is_stored OR record_id > first_record_id")
        .select(
            "record_id",
            F.lit([spec.name for spec in KEYED_TABLES])[F.col("table_number")].alias(
                "target_table"
            ),
            F.when(F.col("is_stored"), "stored")
            .otherwise("repeated")
            .alias("rule_name"),
            F.concat_ws(":", "first_id", "second_id").alias("key_value"),
            "first_record_id",
        )
    )


def parse_with_defaults(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a table's well-formed records after defaulting omitted trailing amounts to 0."""
    field_count = F.size("fields")
    defaults = F.lit(
        ["0" if name in spec.zero_by_default else "" for name in spec.columns]
    )
    padded_fields = F.concat(
        "fields", F.slice(defaults, field_count + 1, len(spec.columns))
    )
    split_df = _split(records, spec, DELIMITERS).withColumns(
        {
            "defaulted_fields": (len(spec.columns) - field_count).cast("long"),
            "fields": F.when(F.col("fields").isNotNull(), padded_fields),
        }
    )
    return _to_stored_precision(_cast_fields(split_df, spec), spec).filter(
        is_well_formed()
    )


def with_defaults(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the typed columns and ``defaulted_fields`` count from :func:`parse_with_defaults`."""
    return parse_with_defaults(records, spec).select(
        "record_id", *spec.columns, "defaulted_fields"
    )


def lacks_id(spec: TableSpec) -> Column:
    """Match parsed records that have the expected field count but an empty id."""
    return F.col("faults").startswith(f"{spec.key[0]}:missing")


def with_new_ids(records: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each record's id, assigning new sequential ids in arrival order where missing."""
    if len(spec.key) != 1:
        raise ValueError(f"{spec.name} has no single id column")
    (key,) = spec.key
    is_usable = _has_all_fields() & ~F.col("faults").startswith(f"{key}:invalid")
    ids = materialize(
        parse_records(records, spec).filter(is_usable).select("record_id", key)
    )
    max_id = ids.select(key).union(stored.select(key)).agg(F.max(key)).first()[0]
    missing_id_rows = ids.filter(F.col(key).isNull())
    numbered = SlicedWindow.fit(missing_id_rows, [], ["record_id"]).apply(
        missing_id_rows, place=sliced_window.row_number()
    )
    new_id = F.lit(max(max_id or 0, 0)).cast(ID) + F.col("place")
    return union_by_name(
        [
            ids.dropna().withColumn("assigned", F.lit(False)),
            numbered.select(
                "record_id", new_id.alias(key), F.lit(True).alias("assigned")
            ),
        ]
    )
