"""Read delivered CSV/TSV files as raw records and export tables losslessly to delimited text."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions import fields
from tillwise.schema import IMPORT_RECORDS, LOADABLE_TABLES, TEXT, TIME, TableSpec
from tillwise.skew import sliced_window
from tillwise.skew.keyed import join_aggregate
from tillwise.skew.sliced_window import SlicedWindow
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import (
    FULL,
    VersionedFolder,
    create_writer_with_success_marker,
)

# Files with quoted line breaks are not splittable, so exports cap the rows per file.
MAX_EXPORT_FILE_ROWS = 2_000_000

# Delivered file names start with the table name and may end in a compression extension.
_DELIVERY_FILE_PATTERN = rf"^({'|'.join(spec.name for spec in LOADABLE_TABLES)}).*\.([ct]sv)(\.(gz|bz2|deflate|lz4|snappy))?$"
_CSV_OPTIONS = {
    "header": True,
    "escape": fields.QUOTE,
    "lineSep": "\n",
    "encoding": "UTF-8",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _read_numbered_lines(
    spark: SparkSession, path: str, name_pattern: str = ""
) -> DataFrame:
    """Read lines under ``path`` with a per-file line number and a global id, oldest file first.

    Spark splits large files into blocks and reads them in parallel. Lines are numbered within each
    block, then offset by the cumulative line count over the blocks.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines = materialize(
        text_df.filter(F.col("_metadata.file_name").rlike(name_pattern)).select(
            F.col("_metadata.file_modification_time").cast(TIME).alias("arrived_at"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("record_text"),
        )
    )
    line_total = F.sum("lines")
    block_offsets = (
        lines.groupBy("arrived_at", "file_name", "block")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_name",
            "block",
            "last_serial",
            line_total.over(Window.partitionBy("file_name").orderBy("block")).alias(
                "last_line"
            ),
            line_total.over(Window.orderBy("arrived_at", "file_name", "block")).alias(
                "last_id"
            ),
        )
    )
    offset_from_end = F.col("last_serial") - F.col("serial")
    return join_aggregate(lines, block_offsets, ["file_name", "block"]).select(
        (F.col("last_id") - offset_from_end).alias("record_id"),
        (F.col("last_line") - offset_from_end).alias("line_no"),
        "file_name",
        "arrived_at",
        "record_text",
    )


def _strip_carriage_return() -> Column:
    text = F.col("record_text")
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _find_multiline_spans(markers: DataFrame) -> DataFrame:
    """Return the first and last line ids of each multiline record.

    The parser is either inside or outside a quoted field. Each line in ``markers`` sets that state,
    or toggles it if the line could both open and close a record. The state before a line therefore
    follows from the last line that set it and the number of toggles since. An invalid continuation
    aborts the open record, leaving its first line as a malformed record, and is itself parsed as
    the start of a new one.
    """
    opens = F.col("opens")
    closes = F.col("closes")
    in_quotes = F.col("inside")
    toggle = (opens & closes).cast("int")
    base_state = F.when(toggle == 0, opens.cast("int") + F.col("flips"))
    starts_record = opens & (~in_quotes | ~(closes | F.col("continues")))
    file_window = SlicedWindow.fit(markers, ["file_name"], ["record_id"])
    markers = materialize(
        file_window.apply(markers, flips=sliced_window.running_sum(toggle))
    )
    markers = file_window.apply(
        markers, setting=sliced_window.previous_value(base_state)
    )
    parity = (F.coalesce("setting", F.lit(0)) + F.col("flips") - toggle) % 2
    markers = materialize(markers.withColumn("inside", parity == 1))
    opening_id = sliced_window.previous_value(F.when(starts_record, F.col("record_id")))
    closing_lines = file_window.apply(markers, opening_id=opening_id).filter(
        in_quotes & closes
    )
    return closing_lines.select("opening_id", F.col("record_id").alias("closing_id"))


def _merge_multiline_spans(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Concatenate the lines of each span into one record, leaving other lines unchanged."""
    line_ids = F.explode(F.sequence("opening_id", "closing_id")).alias("record_id")
    span_line_ids = materialize(spans.select("opening_id", line_ids))
    sorted_lines = F.sort_array(F.collect_list(F.struct("record_id", "record_text")))
    merged_records = (
        lines.join(span_line_ids, "record_id")
        .groupBy(
            "opening_id", "file_name", "target_table", "field_delimiter", "arrived_at"
        )
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines["record_text"], "\n").alias("record_text"),
        )
        .withColumnRenamed("opening_id", "record_id")
    )
    return lines.join(span_line_ids, "record_id", "left_anti").unionByName(
        merged_records
    )


def _assemble_records(
    lines: DataFrame, specs: Sequence[TableSpec], delimiters: Sequence[str]
) -> DataFrame:
    """Assemble lines into records. Only tables with a text column can have multiline records."""
    text_tables = [spec.name for spec in specs if TEXT in spec.columns.values()]
    if text_tables:
        quoted_lines = lines.filter(F.col("record_text").contains(fields.QUOTE))
        quote_flags = fields.classify_line_quoting(
            _strip_carriage_return(), F.col("field_delimiter"), delimiters
        )
        markers = quoted_lines.filter(
            F.col("target_table").isin(*text_tables)
        ).withColumns(quote_flags)
        markers = markers.filter("opens OR NOT continues")
        markers = materialize(markers.select("file_name", "record_id", *quote_flags))
        if not markers.filter("opens").isEmpty():
            lines = _merge_multiline_spans(lines, _find_multiline_spans(markers))
    return lines.withColumn("record_text", _strip_carriage_return()).select(
        *IMPORT_RECORDS.columns
    )


def read_records(
    spark: SparkSession, spec: TableSpec, path: str, delimiter: str
) -> DataFrame:
    """Read a table's UTF-8 files under ``path`` as raw records in the ``import_records`` schema.

    ``line_no`` is the line of the file that a record starts on. If ``path`` points to an export,
    only its latest committed version is read.
    """
    fields.check_delimiter(delimiter)
    if VersionedFolder(spark, path).is_versioned():
        path = get_latest_export_folder(spark, path)
    lines = _read_numbered_lines(spark, path).withColumns(
        {"target_table": F.lit(spec.name), "field_delimiter": F.lit(delimiter)}
    )
    return _assemble_records(lines, [spec], [delimiter])


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read all ``<table>*.csv`` and ``.tsv`` files under ``path``, like :func:`read_records`.

    Files may be compressed, e.g. ``skus.csv.gz``.
    """
    basename = F.substring_index("file_name", "/", -1)
    table, extension = (
        F.regexp_extract(basename, _DELIVERY_FILE_PATTERN, group) for group in (1, 2)
    )
    lines = _read_numbered_lines(spark, path, _DELIVERY_FILE_PATTERN).withColumns(
        {
            "target_table": table,
            "field_delimiter": F.when(extension == "csv", ",").otherwise("\t"),
        }
    )
    return _assemble_records(lines, LOADABLE_TABLES, fields.DELIMITERS)


def passed_over(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of each file under ``path`` that :func:`read_delivery` skips."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    skipped_files = files.filter(
        ~F.col("_metadata.file_name").rlike(_DELIVERY_FILE_PATTERN)
    )
    return skipped_files.select(F.col("path").alias("file_name"))


def write_export(df: DataFrame, spec: TableSpec, path: str, delimiter: str) -> str:
    """Export a table as delimited files with headers and return their folder under ``path``.

    The new version supersedes earlier exports at ``path`` once it is committed; an interrupted
    export never does. Nulls are written as empty fields and empty strings as quoted empty fields.
    """
    fields.check_delimiter(delimiter)
    folder = VersionedFolder(df.sparkSession, path).next_version(FULL).path
    formatted_cols = [
        fields.format_value(F.col(name), dtype).alias(name)
        for name, dtype in spec.columns.items()
    ]
    create_writer_with_success_marker(df.select(*formatted_cols)).option(
        "maxRecordsPerFile", MAX_EXPORT_FILE_ROWS
    ).csv(
        folder,
        sep=delimiter,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )
    return folder


def get_latest_export_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest committed export at ``path``."""
    committed_versions = VersionedFolder(spark, path).current()
    if not committed_versions:
        raise FileNotFoundError(f"no finished export at {path}")
    return committed_versions[-1].path


def read_export(
    spark: SparkSession, spec: TableSpec, path: str, delimiter: str
) -> DataFrame:
    """Read the latest committed export with the table's schema, failing on any malformed row."""
    return spark.read.option("timestampNTZFormat", _TIMESTAMP_FORMAT).csv(
        get_latest_export_folder(spark, path),
        schema=spec.schema,
        sep=delimiter,
        mode="FAILFAST",
        multiLine=TEXT in spec.columns.values(),
        # Use a null marker that matches no real value, so only unquoted empty fields read as null.
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )
