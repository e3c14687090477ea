"""Line deduplication with content-defined chunking, using DataFrame functions only.

A line that occurs once in the corpus cannot be in a duplicate chunk, so only runs of repeated lines
are chunked (frequency-based chunking: Lu, Jin and Du, 2010). Within a run, a chunk starts at each
local minimum of a rolling hash over the line hashes. Boundaries depend on a few neighbouring lines
and not on their position, so a passage is split the same way wherever it occurs. Hashes only
determine the boundaries: chunks are compared byte for byte.

A chunk at the edge of a passage may include an adjacent repeated line, such as a footer, and then
match no other chunk. A second pass therefore compares the remaining text as passages that may cross
chunk boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.columns import (
    wrap_row_struct,
    count_below,
    let,
    prefix_scan,
    unwrap_row_struct,
)
from tillwise.skew.keyed import join_aggregate
from tillwise.sources.scratch import materialize

# Upper bound on the length of a Spark array.
MAX_LINES = 2**31 - 1


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting lines into chunks and selecting the chunks eligible for removal.

    The rolling hash covers ``window`` lines, and a chunk has at most ``max_lines``. A chunk is
    eligible if it has at least two non-blank lines and ``min_bytes`` in total, or if it is a
    passage: whole lines with more than ``passage_words`` words. A single line, often a paragraph,
    can be a passage.
    """

    window: int = 2
    max_lines: int = 32
    min_bytes: int = 16
    passage_words: int = 50

    def __post_init__(self) -> None:
        if not 2 <= self.window < 64 or self.max_lines < 2:
            raise ValueError("the window takes 2 to 63 lines, and a chunk at least 2")


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+"))


def _filter_repeated_hashes(hashes: DataFrame, position_col: str) -> DataFrame:
    """Keep the rows whose ``hash`` also occurs in another ``document`` or at another position."""
    hashes = materialize(hashes)
    location = F.xxhash64("document", position_col)
    flags = hashes.groupBy("hash").agg(
        (F.min(location) != F.max(location)).alias("repeated")
    )
    return join_aggregate(
        hashes, flags.filter("repeated").select("hash"), ["hash"], "left_semi"
    )


def _find_repeated_lines(df: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the ``document``, ``position`` and ``hash`` of each line with a repeated hash.

    A line is ``long`` if it has enough bytes to be a passage on its own.
    """
    lines = df.select(
        "document", F.posexplode(_split_lines("row.text")).alias("position", "line")
    )
    is_long = F.octet_length("line") > 2 * config.passage_words
    hashed = lines.withColumns({"hash": F.xxhash64("line"), "long": is_long})
    return _filter_repeated_hashes(hashed.drop("line"), "position")


def _build_chunks(lines: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return each chunk's ``document``, ``first`` line and exclusive ``end``.

    Isolated short lines are skipped.
    """
    position = F.col("position")
    document_window = Window.partitionBy("document").orderBy("position")
    run_window = Window.partitionBy("document", "run").orderBy("position")

    def rotate_hash(lag: int) -> Column:
        lagged_hash = F.lag("hash", lag).over(run_window)
        return F.shiftleft(lagged_hash, lag).bitwiseOR(
            F.shiftrightunsigned(lagged_hash, 64 - lag)
        )

    rolling = F.col("rolling")
    is_local_min = (rolling < F.lag(rolling).over(run_window)) & (
        rolling < F.lead(rolling).over(run_window)
    )
    is_chunk_start = is_local_min | F.lag(position).over(run_window).isNull()
    last_start = F.max(F.when(is_chunk_start, position)).over(run_window)
    return (
        lines.repartition("document")
        .withColumn("run", position - F.dense_rank().over(document_window))
        .distinct()
        .withColumn(
            "rolling",
            reduce(
                lambda a, b: a.bitwiseXOR(b), map(rotate_hash, range(config.window))
            ),
        )
        .withColumn("first", position - (position - last_start) % config.max_lines)
        .withColumn(
            "wanted", F.col("long") | F.lag(position).over(run_window).isNotNull()
        )
        .groupBy("document", "first")
        .agg((F.max(position) + 1).alias("end"), F.max("wanted").alias("wanted"))
        .filter("wanted")
    )


def _group_chunks_by_document(chunks: DataFrame) -> DataFrame:
    """Collect each document's ``chunks`` into a sorted array, trimming any overlaps."""

    def remove_overlaps(ordered: Column) -> Column:
        def trim_start(chunk: Column, prev_end: Column) -> Column:
            return chunk.withField("first", F.greatest(chunk["first"], prev_end))

        prev_ends = prefix_scan(
            F.array_prepend(ordered["end"], 0), lambda a, b: F.greatest(a, b)
        )
        return F.filter(
            F.zip_with(ordered, prev_ends, trim_start), lambda c: c["first"] < c["end"]
        )

    sorted_chunks = F.sort_array(F.collect_list(F.struct("first", "end")))
    return chunks.groupBy("document").agg(
        let(sorted_chunks, remove_overlaps).alias("chunks")
    )


def _with_chunks(df: DataFrame, chunks: DataFrame, how: str) -> DataFrame:
    return join_aggregate(df.drop("chunks"), chunks, ["document"], how)


def _slice_lines(lines: Column, first: Column, end: Column) -> Column:
    return F.slice(lines, first + 1, end - first)


def _extract_chunk_contents(df: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the chunks eligible for removal, each with its ``content``."""

    def slice_chunks(lines: Column) -> Column:
        def with_lines(chunk: Column) -> Column:
            return chunk.withField(
                "lines", _slice_lines(lines, chunk["first"], chunk["end"])
            )

        return F.transform("chunks", with_lines)

    content = F.col("content")
    non_blank_count = F.size(F.filter("lines", lambda line: line.rlike(r"\S")))
    meets_min_size = (non_blank_count >= 2) & (
        F.octet_length(content) >= config.min_bytes
    )
    is_eligible = meets_min_size | (_word_count(content) > config.passage_words)
    return (
        df.select("document", F.inline(let(_split_lines("row.text"), slice_chunks)))
        .withColumn("content", F.array_join("lines", "\n"))
        .filter(is_eligible)
        .select("document", "first", "end", content.cast("binary"))
    )


def _find_duplicate_chunks(contents: DataFrame) -> DataFrame:
    """Return exact duplicates of earlier chunks, with the original's document as ``source``."""
    location = F.struct("document", "first")
    originals = contents.groupBy("content").agg(F.min(location).alias("original"))
    return (
        join_aggregate(contents, originals, ["content"])
        .filter(location != F.col("original"))
        .select("document", "first", "end", F.col("original.document").alias("source"))
        .distinct()
    )


def _build_passages(lines: Column, config: ChunkingConfig) -> Column:
    """Return the shortest passage starting at each non-blank line of a chunk, with its ``hash``."""

    def find_passages(word_offsets: Column) -> Column:
        def find_end(first: Column) -> Column:
            target_offset = word_offsets[first] + config.passage_words + 1
            return count_below(word_offsets, target_offset, MAX_LINES)

        def to_passage(first: Column, end: Column) -> Column:
            passage_hash = F.xxhash64(_slice_lines(lines, first, end)).alias("hash")
            passage = F.struct(first.alias("first"), end.alias("end"), passage_hash)
            return F.when(end <= F.size(lines), passage)

        indices = F.flatten(
            F.transform("chunks", lambda c: F.sequence(c["first"], c["end"] - 1))
        )
        starts = F.filter(indices, lambda i: word_offsets[i + 1] > word_offsets[i])
        passages = F.transform(
            starts, lambda i: let(find_end(i), lambda end: to_passage(i, end))
        )
        return F.array_compact(passages)

    word_counts = F.array_prepend(F.transform(lines, _word_count), 0)
    return let(prefix_scan(word_counts, lambda a, b: a + b), find_passages)


def _find_remaining_passages(
    df: DataFrame, removed: DataFrame, config: ChunkingConfig
) -> DataFrame:
    """Return, as each document's ``chunks``, its repeated passages not fully in ``removed``.

    Passages overlap, so they are filtered by hash first and only the candidates' bytes are read.
    """

    def build_mask(prev_end: Column, chunk: Column) -> Column:
        retained = F.array_repeat(
            F.lit(True), chunk["first"] - F.coalesce(prev_end, F.lit(0))
        )
        return F.concat(
            retained, F.array_repeat(F.lit(False), chunk["end"] - chunk["first"])
        )

    def apply_mask(keep_mask: Column) -> Column:
        def has_retained_line(passage: Column) -> Column:
            passage_mask = _slice_lines(keep_mask, passage["first"], passage["end"])
            return (passage["end"] > F.size(keep_mask)) | F.array_contains(
                passage_mask, True
            )

        return F.filter(
            "passages", lambda passage: keep_mask.isNull() | has_retained_line(passage)
        )

    passages = let(
        _split_lines("row.text"), lambda lines: _build_passages(lines, config)
    )
    hashed = df.select("document", passages.alias("passages"))
    keep_mask = F.flatten(
        F.transform("chunks", lambda c, i: build_mask(F.get("chunks", i - 1)["end"], c))
    )
    joined = _with_chunks(hashed, _group_chunks_by_document(removed), "left")
    repeated = _filter_repeated_hashes(
        joined.select("document", F.inline(let(keep_mask, apply_mask))), "first"
    )
    return repeated.groupBy("document").agg(
        F.collect_set(F.struct("first", "end")).alias("chunks")
    )


def _without_chunks(lines: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), "chunks.end")
    ends = F.concat("chunks.first", F.array(F.size(lines)))
    retained_slices = F.zip_with(
        starts, ends, lambda first, end: _slice_lines(lines, first, end)
    )
    return F.array_join(F.flatten(retained_slices), "\n")


def _deduplicate_documents(documents: DataFrame, config: ChunkingConfig) -> DataFrame:
    is_null_id = F.isnull("doc_id").alias("unnamed")
    text_hash = F.xxhash64("text").alias("version")
    df = wrap_row_struct(documents, document=F.struct(is_null_id, "doc_id", text_hash))
    chunks = _group_chunks_by_document(
        _build_chunks(_find_repeated_lines(df, config), config)
    )
    df = materialize(_with_chunks(df, chunks, "left"))
    # Only documents with a repeated line are shuffled again.
    has_no_chunks = F.col("chunks").isNull()
    candidates = df.filter(~has_no_chunks)
    duplicates = materialize(
        _find_duplicate_chunks(_extract_chunk_contents(candidates, config))
    )
    passages = materialize(_find_remaining_passages(candidates, duplicates, config))
    contents = _extract_chunk_contents(
        _with_chunks(candidates, passages, "inner"), config
    )
    duplicates = duplicates.union(_find_duplicate_chunks(contents))
    candidates = _with_chunks(candidates, _group_chunks_by_document(duplicates), "left")
    chunks = F.coalesce("chunks", F.array())
    return candidates.unionByName(df.filter(has_no_chunks)).withColumns(
        {
            "text": F.when(has_no_chunks, F.col("row.text")).otherwise(
                let(_split_lines("row.text"), _without_chunks)
            ),
            "removed_chunks": F.size(chunks),
            "removed_lines": F.aggregate(
                chunks, F.lit(0), lambda n, c: n + c["end"] - c["first"]
            ),
        }
    )


def remove_repeated_chunks(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from ``text``, adding ``removed_chunks`` and ``removed_lines``.

    Among byte-identical chunks, within or across documents, the first is kept: ordered by
    ``doc_id`` (nulls last), then text hash, then position. The same rule then applies to passages
    with at least one remaining line, regardless of chunk boundaries. No passage is kept twice, and
    a line is removed only if it also occurs earlier. All other lines keep their order and bytes.
    Lines are delimited by line feeds.

    Every row is returned, and texts are processed in full, however long. Null and empty texts are
    unchanged, and a text made up entirely of duplicates becomes empty. Rows with the same id and
    text are treated as one document and get the same result.
    """
    df = _deduplicate_documents(documents, config)
    return unwrap_row_struct(df, "text", "removed_chunks", "removed_lines")


def drop_repeated_chunks(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Like :func:`remove_repeated_chunks`, but add no columns and drop rows that become blank."""
    df = _deduplicate_documents(documents, config)
    return unwrap_row_struct(
        df.filter((F.col("removed_chunks") == 0) | F.col("text").rlike(r"\S")), "text"
    )
