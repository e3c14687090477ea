"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Pieces of equal length are interchangeable, so best-fit decreasing can run on their counts (Krell
et al., 2021). The plan's size then depends only on the capacity. Each piece is assigned a slot by
its rank among the pieces of the same length.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import binary_array, concat_ranges, text_slices
from tillwise.llm.columns import constant, row_hash, unwrap_row_struct
from tillwise.llm.lots import with_random_keys
from tillwise.llm.ranks import rank_within
from tillwise.llm.tokenizing import DocumentEncoder
from tillwise.llm.word_cache import SharedVocabulary
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_single_row_df

CAPACITY = 4096


class SlotRange(NamedTuple):
    """Slots for the pieces of one length with ranks from ``first_rank`` to exclusive ``end_rank``.

    The pieces fill consecutive sequences, ``per_sequence`` each, contiguous from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan best-fit decreasing bin packing for ``histogram[length]`` pieces of each length.

    Sequences with the same layout form one group: (free space, first sequence id, count). Each
    length adds at most three groups, so neither the runtime nor the plan grows with the counts.
    """
    plan: list[SlotRange] = []
    groups: list[tuple[int, int, int]] = []
    num_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_fit = bisect_left(groups, (length,))
            if best_fit < len(groups):
                free, first, size = groups.pop(best_fit)
            else:
                free = capacity
                first = num_sequences
                size = -(-(count - rank) // (capacity // length))
                num_sequences += size
            per_seq = min(free // length, count - rank)
            used = min(size, (count - rank) // per_seq)
            plan.append(
                SlotRange(
                    length, rank, rank + used * per_seq, first, per_seq, capacity - free
                )
            )
            rank += used * per_seq
            if free > per_seq * length:
                insort(groups, (free - per_seq * length, first, used))
            if used < size:
                insort(groups, (free, first + used, size - used))
    return plan


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = CAPACITY,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``capacity`` ids.

    Output rows have ``doc_id``, ``piece`` (from 0), ``start`` (token offset in the document),
    ``length`` and ``ids``, as little-endian unsigned integers of ``id_bytes`` bytes. All pieces but
    a document's last are full. A null or empty text yields only the end id. Every row is tokenized,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    if capacity < 1 or id_bytes not in (2, 4):
        raise ValueError("the capacity must be positive, and an id takes 2 or 4 bytes")
    vocabulary = SharedVocabulary(
        documents.sparkSession, tokenizer_path, DocumentEncoder
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in text_slices(batch["text"])
        ):
            ids, bounds = vocabulary.get().encode(rows["text"], end_id)
            if int(ids.max()) >> 8 * id_bytes:
                raise ValueError(f"id {ids.max()} doesn't fit in {id_bytes} bytes")
            counts = -(-np.diff(bounds) // capacity)
            row_indices = np.repeat(np.arange(len(rows)), counts)
            pieces = concat_ranges(0, counts)
            piece_bounds = np.append(bounds[row_indices] + pieces * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    "piece": pieces.astype(np.int32),
                    "start": pieces * capacity,
                    "length": np.diff(piece_bounds),
                    "ids": binary_array(ids.astype(f"<u{id_bytes}"), piece_bounds),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Only the ``length`` column is required. Pieces of equal length, including duplicate rows, are
    ranked across many tasks by random key, so the result doesn't depend on the partitioning. A
    piece whose length is null, not positive or above ``capacity`` cannot be packed and gets nulls.
    """
    raw_length = F.col("row.length").cast("long")
    length = F.col("length")
    df = with_random_keys(materialize(pieces), row_hash(F.struct("*")))
    df = df.withColumn(
        "length", F.when(raw_length.between(1, capacity), raw_length).otherwise(0)
    )
    histogram = dict(df.groupBy("length").count().collect())
    # Rank the n pieces of each length in sqrt(n) buckets to bound both bucket size and count.
    bucket_counts = [
        1 + math.isqrt(histogram.get(size, 0)) for size in range(capacity + 1)
    ]
    bucket = F.pmod(
        "lot",
        F.get(constant(bucket_counts, "array<bigint>"), F.col("length").cast("int")),
    )
    ranked = rank_within(df.withColumn("bucket", bucket), "length", ["lot"])

    histogram.pop(0, None)
    plan = constant(plan_best_fit(histogram, capacity), "array<array<bigint>>")
    slots = create_single_row_df(pieces.sparkSession, F.explode(plan).alias("slots"))
    slot = SlotRange(*(F.col("slots")[i] for i in range(len(SlotRange._fields))))
    rank = F.col("rank")
    join_condition = (
        (length == slot.length) & (rank >= slot.first_rank) & (rank < slot.end_rank)
    )
    index = rank - slot.first_rank
    packed = ranked.join(F.broadcast(slots), join_condition, "left").withColumns(
        {
            "sequence_id": slot.first_sequence
            + F.call_function("div", index, slot.per_sequence),
            "offset": slot.first_offset + index % slot.per_sequence * length,
        }
    )
    return unwrap_row_struct(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    assigned = packed.filter(F.col("sequence_id").isNotNull())
    sequences = assigned.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
