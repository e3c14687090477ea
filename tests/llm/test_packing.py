"""Test histogram-based packing against a piece-by-piece best-fit decreasing reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    library_encoder,
    edge_case_rows,
    generate_text,
    collect_checked_rows,
    vocabulary,
    with_conflicting_columns,
)
from tillwise.llm import packing


def _reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time with best-fit decreasing and return the sorted sequence lengths."""
    sequence_lengths: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            i for i, used in enumerate(sequence_lengths) if used + length <= capacity
        ]
        if candidates:
            sequence_lengths[
                max(candidates, key=sequence_lengths.__getitem__)
            ] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def _checked_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return the sorted sequence lengths, asserting that each sequence's pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = [
        min(int(rng.expovariate(1 / (3 + 2 * seed))) + 1, 64) for _ in range(400)
    ]
    placements = [
        (
            slots.first_sequence + sequence_idx,
            slots.first_offset + slot_idx * slots.length,
            slots.length,
        )
        for slots in packing.plan_best_fit(Counter(lengths), 64)
        for i in range(slots.end_rank - slots.first_rank)
        for sequence_idx, slot_idx in [divmod(i, slots.per_sequence)]
    ]
    assert _checked_sequence_lengths(placements) == _reference_best_fit(lengths, 64)


def test_plan_size_is_bounded_for_large_counts():
    assert (
        len(packing.plan_best_fit({n: 10**12 // n for n in range(1, 4097)}, 4096))
        < 50_000
    )


def test_pieces_are_assigned_to_planned_slots(spark):
    lengths = [*[7] * 300, *random.Random(0).choices(range(1, 51), k=600)]
    df = spark.createDataFrame([(n,) for n in (*lengths, None, 0, 51)], "length int")
    actual = collect_checked_rows(
        packing.pack_pieces(with_conflicting_columns(df, "offset"), 50)
    )
    placements = [(row["sequence_id"], row["offset"], row["length"]) for row in actual]
    assert {length for sequence_id, _, length in placements if sequence_id is None} == {
        None,
        0,
        51,
    }
    valid_placements = [
        placement for placement in placements if placement[0] is not None
    ]
    assert _checked_sequence_lengths(valid_placements) == _reference_best_fit(
        lengths, 50
    )


def test_identical_pieces_are_ranked_in_small_buckets(spark, monkeypatch):
    rank_spy = Mock(wraps=packing.rank_within)
    monkeypatch.setattr(packing, "rank_within", rank_spy)
    actual = packing.pack_pieces(
        spark.createDataFrame([(5,)] * 2500, "length int"), 50
    ).collect()
    assert (
        _checked_sequence_lengths(
            [(row.sequence_id, row.offset, row.length) for row in actual]
        )
        == [50] * 250
    )
    bucket_sizes = Counter(row.bucket for row in rank_spy.call_args.args[0].collect())
    assert max(bucket_sizes.values()) < 100


def test_sequences_contain_all_document_tokens(spark):
    path, rows = vocabulary("word_bpe_49k.json"), [
        *edge_case_rows(),
        (90, "a " * 63),
        (91, "a " * 64),
    ]
    rows += [(100 + i, generate_text(i, i)) for i in range(40)]
    pieces_df = packing.token_pieces(
        with_conflicting_columns(documents(spark, rows)), path, end_id=1, capacity=64
    )
    expected = Counter(
        (doc_id, start // 64, start, tuple(ids[start : start + 64]))
        for doc_id, text in rows
        for ids in [[*library_encoder(path)(text), 1]]
        for start in range(0, len(ids), 64)
    )

    def unpack_ids(row) -> tuple[int, ...]:
        return tuple(np.frombuffer(row.ids, "<u4").tolist())

    packed_df = packing.pack_pieces(pieces_df, 64)
    actual = packed_df.sort("sequence_id", "offset").collect()
    assert (
        Counter((row.doc_id, row.piece, row.start, unpack_ids(row)) for row in actual)
        == expected
    )
    sequences = packing.assemble_sequences(packed_df).sort("sequence_id").collect()
    assert b"".join(row.ids for row in sequences) == b"".join(row.ids for row in actual)
    assert sorted(len(unpack_ids(row)) for row in sequences) == _reference_best_fit(
        [row.length for row in actual], 64
    )
