"""Test near-duplicate groups and fingerprints against all-pairs Jaccard similarity."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    collect_checked_rows,
    with_conflicting_columns,
)
from tillwise.llm import banding, fingerprints, tiles
from tillwise.llm.fingerprints import MinHash
from tillwise.llm.near_dedup import (
    HyperMinHash,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tillwise.llm.shingles import intersection_sizes, shingle_sets

FIRST, SECOND = slice(0, 1), slice(1, 2)


def _generate_texts() -> list[str | None]:
    """Build a borderline cluster, an edit chain, pairs at and below the threshold, and duplicates."""
    cluster = [
        apply_random_edits(generate_text(0, 150), seed, seed % 7) for seed in range(120)
    ]
    edit_chain = [generate_text(1, 200)]
    for seed in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 4))
    sizes = [("a", 104), ("a", 79), ("b", 104), ("b", 78), ("c", 8), ("c", 7)]
    boundary_texts = [
        " ".join(f"{stem}{n}" for n in range(size)) for stem, size in sizes
    ]
    shared_prefix_texts = [
        f"{generate_text(2, 60)} {generate_text(seed, 25)}" for seed in range(100, 140)
    ]
    variants = [
        "Hello  World",
        "hello\tworld\n",
        "É",
        "é",
        *[generate_text(3, 40)] * 100,
    ]
    long_texts = [
        generate_text(4, 30_000),
        apply_random_edits(generate_text(4, 30_000), 0, 300),
        generate_text(4, 15_000),
    ]
    return [
        *cluster,
        *edit_chain,
        *boundary_texts,
        *shared_prefix_texts,
        *variants,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


def _random_sets(seed: int, num_shared: int, num_unique: int) -> list[np.ndarray]:
    hashes = np.random.default_rng(seed).integers(
        2**64, size=num_shared + 2 * num_unique, dtype=np.uint64
    )
    return [np.sort(hashes[: num_shared + num_unique]), np.sort(hashes[num_unique:])]


def _mean_estimate(hasher, num_shared: int, num_unique: int) -> float:
    sketches = (
        hasher.sketch(_random_sets(seed, num_shared, num_unique)) for seed in range(200)
    )
    sizes = np.full(2, num_shared + num_unique)
    return np.mean([hasher.estimate(pair, sizes, FIRST, SECOND) for pair in sketches])


def test_shingle_set_and_intersection_sizes_are_exact():
    texts = _generate_texts()[-25:] + _generate_texts()[:20]
    sets = shingle_sets(pa.array(texts))
    assert [len(hashes) for hashes in sets] == [
        len(corpus.shingles(text)) for text in texts
    ]
    overlaps = intersection_sizes(sets, slice(0, 5), slice(5, len(sets)))
    assert overlaps.tolist() == [
        [len(corpus.shingles(a) & corpus.shingles(b)) for b in texts[5:]]
        for a in texts[:5]
    ]


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = 3 << 57 | 0b0001_1010101010 << 43
    sketch = HyperMinHash().sketch(
        [np.array([min_hash, min_hash + (1 << 56)], np.uint64)]
    )[0]
    assert sketch[3] == 3 << 10 | 0b1010101010
    assert set(np.delete(sketch, 3)) == {1 << 15 | sketch[3]}


@pytest.mark.parametrize("signatures", [HyperMinHash(), MinHash()])
@pytest.mark.parametrize("shared, own", [(0, 2000), (0, 40), (6, 1), (600, 100)])
def test_similarity_estimates_are_unbiased(signatures, shared, own):
    similarity = shared / (shared + 2 * own)
    assert _mean_estimate(signatures, shared, own) == pytest.approx(
        similarity, abs=0.015
    )


@pytest.mark.parametrize("shared, own", [(0, 2000), (0, 40), (6, 1), (600, 100)])
def test_estimate_corrects_for_low_precision_register_collisions(shared, own):
    """Without mantissa bits, a sixth of the registers of disjoint sets collide."""
    estimate = _mean_estimate(HyperMinHash(mantissa_bits=0), shared, own)
    assert estimate == pytest.approx(
        shared / (shared + 2 * own), abs=0.15 if shared else 0.015
    )


@pytest.mark.parametrize("block", [8, banding.BLOCK_DOCUMENTS])
def test_components_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(banding, "BLOCK_DOCUMENTS", block)
    texts = _generate_texts()
    actual = (
        mark_near_duplicates(documents(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    )
    expected = corpus.brute_force_components(texts, corpus.are_near)
    assert [row.component_id for row in actual] == expected
    assert [row.n_shingles for row in actual] == [
        len(corpus.shingles(text)) for text in texts
    ]
    assert [row.doc_id for row in actual if row.kept] == sorted(set(expected))


@pytest.mark.parametrize("own_words, groups", [(2, 1), (20, 300), (130, 300)])
def test_shared_passage_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch, own_words, groups
):
    monkeypatch.setattr(banding, "BLOCK_DOCUMENTS", 32)
    monkeypatch.delattr(tiles, "deal_tiles")
    texts = [
        generate_text(0, 100) + "".join(f" {n}x{k}" for k in range(own_words))
        for n in range(300)
    ]
    assert (
        mark_near_duplicates(documents(spark, enumerate(texts))).filter("kept").count()
        == groups
    )


def test_keeps_one_row_per_group_and_preserves_conflicting_columns(spark):
    rows = [
        *edge_case_rows(),
        (None, generate_text(4, 20)),
        (60, generate_text(6, 20).upper().replace("É", "é")),
    ]
    deduped_rows = collect_checked_rows(
        drop_near_duplicates(with_conflicting_columns(documents(spark, rows), "kept"))
    )
    assert Counter((row["doc_id"], row["text"]) for row in deduped_rows) == Counter(
        set(edge_case_rows())
    )
    assert {row["kept"] for row in deduped_rows} == {"mine"}


def test_fingerprint_components_match_brute_force(spark):
    texts = _generate_texts()
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    matched_df = fingerprints.match_fingerprints(
        with_conflicting_columns(documents(spark, rows), "component_id")
    )
    expected = [
        *enumerate(corpus.brute_force_components(texts, corpus.are_near)),
        (0, 0),
        (None, 0),
    ]
    actual = [
        (row["doc_id"], row["component_id"]) for row in collect_checked_rows(matched_df)
    ]
    assert Counter(actual) == Counter(expected)


def test_fingerprints_depend_only_on_full_text(spark):
    rows = [*edge_case_rows(), (70, generate_text(2, 15_000))]
    df = with_conflicting_columns(documents(spark, rows), "fingerprint")
    actual = collect_checked_rows(fingerprints.fingerprint_documents(df))
    assert len(actual) == len(rows)
    assert len({row["fingerprint"] for row in actual}) == len(
        {corpus.shingles(t) for _, t in rows}
    )
    for row in actual:
        expected = MinHash().sketch(shingle_sets(pa.array([row["text"]], pa.string())))
        assert row["fingerprint"] == expected.tobytes()


def test_splices_use_next_smaller_id_and_wrap_around(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGES_PER_PARTITION", 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 100 + seed) for seed in range(100)),
    ]
    rows = [(2**60 + 3 * i, text) for i, text in enumerate(texts)]
    actual = (
        fingerprints.compare_with_splices(documents(spark, rows))
        .sort("doc_id")
        .collect()
    )
    assert len(actual) == len(texts)
    for i, row in enumerate(actual):
        text, next_text = texts[i] or "", texts[i - 1] or ""
        half = len(text) // 2
        assert row.edited_text == text[: len(text) - half] + next_text[:half]
        for other_text, similarity in (
            (row.edited_text, row.near_edited),
            (next_text, row.near_next),
        ):
            a = corpus.shingles(text)
            b = corpus.shingles(other_text)
            assert similarity == pytest.approx(
                len(a & b) / len(a | b) if a | b else 1, abs=0.17
            )


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(None, "abcd")], [(7, "abcd")], []]
)
def test_every_row_is_spliced(spark, rows):
    actual = fingerprints.compare_with_splices(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.near_next <= 1 for row in actual)
    assert len(rows) != 1 or (actual[0].edited_text, actual[0].near_next) == ("abab", 1)


def test_splicing_spreads_hot_keys_and_duplicate_rows_across_partitions(spark):
    rows = [
        row for n in range(1000) for row in ((None, f"{n:04d}...."), (7, "same...."))
    ]
    spliced_df = fingerprints.compare_with_splices(documents(spark, rows))
    actual = spliced_df.select(
        "edited_text", F.spark_partition_id().alias("task")
    ).collect()
    assert max(Counter(row.task for row in actual).values()) < len(rows) / 4
    link_counts = Counter((row.edited_text[:4], row.edited_text[4:]) for row in actual)
    assert link_counts.pop(("same", "same")) == 999 and set(link_counts.values()) == {1}
    successors = dict(link_counts.keys())
    visited = ["same"]
    for _ in range(1001):
        visited.append(successors[visited[-1]])
    assert visited[-1] == "same" and len(set(visited)) == 1001
