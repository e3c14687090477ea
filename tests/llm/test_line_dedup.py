"""Test chunk deduplication against a reference implementation and on injected duplicates."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby, pairwise

import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_native_plan,
    documents,
    edge_case_rows,
    generate_text,
    collect_checked_rows,
    with_conflicting_columns,
)
from tillwise.llm.line_dedup import drop_repeated_chunks, remove_repeated_chunks


def _rolling_hash(prev_line: str, line: str) -> int:
    prev_hash, line_hash = (
        xxhash.xxh64_intdigest(text.encode(), 42) for text in (prev_line, line)
    )
    return ((((prev_hash << 1 | prev_hash >> 63) ^ line_hash) + 2**63) % 2**64) - 2**63


def _reference_chunks(lines: list[str]) -> list[list[str]]:
    hashes = [_rolling_hash(*pair) for pair in pairwise(lines)]
    boundaries = [
        i + 1
        for i in range(1, len(hashes) - 1)
        if hashes[i - 1] > hashes[i] < hashes[i + 1]
    ]
    chunks = [lines[start:end] for start, end in pairwise([0, *boundaries, len(lines)])]
    return [
        chunk[start : start + 32]
        for chunk in chunks
        for start in range(0, len(chunk), 32)
    ]


def _find_duplicate_passage_lines(
    lines: list[str], keep_mask: list[bool], seen: set[str]
) -> set[int]:
    duplicate_indices = set()
    for start in (i for i, line in enumerate(lines) if line.split()):
        for end in range(start + 1, len(lines) + 1):
            passage = "\n".join(lines[start:end])
            if len(passage.split()) > 50:
                if any(keep_mask[start:end]):
                    duplicate_indices.update(
                        range(start, end) if passage in seen else ()
                    )
                    seen.add(passage)
                break
    return duplicate_indices


def _reference_dedup(texts: list[str]) -> list[str]:
    line_counts = Counter(line for text in texts for line in text.split("\n"))
    seen_chunks = set()
    seen_passages = set()
    results = []
    for text in texts:
        lines, keep_mask = text.split("\n"), []
        for is_repeated, run in groupby(lines, lambda line: line_counts[line] > 1):
            for chunk in _reference_chunks(list(run)):
                content = "\n".join(chunk)
                num_nonblank = sum(bool(line.split()) for line in chunk)
                is_large = (
                    len(content.encode()) >= 16
                    if num_nonblank > 1
                    else len(content.split()) > 50
                )
                keep_mask += [
                    not (is_repeated and is_large and content in seen_chunks)
                ] * len(chunk)
                seen_chunks.add(content)
        duplicate_indices = _find_duplicate_passage_lines(
            lines, keep_mask, seen_passages
        )
        kept_lines = [
            line
            for i, line in enumerate(lines)
            if keep_mask[i] and i not in duplicate_indices
        ]
        results.append("\n".join(kept_lines))
    return results


def _run_dedup(spark, texts: list[str]) -> list[str]:
    deduped_df = remove_repeated_chunks(documents(spark, enumerate(texts)))
    assert_native_plan(deduped_df)
    return [row.text for row in deduped_df.sort("doc_id").collect()]


def test_dedup_matches_reference_implementation(spark):
    rng = random.Random(0)
    common_lines = [
        generate_text(seed, rng.choice([0, 2, 8, 60])) for seed in range(60)
    ]

    def random_section() -> list[str]:
        start = rng.randrange(len(common_lines))
        excerpt = common_lines[start : start + rng.randint(1, 20)]
        return rng.choice([excerpt, [str(rng.random())]])

    texts = [
        "\n".join(line for _ in range(5) for line in random_section())
        for _ in range(200)
    ]
    texts += ["the same line\n" * 100, "\n".join(common_lines * 300)]
    expected = _reference_dedup(texts)
    assert sum(map(len, expected)) < sum(map(len, texts)) / 2
    assert _run_dedup(spark, texts) == expected


def test_shifted_passage_is_kept_only_in_first_document(spark):
    passages = [
        [generate_text(n, 6) for n in range(15)],
        ["Follow us", "Share this"],
        [generate_text(99, 51)],
    ]
    base_docs = [
        [f"line {n} of {doc_id}" for n in range(12)] + ["Common footer"]
        for doc_id in range(30)
    ]
    texts = [
        "\n".join(lines[: doc_id % 11] + passages[doc_id % 3] + lines[doc_id % 11 :])
        for doc_id, lines in enumerate(base_docs)
    ]
    assert _run_dedup(spark, texts) == texts[:3] + [
        "\n".join(lines) for lines in base_docs[3:]
    ]


def test_removes_passage_regardless_of_adjacent_repeated_line(spark):
    passages = [
        generate_text(1, 51),
        f"{generate_text(2, 30)}\n{generate_text(3, 21)}",
        generate_text(4, 50),
    ]
    footers = [f"Footer {n}" for n in range(12)]
    texts = [
        "\n".join([passages[n % 3], footer][:: 1 if n % 2 else -1])
        for n, footer in enumerate(footers)
    ]
    expected = [texts[n] if n < 3 or n % 3 == 2 else footers[n] for n in range(12)]
    assert _run_dedup(spark, texts + footers) == expected + footers


def test_removes_passage_of_short_lines_regardless_of_chunk_boundaries(spark):
    rng = random.Random(1)
    menu = [f"Menu {n}" for n in range(400)]
    passages = [
        sep.join(
            generate_text(1000 * num_lines + 100 * len(sep) + n, -(-51 // num_lines))
            for n in range(num_lines)
        )
        for num_lines in (2, 3, 5, 9, 17)
        for sep in ("\n", "\n\n")
    ]
    menu_pairs = list(zip(menu[::2], menu[1::2]))
    texts = [
        f"{header}\n{rng.choice(passages)}\n{footer}" for header, footer in menu_pairs
    ]
    expected = ["\n".join(pair) for pair in menu_pairs]
    assert _run_dedup(spark, passages + menu + texts) == passages + menu + expected


def test_overlapping_passages_count_each_line_once(spark):
    line = generate_text(1, 20)
    actual = remove_repeated_chunks(
        documents(spark, [(1, "\n".join([line] * 7))])
    ).first()
    assert (actual.text, actual.removed_lines) == (line, 6)


def test_hash_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    original_hash = F.xxhash64

    def hash_with_line_collisions(*columns):
        return (
            original_hash(F.lit(0))
            if str(columns[0]) == "line"
            else original_hash(*columns)
        )

    monkeypatch.setattr(F, "xxhash64", hash_with_line_collisions)
    texts = ["the first line\nthe second line", "another opening\nanother ending"]
    assert _run_dedup(spark, [*texts, texts[1]]) == [*texts, ""]


def test_hash_collisions_do_not_remove_distinct_passages(spark, monkeypatch):
    original_hash = F.xxhash64

    def hash_with_passage_collisions(*columns):
        return (
            original_hash(F.lit(0))
            if "slice" in str(columns[0])
            else original_hash(*columns)
        )

    monkeypatch.setattr(F, "xxhash64", hash_with_passage_collisions)
    texts = ["Menu", *(f"Menu\n\n{generate_text(seed, 60)}" for seed in range(3))]
    assert _run_dedup(spark, [*texts, f"{generate_text(2, 60)}\nMenu"]) == [
        *texts,
        "Menu",
    ]


def test_keeps_edge_case_rows_and_drops_emptied_rows(spark):
    duplicate_text = "a text of two lines\nthat comes again"
    unchanged_rows = [
        *edge_case_rows(),
        (70, "\n\n"),
        (71, duplicate_text),
        (71, duplicate_text),
    ]
    df = documents(
        spark,
        [
            *unchanged_rows,
            (None, duplicate_text),
            (72, duplicate_text),
            (73, f"{duplicate_text}\nand more"),
        ],
    )
    deduped_rows = collect_checked_rows(
        drop_repeated_chunks(with_conflicting_columns(df, "removed_lines"))
    )
    actual = Counter((row["doc_id"], row["text"]) for row in deduped_rows)
    assert actual == Counter([*unchanged_rows, (73, "and more")])
    assert {row["removed_lines"] for row in deduped_rows} == {"mine"}


def test_near_duplicates_are_trimmed_like_other_documents(spark):
    lines = [generate_text(seed, 12) for seed in range(12)]
    original = "\n".join(lines)
    near_duplicate = "\n".join([*lines, "AN ADDED LINE"])
    quoting_text = "\n".join([*lines, generate_text(99, 100)])
    df = documents(spark, enumerate([original, near_duplicate, original, quoting_text]))
    deduped_df = drop_repeated_chunks(df)
    assert_native_plan(deduped_df)
    assert dict(deduped_df.collect()) == {
        0: original,
        1: "AN ADDED LINE",
        3: generate_text(99, 100),
    }
