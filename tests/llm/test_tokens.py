"""Tests for token ID encoding, decoding and storage, checked against public tokenizer libraries."""

from __future__ import annotations

import json
import random
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    library_encoder,
    edge_case_rows,
    generate_text,
    collect_checked_rows,
    vocabulary,
    with_conflicting_columns,
)
from tillwise.llm import byte_bpe, elias_fano, token_store, word_cache
from tillwise.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tillwise.llm.tokenizing import DocumentEncoder, word_splitter


def _edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    fragments = [
        *"".join(filter(None, EDGE_CASE_TEXTS)),
        "'s",
        "'ll",
        "  ",
        " ",
        " ",
        "\x0b",
        "aaaa",
    ]
    fragments += [*",.\n" * 6]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
    ]
    alphabet = [
        *map(chr, (*range(0x180), *range(0x400, 0x460))),
        *" " * 80,
        "'S",
        "'re",
    ]
    random_texts += ["".join(rng.choices(alphabet, k=40)) for _ in range(3000)]
    unspaced_texts = ["a" * 5001, "=" * 777, generate_text(0, 2000).replace(" ", "")]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *unspaced_texts,
        *("ab" * n for n in range(70)),
        generate_text(1, 3000),
    ]


def _split_ids(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def _tiktoken(codec: ByteBpe) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@pytest.mark.parametrize("lockstep", [1, 10**9])
def test_byte_bpe_matches_tiktoken_and_round_trips(monkeypatch, name, lockstep):
    monkeypatch.setattr(byte_bpe, "LOCKSTEP_TREES", lockstep)
    codec = ByteBpe(Path(vocabulary(name)).read_bytes())
    texts = _edge_case_texts()
    encoded = codec.encode(pa.array(texts))
    reference_encode = _tiktoken(codec).encode_ordinary
    assert _split_ids(*encoded) == [reference_encode(text or "") for text in texts]
    assert codec.decode(*encoded).to_pylist() == [
        (text or "").encode() for text in texts
    ]
    with pytest.raises(ValueError, match="vocabulary"):
        codec.decode(np.array([10**6]), np.array([0, 1]))


def test_document_encoding_round_trips(spark):
    path = vocabulary("byte_bpe_50k.tiktoken")
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()), "ids")
    encoded_df = byte_bpe.encode_documents(docs_df, path, verify=True)
    actual = collect_checked_rows(
        byte_bpe.decode_documents(encoded_df.withColumnRenamed("decoded", "once"), path)
    )
    reference_encode = _tiktoken(ByteBpe(Path(path).read_bytes())).encode_ordinary
    assert len(actual) == len(edge_case_rows())
    for row in actual:
        assert row["ids"] == reference_encode(row["text"] or "")
        assert row["decoded"] == row["once"] == (row["text"] or "").encode()
    null_ids_df = spark.createDataFrame([(None,), ([None, 0],)], "ids array<int>")
    assert [
        row.decoded for row in byte_bpe.decode_documents(null_ids_df, path).collect()
    ] == [b"", b"!"]
    assert byte_bpe.encode_documents(documents(spark, []), path).collect() == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 100_000)
    tokenizer_json = Path(vocabulary(name)).read_bytes()
    texts = _edge_case_texts()
    assert word_splitter(json.loads(tokenizer_json))
    encoder = DocumentEncoder(tokenizer_json)
    reference_encode = library_encoder(vocabulary(name))
    for batch in (texts[:2], texts[:2000], texts[1000:], texts):
        actual = _split_ids(*encoder.encode(pa.array(batch), 7))
        assert actual == [[*reference_encode(text), 7] for text in batch]


def test_cross_word_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(vocabulary("byte_bpe_50k.json")).read_bytes())
    config["pre_tokenizer"]["use_regex"] = False
    (path := tmp_path / "changed.json").write_text(json.dumps(config))
    assert not word_splitter(config)
    actual = _split_ids(
        *DocumentEncoder(path.read_bytes()).encode(pa.array(EDGE_CASE_TEXTS), 7)
    )
    assert actual == [
        [*library_encoder(str(path))(text), 7] for text in EDGE_CASE_TEXTS
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=700))
def test_elias_fano_round_trips_uint64_values(values):
    values.sort()
    sequence = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    assert sequence.take(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        sequence.take([len(values)])


def test_elias_fano_size_is_near_optimal():
    offsets = np.random.default_rng(0).zipf(1.8, 100_000).clip(max=10**6).cumsum() * 100
    encoded = elias_fano.encode(offsets)
    assert 8 * len(encoded) / len(offsets) < 2.25 + np.log2(offsets[-1] / len(offsets))
    assert (
        elias_fano.EliasFano(encoded).take(np.arange(len(offsets))) == offsets
    ).all()


@pytest.mark.parametrize("end_id, id_type", [(2, "<u2"), (70_000, "<u4")])
def test_token_store_round_trips_in_sorted_order(spark, tmp_path, end_id, id_type):
    rows = [
        *edge_case_rows(),
        *((1000 - 7 * n, generate_text(n, n)) for n in range(100)),
    ]
    path = tmp_path / "a store"
    tokenizer_path = vocabulary("byte_bpe_50k.json")
    docs_df = with_conflicting_columns(documents(spark, rows))
    token_store.write_token_store(docs_df, str(path), tokenizer_path, end_id=end_id)
    (path / "tokens-000000-0000-lost.bin").write_text(
        "made-up leftovers of a failed attempt"
    )
    actual = token_store.read_token_store(spark, str(path)).sort("start").collect()

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1]))
    expected = [[*library_encoder(tokenizer_path)(text), end_id] for _, text in rows]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )

    last_entry = spark.read.parquet(f"{path}/manifest").sort(F.desc("start")).first()
    flat_ids = np.memmap(path / last_entry.file, id_type, "r", shape=last_entry.tokens)
    with pa.memory_map(str(path / last_entry.file)) as source:
        token_file = token_store.TokenFile(source)
        assert (
            token_file[len(token_file) - 1].tolist()
            == flat_ids[-len(expected[-1]) :].tolist()
            == expected[-1]
        )
    with pytest.raises(FileExistsError):
        token_store.write_token_store(docs_df, str(path), tokenizer_path, end_id=end_id)


def test_empty_token_store_has_no_documents(spark, tmp_path):
    path = str(tmp_path / "store")
    tokenizer_path = vocabulary("byte_bpe_50k.json")
    token_store.write_token_store(documents(spark, []), path, tokenizer_path, end_id=2)
    assert token_store.read_token_store(spark, path).collect() == []


def test_skewed_ids_and_duplicate_rows_are_spread_across_tasks(spark, tmp_path):
    rows = [row for n in range(1000) for row in ((None, str(n)), (7, "same"))]
    path = str(tmp_path / "store")
    tokenizer_path = vocabulary("byte_bpe_50k.json")
    token_store.write_token_store(
        documents(spark, rows), path, tokenizer_path, end_id=2
    )
    manifest = spark.read.parquet(f"{path}/manifest").collect()
    assert max(entry.documents for entry in manifest) < len(rows) / 4
    actual = token_store.read_token_store(spark, path).sort("start").collect()
    assert [row.doc_id for row in actual] == [None] * 1000 + [7] * 1000
    expected = (
        np.array([*library_encoder(tokenizer_path)(text), 2], "<u4") for _, text in rows
    )
    assert Counter(row.ids for row in actual) == Counter(
        ids.tobytes() for ids in expected
    )
