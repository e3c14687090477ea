"""Test the corpus jobs and pipeline on the sample tables."""

from __future__ import annotations

import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import documents, library_encoder, vocabulary
from tests.support import assert_results_equal, read_table, sample_dir
from tillwise.llm import plain_sql, queries
from tillwise.sources.scratch import materialize


@pytest.fixture(scope="module")
def texts() -> list[str]:
    return (
        read_table(sample_dir("sf0.01"), "documents")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def _run(job, spark) -> dict[str, list]:
    return job(spark, sample_dir("sf0.01")).toArrow().sort_by("doc_id").to_pydict()


def _crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def _sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.similar_embeddings, plain_sql.SIMILAR_EMBEDDINGS),
        (queries.near_duplicates, plain_sql.NEAR_DUPLICATES),
        (queries.fingerprint_matches, plain_sql.FINGERPRINT_MATCHES),
    ],
    ids=["embeddings", "documents", "fingerprints"],
)
def test_components_match_reference_sql(spark, tmp_path, job, sql):
    sf_dir = sample_dir("sf0.001")
    table_queries = {
        "documents": f"FROM '{sf_dir}/documents.parquet'",
        # The sample vectors are far apart, so add shifted copies to create similar pairs.
        "embeddings": f"""
            SELECT
                vec_id + 1000 * step AS vec_id,
                [x + step / 25 FOR x IN embedding] AS embedding,
                label
            FROM '{sf_dir}/embeddings.parquet', range(3) AS steps(step)
        """,
    }
    with duckdb.connect() as conn:
        for name, query in table_queries.items():
            conn.execute(f"CREATE TABLE {name} AS {query}")
            conn.execute(f"COPY {name} TO '{tmp_path}/{name}.parquet'")
        expected = pa.table(conn.sql(sql))
    assert len(expected["component_id"].unique()) < len(expected)
    assert_results_equal(job(spark, str(tmp_path)), expected)


def test_token_digests(spark, texts):
    token_ids = list(map(library_encoder(vocabulary("byte_bpe_50k.json")), texts))
    encoded = _run(queries.byte_bpe_round_trip, spark)
    assert encoded["ids_sha256"] == [_sha(" ".join(map(str, ids))) for ids in token_ids]
    assert encoded["decoded_sha256"] == list(map(_sha, texts))
    stored = _run(queries.stored_tokens, spark)
    assert stored["ids_crc32"] == [_crc([*ids, 2]) for ids in token_ids]
    assert stored["start"] == [0, *accumulate(len(ids) + 1 for ids in token_ids[:-1])]


def test_piece_digests(spark, texts):
    token_ids = [
        [*library_encoder(vocabulary("word_bpe_49k.json"))(text), 1] for text in texts
    ]
    expected = [
        _crc(ids[i : i + 4096]) for ids in token_ids for i in range(0, len(ids), 4096)
    ]
    packed = _run(queries.packed_pieces, spark)
    assert Counter(packed["ids_crc32"]) == Counter(expected)
    assert len(set(packed["sequence_id"])) <= sum(packed["length"]) / 4096 + 2


def test_toxicity_model_is_accurate_on_holdout_without_label_leakage(spark, tmp_path):
    sf_dir = sample_dir("sf0.1")
    labels = read_table(sf_dir, "labels").to_pandas()
    holdout_mask = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id]
    )
    flipped_labels = labels.assign(toxic=labels.toxic ^ holdout_mask)
    pq.write_table(pa.Table.from_pandas(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sf_dir}/documents.parquet")
    scored = labels[holdout_mask].merge(
        queries.toxicity_scores(spark, str(tmp_path)).toPandas()
    )
    assert scored.held_out.all()
    assert scored.predicted[scored.toxic == 1].mean() >= 0.85
    assert scored.predicted[scored.toxic == 0].mean() <= 0.01


def _stage_results(spark, docs) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, sample_dir("sf0.01")))
        assert name == "packing" or docs.dtypes == input_df.dtypes
        results[name] = docs.toArrow().to_pylist()
    return results


def test_repeated_passage_is_removed_from_original_and_near_duplicate(spark):
    passage = corpus.generate_text(1, 60)
    body = "\n".join(corpus.generate_text(seed, 12) for seed in range(2, 14))
    first_doc = f"An opening\n{passage}"
    original = f"{body}\nA heading\n{passage}"
    near_duplicate = f"{body}\nAnother heading\n{passage}"
    assert corpus.are_near(original, near_duplicate) and not corpus.are_near(
        f"{body}\nA heading", near_duplicate
    )
    docs = documents(spark, enumerate([first_doc, original, near_duplicate]))
    for stage in (
        corpus_pipeline.drop_repeated_lines,
        corpus_pipeline.drop_near_copies,
    ):
        docs = materialize(stage(spark, docs, sample_dir("sf0.01")))
        assert dict(docs.collect()) == {
            0: first_doc,
            1: f"{body}\nA heading",
            2: "Another heading",
        }


def test_all_stages_handle_empty_input(spark):
    docs = queries.read_table(spark, sample_dir("sf0.01"), "documents")
    assert not any(_stage_results(spark, docs.limit(0)).values())


def test_near_duplicate_is_trimmed_regardless_of_where_lines_first_occur(spark):
    menu = "\n".join(f"Entry {n} of the menu" for n in range(6))
    body = corpus.generate_text(1, 300)
    original = f"{menu}\nA heading\n{body}"
    near_duplicate = f"{menu}\nAnother heading\n{body}"
    assert corpus.are_near(original, near_duplicate) and not corpus.are_near(
        menu, near_duplicate
    )
    for first_doc in (menu, "Something else"):
        docs = documents(spark, enumerate([first_doc, original, near_duplicate]))
        deduped_df = corpus_pipeline.drop_repeated_lines(
            spark, docs, sample_dir("sf0.01")
        )
        assert dict(deduped_df.collect())[2] == "Another heading"
