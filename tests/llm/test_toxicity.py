"""Tests for GRU gradients and toxicity classification of held-out texts. Insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    collect_checked_rows,
    with_conflicting_columns,
)
from tillwise.llm import gru, toxicity
from tillwise.llm.toxicity import ToxicityModel, TrainingConfig, EncodedTexts

LABELS = "doc_id long, toxic int"


def _generate_toxic_text(seed: int, words: int = 80) -> str:
    """Generate text with a few toxic words that are identifiable only by their shared prefix."""
    rng = random.Random(seed)
    tokens = generate_text(seed, words).split()
    for _ in range(3):
        tokens[rng.randrange(words)] = f"Grub{generate_text(rng.random(), 1)},"
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, _generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 80))
        for n in range(100, 700)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [
        (None, 1),
        (0, 1),
        (4, None),
        (101, 0),
    ]
    config = TrainingConfig(sample_rows=300, steps=60)
    docs_df = with_conflicting_columns(
        documents(spark, rows + edge_case_rows()), "toxic"
    )
    return toxicity.train_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS), config
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = gru.initial_weights(3, 4, rng)
    weights = {
        name: rng.standard_normal(value.shape)
        for name, value in initial_weights.items()
    }
    inputs = rng.standard_normal((6, 3))
    output_grads = np.array([0.7, -1.3])
    windows = np.array([[1, 2, 3, 2, 5], [4, 1, 0, 0, 0]])

    def run_forward():
        return gru.forward(
            weights, gru.project_inputs(weights, inputs), windows, training=True
        )

    weight_grads, input_grads = run_forward()[1](inputs, output_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[k], weight_grads[k]) for k in weights),
    ]:
        delta = 1e-6 * rng.standard_normal(values.shape)
        baseline = run_forward()[0] @ output_grads
        values += delta
        assert run_forward()[0] @ output_grads - baseline == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_windows_overlap_and_include_last_word():
    texts = [" ".join(f"w{n}" for n in range(size)) for size in (150, 0, 2)]
    windows, text_indices = EncodedTexts.of(pa.array(texts)).windows()
    assert text_indices.tolist() == [0, 0, 0, 2]
    assert windows[:, [0, -1]].tolist() == [[1, 64], [49, 112], [87, 150], [1, 0]]


def test_classifies_held_out_texts(model):
    seeds = range(1000, 1100)
    assert (
        model.score(pa.array(map(_generate_toxic_text, seeds))) >= 0.5
    ).mean() >= 0.98
    assert (
        model.score(pa.array(generate_text(seed, 80) for seed in seeds)) >= 0.5
    ).mean() <= 0.01


def test_flags_long_text_with_single_toxic_passage(spark, model):
    rows = [
        *edge_case_rows(),
        (80, f"{generate_text(2, 30_000)} “{_generate_toxic_text(5, 10).upper()}”"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "score")
    scored_rows = collect_checked_rows(toxicity.score_toxicity(docs_df, model))
    assert len(scored_rows) == len(rows) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    assert [row["doc_id"] for row in scored_rows if row["score"] >= 0.5] == [80]
    assert {row["score"] for row in scored_rows if not (row["text"] or "").strip()} == {
        0
    }
    non_toxic_rows = collect_checked_rows(toxicity.drop_toxic(docs_df, model))
    assert [row["score"] for row in non_toxic_rows] == ["mine"] * (len(rows) - 1)


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    texts = pa.array([_generate_toxic_text(1), generate_text(1, 9)])
    path = str(tmp_path / "model.npz")
    model.save(spark, path)
    assert (ToxicityModel.load(spark, path).score(texts) == model.score(texts)).all()


@pytest.mark.parametrize("labels, score", [([], 0), ([(1, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, [(1, "some words"), (2, "others")])
    constant_model = toxicity.train_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS)
    )
    assert constant_model.score(pa.array(["anything", None])).tolist() == [score, 0]
