"""Tests for quality classifier accuracy on held-out texts and probability calibration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tillwatch.llm import word_vectors
from tillwatch.llm.network import Network, fit_temperature, sigmoid
from tillwatch.llm.quality_classifier import QualityModel
from tillwatch.runtime.frames import create_local_dataframe

LABEL_SCHEMA = "doc_id long, quality int"


def example(seed: int) -> tuple[str, int]:
    """Return clean text with label 1, or deliberately corrupted text with label 0."""
    words = generate_text(seed, 40 + seed % 170, "aa" if seed % 5 else "bb").split()
    corrupted_texts = (
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(len(words) // 6)),
    )
    return (corrupted_texts[seed % 7], 0) if seed % 7 < 3 else (" ".join(words), 1)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(300)))
    edge_case_labels = [
        (9001, 0),
        (9007, 1),
        (9007, 1),
        (9008, None),
        (None, 1),
        (9004, 7),
        (12345, 0),
    ]
    labels_df = create_local_dataframe(
        spark, [*enumerate(labels), *edge_case_labels], LABEL_SCHEMA
    )
    return QualityModel.fit(
        documents(spark, make_document_rows(texts) + EDGE_CASE_ROWS),
        labels_df,
        sample_rows=200,
    )


def test_held_out_accuracy(spark, model):
    texts, labels = zip(*map(example, range(1000, 1200)))
    scores = (
        model.score(documents(spark, make_document_rows(texts)))
        .toArrow()["score"]
        .to_numpy()
    )
    assert ((scores >= 0.3) == labels).mean() >= 0.98


def test_words_in_similar_contexts_have_similar_vectors(model):
    means = model.vectors.pool(pa.array(["ka", "lo", "sch"]))[
        :, 1 : 1 + word_vectors.DIMENSIONS
    ]
    assert means[0] @ means[1] > means[0] @ means[2]


def test_scores_edge_case_rows(spark, model):
    scores = model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    assert [row.doc_id for row in scores] == [row[0] for row in EDGE_CASE_ROWS]
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores[:3]] == pytest.approx([scores[0].score] * 3)
    assert all(row.score > 0.5 for row in scores[6:])
    assert model.score(documents(spark, [])).isEmpty()


def test_pooling_is_independent_of_chunk_size(model, monkeypatch):
    texts = pa.array([generate_text(1), None, generate_text(2, 15)])
    expected = model.vectors.pool(texts)
    monkeypatch.setattr(word_vectors, "_WORDS_AT_ONCE", 7)
    assert np.allclose(model.vectors.pool(texts), expected, atol=1e-5)
    assert not model.vectors.pool(pa.array(["", " "])).any()


def test_score_defaults_to_one_half_without_labels(spark):
    model = QualityModel.fit(
        documents(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert model.score(
        documents(spark, make_document_rows(["text"]))
    ).first().score == pytest.approx(0.5)


def test_hidden_layer_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = Network.fit(points[:2000], labels[:2000], [2])
    assert ((network.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)
