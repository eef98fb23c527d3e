"""Tests for language identification on unseen text and rejection of unknown languages."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tillwatch.llm import language_id
from tillwatch.llm.language_id import LanguageModel, count_ngrams

# The language "bb" is written in two scripts.
LABELS = {"aa": "aa", "bb": "bb", "cc": "bb"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 20 + n, x), lang, "web")
        for n in range(50)
        for x, lang in LABELS.items()
    ]
    return LanguageModel.fit(documents(spark, rows + EDGE_CASE_ROWS), sample_texts=60)


@pytest.mark.parametrize("length", [4, 60, 3000])
def test_identifies_and_accepts_unseen_text_of_any_length(model, length):
    for variant, lang in LABELS.items():
        predictions = [
            model.judge(generate_text(1000 + n, length, variant)) for n in range(10)
        ]
        assert {(x["lang_pred"], x["rejected"]) for x in predictions} == {(lang, False)}


def test_learns_separate_centroids_per_script(model):
    centroids = model.centroids[:, model.owners == model.languages.index("bb")]
    assert np.allclose(np.linalg.norm(centroids, axis=0), 1, atol=1e-4)
    assert (centroids.T @ centroids).min() < 0.3


@pytest.mark.parametrize("text", [generate_text(1, lang="unknown"), "xqj wvy " * 50])
def test_unknown_language_is_rejected_but_assigned_a_known_label(model, text):
    prediction = model.judge(text)
    assert prediction["rejected"] and prediction["lang_pred"] in model.languages


def test_edge_case_rows(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    predictions = model.identify(docs).collect()
    assert [row.doc_id for row in predictions] == [row[0] for row in EDGE_CASE_ROWS]
    assert [row[1:] for row in predictions[:4]] == [("und", 0.0, 0, True)] * 4
    assert all(
        row.lang_pred in ("aa", "bb") and 0 < row.score <= 1 for row in predictions[4:]
    )
    assert [(row.lang_pred, row.rejected) for row in predictions[6:]] == [
        (row[2], False) for row in EDGE_CASE_ROWS[6:]
    ]
    accepted = [
        row for row, pred in zip(docs.collect(), predictions) if not pred.rejected
    ]
    assert_same_rows(model.keep_accepted(docs), accepted)


def test_chunking_does_not_change_ngram_counts(monkeypatch):
    expected = count_ngrams(generate_text(1))
    monkeypatch.setattr(language_id, "_SYMBOLS_AT_ONCE", 7)
    assert all(map(np.array_equal, count_ngrams(generate_text(1)), expected))
    assert all(
        map(np.array_equal, count_ngrams("Über, 12  ALL!"), count_ngrams("über all"))
    )


def test_predicts_undetermined_without_training_data(spark):
    model = LanguageModel.fit(documents(spark, [(1, "text", None, "web")]))
    assert list(model.judge("text").values()) == ["und", 0.0, 4, False]
    assert model.identify(documents(spark, [])).isEmpty()
