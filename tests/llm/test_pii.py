"""Tests for PII detection and redaction. All names, numbers and keys are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    get_physical_plan,
)
from tillwatch.llm.pii import PiiModel
from tillwatch.llm.weak_supervision import (
    estimate_labeler_accuracies,
    fit_logistic,
    log_odds,
)

REDACTIONS = {
    "\N{GRINNING FACE} ann@example.org é 10.0.0.255": "\N{GRINNING FACE} [EMAIL] é [IP]",
    "\ufeffa@b.cc\ufeff+x@y.zz": "\ufeff[EMAIL]\ufeff[EMAIL]",
    "pay 4111 1111 1111 1111 or call +44 20 7946 0000.": "pay [CARD] or call [PHONE].",
    "+4222222222222 is both": "[PHONE] is both",
    "mistyped 9111111111111112 here": "mistyped [ACCOUNT] here",
    "account number 12345678": "account number [ACCOUNT]",
    "to DE00 1234 5678 9012 3456 78 today": "to [ACCOUNT] today",
    "ring (555) 555-0100 now": "ring [DIAL_NUMBER] now",
    "+1 (555) 555-0100 192.168.100.200": "[DIAL_NUMBER] [IP]",
    "SSN: 123-45-6789": "SSN: [NATIONAL_ID]",
    'token = "0000made1111up2222for3333tests"': 'token = "[SECRET]"',
    "password=madeup123 for now": "password=[SECRET] for now",
    "ann [at] example [dot] org": "[MASKED_ADDRESS]",
    "Dear Jane Smith, my name is Zork Blarg.": "Dear [NAME], my name is [NAME].",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "the General Public License, version 3, of 2007-06-29",
    "commit 0123456789abcdef0123456789abcdef01234567",
    "order 123456789 of 10000000 bytes, or 3.14159265358979",
    "the x86-64-v2 build of sk-learn2",
    "Green Valley lies at 999.1.1.1",
]


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit(
        documents(
            spark,
            make_document_rows([*REDACTIONS, *NON_PII_TEXTS] * 5) + EDGE_CASE_ROWS,
        )
    )


def test_base_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [*"ab@@...+-- ()01é\N{GRINNING FACE}"]
    fragments += ["255", "0256", "1.2.", "x.y", "4111 1111", "+49"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)]
    rows = (
        make_document_rows([*REDACTIONS, *NON_PII_TEXTS, *texts, "0001.2.03.255.7"])
        + EDGE_CASE_ROWS
    )
    spans_df = model.find(documents(spark, rows))
    base_spans = [
        (row.doc_id, [x[:3] for x in row.spans if x.is_base])
        for row in spans_df.collect()
    ]
    assert base_spans == [(row[0], brute_force.find_base_spans(row[1])) for row in rows]
    assert {span[0] for _, spans in base_spans for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert "Python" not in get_physical_plan(
        spans_df
    ) and "Exchange" not in get_physical_plan(spans_df)


def test_redaction_changes_only_pii(spark, model):
    repetitive_texts = [
        "a" * 200_000 + " @",
        "7" * 200_000,
        "1 " * 100_000,
        "+1" + "(" * 200_000,
    ]
    long_redactions = {
        "a@b" + ".c" * 50_000: "[EMAIL]",
        "é a@b.cc " * 3000: "é [EMAIL] " * 3000,
    }
    redactions = REDACTIONS | long_redactions
    docs = documents(
        spark,
        make_document_rows([*redactions, *NON_PII_TEXTS, *repetitive_texts])
        + EDGE_CASE_ROWS,
    )
    expected = [
        row.asDict() | {"text": redactions.get(row.text, row.text)}
        for row in docs.collect()
    ]
    assert [row.asDict() for row in model.redact(docs).collect()] == expected


def test_fit_on_empty_input_keeps_prior_reliabilities(spark):
    assert set(PiiModel.fit(documents(spark, [])).reliabilities.values()) == {0.85}


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_labeler_accuracies(patterns, counts) == pytest.approx(
        accuracies, abs=0.02
    )


def test_classifier_fits_abundant_labels_and_falls_back_to_prior():
    targets = np.array([0.9, 0.01, 0.9])
    counts = np.array([1e9, 1e9, 0])
    weights = fit_logistic(
        np.eye(3), targets, counts, prior=np.array([-9.0, 9.0, -1.0])
    )
    assert weights == pytest.approx([*log_odds(targets[:2]), -1], abs=1e-3)
