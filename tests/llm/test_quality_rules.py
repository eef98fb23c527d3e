"""Tests for exact text counts and quality thresholds per language and source."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    get_physical_plan,
    generate_text,
)
from tillwatch.llm.quality_rules import (
    COUNT_COLUMNS,
    compute_text_counts,
    filter_documents,
    evaluate_documents,
)
from tillwatch.llm.sketches import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from tillwatch.runtime.frames import create_local_dataframe


def make_text_with_symbols(seed: int) -> str:
    return generate_text(seed).replace(" ", "# ", 60)


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "<é>",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\u2028",
        "\N{GRINNING FACE}",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(300)]
    rows = (
        make_document_rows(
            ["a a a", "a a a a", "ab c d a bc d", "x\nx\n \n \nx ", *texts]
        )
        + EDGE_CASE_ROWS
    )
    counts_df = compute_text_counts(documents(spark, rows))
    assert_same_rows(
        counts_df.select("doc_id", *COUNT_COLUMNS),
        [(row[0], *brute_force.text_counts(row[1])) for row in rows],
    )
    assert "Python" not in get_physical_plan(
        counts_df
    ) and "Exchange" not in get_physical_plan(counts_df)


def test_thresholds_adapt_per_group_and_fall_back_to_coarser_groups(spark):
    baseline_rows = [(0, generate_text(n), "aa", "web") for n in range(200)]
    baseline_rows += [(0, make_text_with_symbols(n), "aa", None) for n in range(35)]
    baseline_rows += [
        (0, make_text_with_symbols(n), None, f"tiny {n}") for n in range(35)
    ]
    baseline_rows += [(0, generate_text(n), "bb", "web") for n in range(200)]
    groups = [("aa", "web"), ("aa", None), ("aa", "new"), (None, "new"), ("zz", "new")]
    probe_rows = [
        (n, make_text_with_symbols(999), *group)
        for n, group in enumerate(groups, start=1)
    ]
    verdicts_df = evaluate_documents(documents(spark, baseline_rows + probe_rows))
    filtered_df = filter_documents(documents(spark, probe_rows), verdicts_df)
    assert_same_rows(filtered_df, documents(spark, probe_rows[1::2]))
    assert_same_rows(
        verdicts_df.select("doc_id", "kept", "broken_rules").distinct(),
        [(n, n % 2 == 0, ["symbols"] * (n % 2)) for n in range(6)],
    )


def test_base_check_on_boundary_and_edge_case_rows(spark):
    distinct_words = [f"w{n:04}" for n in range(50)]
    word_lists = [
        distinct_words[:49],
        *[distinct_words[n:] + ["again"] * n for n in (0, 25, 26)],
    ]
    rows = make_document_rows(map(" ".join, word_lists)) + EDGE_CASE_ROWS
    verdicts = evaluate_documents(documents(spark, rows)).collect()
    expected_failed = [True, False, False, True] + [True] * 6 + [False] * 6
    assert_same_rows(
        [(row.doc_id, row.base_failed) for row in verdicts],
        zip([row[0] for row in rows], expected_failed),
    )
    assert not any(row.kept for row in verdicts if row.base_failed)
    assert all(row.kept for row in verdicts if row.doc_id in (9007, None))
    assert evaluate_documents(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_rows_with_duplicate_or_null_ids_are_filtered_independently(request, session):
    valid_rows = [
        (1, generate_text(1), "aa", "web"),
        *[(None, generate_text(2), None, None)] * 60,
    ]
    invalid_rows = [(1, "too short", "aa", "web"), (None, None, None, None)]
    spark = request.getfixturevalue(session)
    docs_df = documents(spark, valid_rows + invalid_rows)
    assert_same_rows(
        filter_documents(docs_df, evaluate_documents(docs_df)),
        documents(spark, valid_rows),
    )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = [0.0] * 500 + np.random.default_rng(1).lognormal(0, 3, 4500).tolist()
    rows = [(n % 7, "all", value) for n, value in enumerate([*values, None])]
    df = create_local_dataframe(spark, rows, "part int, whole string, value double")
    merged_df = merge_sketches(
        build_sketches(df, ["part", "whole"], "value"), ["whole"]
    )
    actual = sketch_quantiles(
        merged_df, ["whole"], {"a": 0.05, "b": 0.5, "c": 0.99}
    ).first()
    exact = np.quantile(values, [0.05, 0.5, 0.99], method="inverted_cdf")
    assert actual[1:] == pytest.approx((5000, *exact), rel=RELATIVE_ERROR)
