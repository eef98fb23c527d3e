"""Tests that source targets respect weights and caps, and that sampling approximates them."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_physical_plan
from tillwatch.llm.mixing import MixConfig, named_weights
from tillwatch.llm.queries import TRAINING_MIX

DOCUMENTS_BY_SOURCE = {"hot": 6000, "B": 40, "a": 1500, "\uffff": 900, None: 1200}
ROWS = [
    (doc_id, "word " * (5 + doc_id % 11), "aa", source)
    for doc_id, source in enumerate(
        Counter(DOCUMENTS_BY_SOURCE).elements(), start=10_000
    )
] + [(1, None, "aa", "wordless"), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def plan(spark):
    return TRAINING_MIX.plan(documents(spark, ROWS)).collect()


def test_targets_match_iterative_redistribution(plan):
    doc_sizes = [
        (doc_id, source, len(brute_force.words(text)))
        for doc_id, text, _, source in ROWS
    ]
    source_sizes = Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    targets = brute_force.mix_targets(source_sizes)
    assert_same_rows(
        [row[:5] for row in plan],
        [(*x, source_sizes[x[1]], targets[x[1]]) for x in doc_sizes],
    )
    assert (
        targets["B"] == 3 * source_sizes["B"] and targets["hot"] < source_sizes["hot"]
    )


def test_copy_counts_round_sampling_rate_and_approximate_target(plan):
    assert all(
        row.rate - 1 < row.copies < row.rate + 1 and row.copies <= 3 for row in plan
    )
    for source in DOCUMENTS_BY_SOURCE:
        rows = [row for row in plan if row.source == source]
        assert sum(row.size * row.copies for row in rows) == pytest.approx(
            rows[0].target, rel=0.08
        )


def test_output_matches_plan_regardless_of_partitioning(cramped, plan):
    docs = documents(cramped, ROWS).repartition(5)
    mixed = TRAINING_MIX.apply(docs)
    assert mixed.dtypes == docs.dtypes and "Python" not in get_physical_plan(mixed)
    expected = [
        (row.doc_id, row.source, "extra") for row in plan for _ in range(row.copies)
    ]
    assert_same_rows(mixed.select("doc_id", "source", "rate"), expected)


def test_seed_search_reduces_target_error_for_skewed_document_sizes(spark):
    sizes = [400 // rank for rank in range(1, 41)]
    rows = [(n, "w " * sizes[n // 10], "aa", f"source {n % 10}") for n in range(400)]
    mix = MixConfig(named_weights({}, others=1), budget=0.5)

    def max_relative_error(mix: MixConfig) -> float:
        target_ratios = Counter()
        for row in mix.plan(documents(spark, rows)).collect():
            target_ratios[row.source] += row.size * row.copies / row.target
        return max(abs(ratio - 1) for ratio in target_ratios.values())

    assert max_relative_error(mix) < 0.05 < max_relative_error(replace(mix, attempts=1))


def test_documents_with_null_ids_are_sampled_individually(spark):
    docs = documents(spark, [(None, f"text {n}", "aa", "web") for n in range(1000)])
    assert (
        490
        <= MixConfig(named_weights({"web": 1}), budget=0.5).apply(docs).count()
        <= 510
    )


def test_named_weights_with_budget_exceeding_all_caps(spark):
    docs = documents(
        spark, [(1, "a b", "aa", "x"), (2, "c", "aa", "y"), (3, "d", "aa", None)]
    )
    mix = MixConfig(named_weights({"x": 1, "y": 0.5}), budget=10, most_repeats=2)
    assert_same_rows(
        mix.plan(docs).select("doc_id", "copies"), [(1, 2), (2, 2), (3, 0)]
    )


def test_empty_input_produces_empty_plan(spark):
    assert TRAINING_MIX.plan(documents(spark, [])).isEmpty()
