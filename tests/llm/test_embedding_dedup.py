"""Tests that embedding deduplication matches an all-pairs comparison, even in dense clusters."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tillwatch.llm.cross_polytope import CrossPolytopeLsh, rotate, has_common_key
from tillwatch.llm.embedding_dedup import embedding_groups
from tillwatch.runtime.frames import create_local_dataframe

SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * normalize(orthogonal)


def test_fast_transform_matches_hadamard_matrix():
    hadamard = np.ones((1, 1))
    for _ in range(6):
        hadamard = np.block([[hadamard, hadamard], [hadamard, -hadamard]])
    assert np.allclose(rotate(np.eye(64), np.ones((1, 64, 1))), hadamard / 8)


@pytest.mark.parametrize(("dimensions", "rows"), [(3, 10), (64, 50_000), (100, 10**9)])
def test_pairs_at_threshold_share_lsh_key_at_any_corpus_size(dimensions, rows):
    rng = np.random.default_rng(1)
    left = normalize(rng.normal(size=(1500, dimensions)))
    lsh = CrossPolytopeLsh.tuned(dimensions, rows, cosine=0.95, recall=0.999)
    keys = [
        lsh.keys(x).reshape(len(x), -1)
        for x in (left, rotate_to_cosine(left, 0.95, rng))
    ]
    assert has_common_key(*keys).mean() > 0.99


def test_duplicates_clusters_chains_and_near_misses_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.normal(size=(100, 48)))
    near_duplicates = rotate_to_cosine(base_vectors[3:40], 0.951, rng)
    vectors = np.vstack(
        [
            base_vectors,
            np.repeat(base_vectors[:1], 150, axis=0),
            rotate_to_cosine(np.repeat(base_vectors[:1], 150, axis=0), 0.998, rng),
            rotate_to_cosine(np.repeat(base_vectors[:1], 30, axis=0), 0.953, rng),
            rotate_to_cosine(np.repeat(base_vectors[1:2], 120, axis=0), 0.974, rng) * 7,
            near_duplicates,
            rotate_to_cosine(near_duplicates, 0.96, rng),
            rotate_to_cosine(base_vectors[40:], 0.949, rng),
        ]
    )
    vectors_by_id = dict(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    df = create_local_dataframe(spark, vectors_by_id.items(), SCHEMA)
    actual = embedding_groups(df, recall=1 - 1e-7, tile_size=24)
    expected = brute_force.cosine_groups(vectors_by_id, 0.95)
    assert_same_rows(actual, [(vec_id, *values) for vec_id, values in expected.items()])


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300]),
        (None, [1e-300, 0.0, 0.0]),
        (22, [-1.0, 0.0]),
    ]
    extra_columns = dict.fromkeys(["node", "weight", "kept", "identity"], lit("extra"))
    assert_same_rows(
        embedding_groups(
            create_local_dataframe(spark, rows, SCHEMA).withColumns(extra_columns)
        ),
        [
            *[(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22]],
            *[(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, None)],
        ],
    )


def test_empty_input_produces_no_groups(spark):
    assert embedding_groups(create_local_dataframe(spark, [], SCHEMA)).isEmpty()
