"""Tests that SimHash groups exactly match a brute-force pairwise comparison."""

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
    generate_text,
)
from tillwatch.llm.bit_planes import link_within_buckets
from tillwatch.llm.components import component_roots
from tillwatch.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    simhash_groups,
)
from tillwatch.runtime.frames import create_local_dataframe

LONG_TEXT = generate_text(10, 3000)
ROWS = (
    make_document_rows(
        [
            generate_text(11),
            LONG_TEXT + " more",
            LONG_TEXT.upper(),
            "new " + LONG_TEXT,
            generate_text(12),
        ]
    )
    + EDGE_CASE_ROWS
)


def make_clustered_fingerprints(
    count: int, centres: int, most_flips: int
) -> np.ndarray:
    rng = random.Random(1)
    cluster_centres = [rng.getrandbits(64) for _ in range(centres)]
    bit_flips = (
        rng.sample(range(64), rng.randint(0, most_flips)) for _ in range(count)
    )
    fingerprints = {
        rng.choice(cluster_centres) ^ sum(1 << bit for bit in bits)
        for bits in bit_flips
    }
    return np.array(list(fingerprints), np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_plane_linking_matches_brute_force_hamming_groups(radius):
    fingerprints = make_clustered_fingerprints(900, centres=20, most_flips=7)
    bounds = np.array([0, 1, 64, 129, 131, len(fingerprints)])
    expected = {}
    for start, stop in zip(bounds, bounds[1:]):
        expected |= brute_force.hamming_groups(
            dict(enumerate(fingerprints[start:stop], start)), radius
        )
    assert (
        dict(enumerate(link_within_buckets(fingerprints, bounds, radius))) == expected
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = make_clustered_fingerprints(700, centres=2, most_flips=8)
    signed_fingerprints = fingerprints.view(np.int64).tolist()
    nodes_df = create_local_dataframe(spark, zip(signed_fingerprints), "node long")
    edges = link_fingerprints(nodes_df, radius=4, bucket_size=90).collect()
    expected = brute_force.hamming_groups(
        dict(zip(signed_fingerprints, fingerprints)), 4
    )
    assert brute_force.connected_components(signed_fingerprints, edges) == expected


def test_components_of_shuffled_chain_and_high_degree_star(cramped):
    chain = random.Random(2).sample(range(1000, 1012), 12)
    edges = [*zip(chain, chain[1:]), *[(500, leaf) for leaf in range(300, 700)], (7, 7)]
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = component_roots(
        create_local_dataframe(cramped, edges, "node long, other long")
    )
    assert_same_rows(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_edge_case_groups_match_brute_force(spark):
    fingerprints = dict(enumerate(brute_force.fingerprint(row[1]) for row in ROWS))
    groups = brute_force.hamming_groups(fingerprints, 4)

    def get_component_id(index: int) -> int | None:
        ids = [
            ROWS[other_index][0]
            for other_index in groups
            if groups[other_index] == groups[index]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    actual = simhash_groups(documents(spark, ROWS)).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        [
            (row[0], fingerprints[index], get_component_id(index))
            for index, row in enumerate(ROWS)
        ],
    )
    assert [get_component_id(index) for index in range(8)] == [
        0,
        1,
        1,
        1,
        4,
        9001,
        9001,
        9001,
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [0, 1, 4, 9001, 9004, 9005, 9006, 9007, 9008, None, -5]
    assert_same_rows(
        deduplicated_df.select("doc_id", "_row"),
        [(doc_id, "extra") for doc_id in expected_ids],
    )


def test_empty_table_has_no_groups(spark):
    assert simhash_groups(documents(spark, [])).isEmpty()
