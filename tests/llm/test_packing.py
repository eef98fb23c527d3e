"""Tests that packing is valid and efficient, and that its lower bound never exceeds the optimum."""

from __future__ import annotations

import random
from itertools import accumulate, groupby, permutations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows
from tillwatch.llm.bins import best_fit_decreasing, lower_bound
from tillwatch.llm.packing import tokenize_into_pieces, pack_pieces
from tillwatch.runtime.frames import create_local_dataframe


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    def count_next_fit_bins(order: tuple[int, ...]) -> int:
        bins = remaining = 0
        for length in order:
            bins, remaining = (
                (bins, remaining - length)
                if length <= remaining
                else (bins + 1, capacity - length)
            )
        return bins

    return min(map(count_next_fit_bins, permutations(lengths)))


def collect_and_check_sequences(packing, capacity: int) -> list[list]:
    pieces = packing.pieces.sort("sequence_id", "offset").collect()
    sequences = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        *offsets, end = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and end <= capacity
    assert packing.lower_bound <= packing.sequence_count == len(sequences)
    return sequences


def test_lower_bound_never_exceeds_optimum():
    rng = random.Random(1)
    for capacity in [1, 2, 11, 12, 30] * 30:
        lengths = [rng.randint(1, capacity) for _ in range(6)]
        bound = lower_bound(np.bincount(lengths, minlength=capacity + 1))
        assert sum(lengths) / capacity <= bound <= optimal_bin_count(lengths, capacity)


@pytest.mark.parametrize(
    ("lengths", "bins"), [([34] * 10, 5), ([60] * 4 + [45] * 4, 6)]
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, bins):
    assert lower_bound(np.bincount(lengths, minlength=101)) == bins


def test_best_fit_selects_fullest_bin():
    assert best_fit_decreasing(np.array([1, 7, 4, 5]), 10).tolist() == [1, 0, 1, 1]


def test_exchanges_reduce_optimality_gap_for_small_partitions(spark):
    lengths = np.random.default_rng(1).integers(1, 200, 3000).tolist()
    pieces = create_local_dataframe(spark, zip(lengths), "length long")
    pieces = pieces.withColumns(dict.fromkeys(["_key", "key", "offset"], lit("extra")))
    baseline = pack_pieces(pieces, 200, partition_pieces=100, exchanges=0)
    with_exchanges = pack_pieces(pieces, 200, partition_pieces=100)
    packed_lengths = [
        piece.length
        for sequence in collect_and_check_sequences(with_exchanges, 200)
        for piece in sequence
    ]
    assert sorted(packed_lengths) == sorted(lengths)
    gaps = [
        packing.sequence_count - packing.lower_bound
        for packing in (baseline, with_exchanges)
    ]
    assert gaps[1] < 0.7 * gaps[0]


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    rows = (
        make_document_rows("a " * num_words for num_words in (126, 127, 128, 255))
        + EDGE_CASE_ROWS
    )
    packing = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), tokenizer, 128, end_id=0), 128
    )
    sequence_bytes = {
        row.sequence_id: bytes(row.ids) for row in packing.sequences().collect()
    }
    actual = [
        (
            x.doc_id,
            x.piece,
            x.start,
            sequence_bytes[x.sequence_id][4 * x.offset :][: 4 * x.length],
        )
        for sequence in collect_and_check_sequences(packing, 128)
        for x in sequence
    ]
    encoded = [(row[0], brute_force.token_ids(row[1], tokenizer, 0)) for row in rows]
    expected = [
        (doc_id, start // 128, start, brute_force.packed(ids[start : start + 128]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    ]
    assert_same_rows(actual, expected)


def test_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_local_dataframe(spark, zip([None, 0, 8, 9]), "length long"), 8
        )


def test_empty_input_produces_no_sequences(spark, tokenizer):
    packing = pack_pieces(
        tokenize_into_pieces(documents(spark, []), tokenizer, 128, end_id=0), 128
    )
    assert collect_and_check_sequences(packing, 128) == []
