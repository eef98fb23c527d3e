"""Tests that splits and folds are exactly stratified and depend only on the users and seed."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.compare import assert_same_rows
from tillwatch.operators.splits import with_fold, with_subset
from tillwatch.runtime.frames import create_local_dataframe


def labels(spark, num_normal, num_fraud):
    rows = [
        (f"user {n}", 1 if n < num_fraud else -1) for n in range(num_normal + num_fraud)
    ]
    return create_local_dataframe(spark, rows, "user_id string, label int")


@pytest.mark.parametrize(
    ("fraudsters", "held_out"), [(0, 0), (1, 0), (2, 1), (5, 1), (10, 3)]
)
def test_holds_out_a_quarter_of_each_class_rounded_half_up(spark, fraudsters, held_out):
    rows = with_subset(labels(spark, 200, fraudsters)).collect()
    sizes = Counter((row.label, row.subset) for row in rows)
    assert (sizes[-1, "test"], sizes[-1, "train"]) == (50, 150)
    assert (sizes[1, "test"], sizes[1, "train"]) == (held_out, fraudsters - held_out)


def test_fold_sizes_differ_by_at_most_one(spark):
    sizes = Counter(
        (row.label, row.fold) for row in with_fold(labels(spark, 200, 2)).collect()
    )
    assert sizes == {(-1, 0): 67, (-1, 1): 67, (-1, 2): 66, (1, 0): 1, (1, 1): 1}


@pytest.mark.parametrize("assign", [with_subset, with_fold])
def test_assignment_is_independent_of_partitioning_and_slicing(spark, cramped, assign):
    repartitioned_df = labels(cramped, 200, 40).repartition(5)
    assert_same_rows(assign(labels(spark, 200, 40)), assign(repartitioned_df))


def test_different_seeds_produce_independent_splits(spark):
    def get_holdout_ids(seed):
        rows = (
            with_subset(labels(spark, 2000, 0), seed)
            .filter("subset = 'test'")
            .collect()
        )
        return {row.user_id for row in rows}

    assert len(get_holdout_ids(42) & get_holdout_ids(52)) == pytest.approx(
        2000 / 16, abs=35
    )


def test_rejects_invalid_fold_count_and_test_share(spark):
    with pytest.raises(ValueError, match="two folds"):
        with_fold(labels(spark, 4, 4), folds=1)
    with pytest.raises(ValueError, match="between 0 and 1"):
        with_subset(labels(spark, 4, 4), test_share=1)
