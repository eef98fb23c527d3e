"""Train/test and cross-validation splits of a feature table."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from tillwatch.ml.model import ClassSizes
from tillwatch.operators.features import FeatureTable, feature_names
from tillwatch.operators.joins import check_broadcast_size
from tillwatch.operators.splits import (
    DEFAULT_SEED,
    NUM_FOLDS,
    TEST_FRACTION,
    with_fold,
    with_subset,
)
from tillwatch.runtime.scratch import materialise
from tillwatch.runtime.settings import get_shuffle_partitions

# Approximate maximum number of feature values sorted per task, at eight bytes each.
_VALUES_PER_TASK = 8_000_000


class Split(NamedTuple):
    """A train/test split: all labelled users and a predicate that selects the test set."""

    everyone: FeatureTable
    is_held_out: Column

    @property
    def train(self) -> FeatureTable:
        return self.everyone.with_rows(self.everyone.rows.filter(~self.is_held_out))

    @property
    def test(self) -> FeatureTable:
        return self.everyone.with_rows(self.everyone.rows.filter(self.is_held_out))


def hold_out(
    table: FeatureTable, seed: int = DEFAULT_SEED, test_share: float = TEST_FRACTION
) -> Split:
    """Create a stratified train/test split, adding a ``subset`` column."""
    assignment_df = with_subset(table.labelled().labels(), seed, test_share)
    return Split(_with_split_assignment(table, assignment_df), col("subset") == "test")


def cross_validation_splits(
    table: FeatureTable, folds: int = NUM_FOLDS, seed: int = DEFAULT_SEED
) -> list[Split]:
    """Create stratified k-fold splits, adding a ``fold`` column.

    Raises:
        ValueError: a class is too small to appear in every fold.
    """
    sizes = ClassSizes.of(table)
    if min(sizes) < folds:
        raise ValueError(
            f"{folds} folds need at least {folds} users of each class, "
            f"but there are {sizes.normal} normal users and {sizes.fraudsters} fraudsters"
        )
    table_with_folds = _with_split_assignment(
        table, with_fold(table.labelled().labels(), folds, seed)
    )
    return [Split(table_with_folds, col("fold") == fold) for fold in range(folds)]


def _with_split_assignment(
    table: FeatureTable, assignment_df: DataFrame
) -> FeatureTable:
    """Join the split assignment to the table, materialising a shuffle join so it runs only once."""
    lookup_df, can_broadcast = check_broadcast_size(
        materialise(assignment_df.drop("label"), "assignment")
    )
    if can_broadcast:
        return table.with_rows(table.rows.join(broadcast(lookup_df), "user_id"))
    # Spark would size partitions by compressed bytes, far below the features' in-memory size.
    num_values = lookup_df.count() * len(feature_names(table.vocabulary))
    num_partitions = max(
        math.ceil(num_values / _VALUES_PER_TASK),
        get_shuffle_partitions(lookup_df.sparkSession),
    )
    features_df, lookup_df = (
        df.repartition(num_partitions, "user_id") for df in (table.rows, lookup_df)
    )
    return table.with_rows(
        features_df.join(lookup_df.hint("merge"), "user_id")
    ).materialised()
