"""Stratified train/test splits and cross-validation folds for labelled users.

Users are ordered within their class by a hash of seed and id, so the result depends only on the
users, labels and seed. Row order, partitioning and task retries do not affect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from tillwatch.functions.numbers import decimal_fraction
from tillwatch.operators.windows import with_row_numbers

DEFAULT_SEED = 42
TEST_FRACTION = 0.25
NUM_FOLDS = 3


def with_subset(
    labels: DataFrame, seed: int = DEFAULT_SEED, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Add ``subset``: "test" for ``test_share`` of each class, rounded half up, else "train"."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, but is {test_share}")
    is_test = col("row_no") <= F.round(col("group_size") * decimal_fraction(test_share))
    subset = when(is_test, "test").otherwise("train")
    return _rank_randomly_within_class(labels, f"subset {seed}").select(
        *labels.columns, subset.alias("subset")
    )


def with_fold(
    labels: DataFrame, folds: int = NUM_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within a class, fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}")
    fold = ((col("row_no") - 1) % folds).cast("int")
    return _rank_randomly_within_class(labels, f"fold {seed}").select(
        *labels.columns, fold.alias("fold")
    )


def _rank_randomly_within_class(labels: DataFrame, seed: str) -> DataFrame:
    hashed = labels.withColumn("_draw", xxhash64(lit(seed), "user_id"))
    return with_row_numbers(hashed, ["label"], ["_draw", "user_id"])
