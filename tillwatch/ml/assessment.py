"""Model evaluation on held-out users."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit

from tillwatch.ml.model import (
    DEFAULT_SETTINGS,
    ClassSizes,
    FraudModel,
    TreeSettings,
    max_concurrent_fits,
)
from tillwatch.ml.sampling import Split, cross_validation_splits, hold_out
from tillwatch.ml.tuning import FULL_SEARCH, Search, tune
from tillwatch.operators.enrichment import with_user_columns
from tillwatch.operators.features import FeatureTable
from tillwatch.operators.metrics import evaluate
from tillwatch.operators.splits import NUM_FOLDS, TEST_FRACTION
from tillwatch.operators.vocabulary import Category, Vocabulary
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.runtime.threads import DEFAULT_PARALLELISM, map_concurrently

HOLDOUT_SEEDS = (42, 52, 62)

MAX_CATEGORY_VALUES = 1000

# Allow leaves of any size, so target leakage is detectable even with very few fraudsters.
LEAK_CHECK_SETTINGS = TreeSettings(min_leaf_users=1)


def evaluate_model(
    model: FraudModel, table: FeatureTable, weight_col: str | None = None
) -> DataFrame:
    """Return one row with the confusion counts and the five metrics on the labelled users.

    Args:
        weight_col: the name of the table's sample weight column.
    """
    return evaluate(_predict(model, table.labelled()), [], weight_col)


def repeated_holdout(
    table: FeatureTable,
    search: Search = FULL_SEARCH,
    seeds: Sequence[int] = HOLDOUT_SEEDS,
) -> DataFrame:
    """For each ``seed``, split users, tune and refit on the training set, and evaluate on the rest.

    Hyperparameter searches run concurrently, limited by the executor memory their fits need.
    """
    max_fits = max_concurrent_fits(
        table, sum(ClassSizes.of(table)) * (1 - TEST_FRACTION)
    )
    concurrent_searches = min(len(seeds), max_fits, DEFAULT_PARALLELISM)
    search = replace(
        search, parallelism=min(search.parallelism, max_fits // concurrent_searches)
    )

    def predict_holdout(seed: int) -> DataFrame:
        split = hold_out(table, seed)
        model = tune(split.train, search).model
        return _predict(model, split.test).withColumn("seed", lit(seed))

    runs = map_concurrently(
        table.rows.sparkSession, predict_holdout, seeds, concurrent_searches
    )
    return _evaluate_runs(runs, "seed")


def out_of_fold_scores(
    table: FeatureTable,
    settings: TreeSettings = DEFAULT_SETTINGS,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Score every labelled user with a model that was fitted without that user's ``fold``."""

    def score_fold(split: Split) -> DataFrame:
        scored_df = FraudModel.fit(split.train, settings).score(split.test)
        return scored_df.select("user_id", "label", "fold", "probability", "prediction")

    splits = cross_validation_splits(table, folds)
    scores = map_concurrently(table.rows.sparkSession, score_fold, splits)
    return reduce(DataFrame.unionByName, scores)


def loss_curve(split: Split, settings: TreeSettings) -> DataFrame:
    """Return train and test log loss per boosting round. ``is_best`` marks the lowest test loss."""
    model = FraudModel.fit(split.train, settings)
    train_users = sum(ClassSizes.of(split.train))
    test_users = sum(ClassSizes.of(split.test))
    train_losses = model.log_losses(split.train)
    test_losses = model.log_losses(split.test)
    best_index = test_losses.index(min(test_losses))
    rows = [
        (index + 1, train_users, test_users, *losses, index == best_index)
        for index, losses in enumerate(zip(train_losses, test_losses))
    ]
    schema = (
        "round_no int, train_users bigint, test_users bigint, "
        "train_loss double, test_loss double, is_best boolean"
    )
    return create_local_dataframe(split.everyone.rows.sparkSession, rows, schema)


def rank_feature_importances(spark: SparkSession, model: FraudModel) -> DataFrame:
    """Rank features by descending importance, breaking ties by name."""
    ranked = sorted(
        model.importances().items(), key=lambda entry: (-entry[1], entry[0])
    )
    rows = [(*entry, rank) for rank, entry in enumerate(ranked, start=1)]
    return create_local_dataframe(
        spark, rows, "feature string, importance double, feature_rank int"
    )


def compare_with_user_column(
    split: Split,
    users: DataFrame,
    column: str,
    settings: TreeSettings = LEAK_CHECK_SETTINGS,
) -> DataFrame:
    """Evaluate a model ``variant`` with and without a ``users`` column as a categorical feature.

    A jump to perfect metrics indicates target leakage through the column.

    Raises:
        ValueError: the column has more than ``MAX_CATEGORY_VALUES`` distinct training values.
    """
    variants = {
        f"without_{column}": split,
        f"with_{column}": _with_one_hot_category(split, users, column),
    }

    def predict_holdout(variant: str) -> DataFrame:
        variant_split = variants[variant]
        model = FraudModel.fit(variant_split.train, settings)
        return _predict(model, variant_split.test).withColumn("variant", lit(variant))

    runs = map_concurrently(users.sparkSession, predict_holdout, variants)
    return _evaluate_runs(runs, "variant")


def _with_one_hot_category(split: Split, users: DataFrame, column: str) -> Split:
    """One-hot encode the column, using only the values present in the training set."""
    name = f"user_{column}"
    cast_users_df = users.withColumn(name, col(column).cast("string"))
    df = with_user_columns(split.everyone.rows, cast_users_df, name)
    train_values = (
        df.filter(~split.is_held_out)
        .select(name)
        .dropna()
        .distinct()
        .take(MAX_CATEGORY_VALUES + 1)
    )
    if len(train_values) > MAX_CATEGORY_VALUES:
        raise ValueError(
            f"The column {column} has over {MAX_CATEGORY_VALUES} values, too many to encode"
        )
    column_vocab = Vocabulary(
        tuple(sorted(Category(name, value) for (value,) in train_values))
    )
    vocabulary = Vocabulary(
        split.everyone.vocabulary.categories + column_vocab.categories
    )
    indicators = [
        col(name).eqNullSafe(value).cast("double")
        for _, value in column_vocab.categories
    ]
    encoded_df = df.withColumn("shares", concat("shares", array(*indicators)))
    return Split(FeatureTable(encoded_df, vocabulary), split.is_held_out)


def _predict(model: FraudModel, table: FeatureTable) -> DataFrame:
    return model.score(table).withColumnRenamed("probability", "score")


def _evaluate_runs(runs: Sequence[DataFrame], key: str) -> DataFrame:
    predictions = [run.select(key, "label", "prediction", "score") for run in runs]
    metrics_df = evaluate(reduce(DataFrame.unionByName, predictions), [key])
    count_cols = {"test_users": col("total"), "test_fraudsters": col("tp") + col("fn")}
    return metrics_df.withColumns(count_cols).drop("total")
