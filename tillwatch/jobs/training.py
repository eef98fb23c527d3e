"""Model training and holdout evaluation jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwatch.ml.assessment import HOLDOUT_SEEDS, repeated_holdout
from tillwatch.ml.model import DEFAULT_SETTINGS, FraudModel, TreeSettings
from tillwatch.ml.tuning import FULL_SEARCH, Search, SearchResult, tune
from tillwatch.operators.features import FeatureTable
from tillwatch.operators.metrics import summarise_runs
from tillwatch.runtime.scratch import materialise, scratch_scope
from tillwatch.sources.feature_store import FeatureStore
from tillwatch.sources.reports import Report


def train_model(
    spark: SparkSession,
    feature_location: str,
    model_location: str,
    search: Search = FULL_SEARCH,
) -> SearchResult:
    """Tune hyperparameters on all labelled users in the feature store and save the best model."""
    with scratch_scope(spark):
        result = tune(_load_labelled_users(spark, feature_location), search)
    result.model.save(spark, model_location)
    return result


def fit_model(
    spark: SparkSession,
    feature_location: str,
    model_location: str,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> None:
    """Fit and save one model, for example to retrain with previously tuned hyperparameters."""
    with scratch_scope(spark):
        model = FraudModel.fit(_load_labelled_users(spark, feature_location), settings)
    model.save(spark, model_location)


def evaluate_training(
    spark: SparkSession,
    feature_location: str,
    report_location: str,
    search: Search = FULL_SEARCH,
    seeds: Sequence[int] = HOLDOUT_SEEDS,
) -> Report:
    """Estimate the performance of ``train_model`` on unseen users using repeated holdout.

    The report has the sections ``runs``, with the metrics and confusion counts of each seed, and
    ``summary``, with each metric's mean and standard deviation.
    """
    with scratch_scope(spark):
        runs = repeated_holdout(
            _load_labelled_users(spark, feature_location), search, seeds
        )
        runs = materialise(runs, "holdout-runs")
        return Report.write(
            spark, report_location, {"runs": runs, "summary": summarise_runs(runs)}
        )


def _load_labelled_users(spark: SparkSession, feature_location: str) -> FeatureTable:
    return FeatureStore(spark, feature_location).read().labelled().materialised()
