"""Queries that evaluate the classifier runs in the score log against the users' labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.operators import metrics
from tillwatch.operators.calibration import calibrate
from tillwatch.operators.metrics import METRICS, RUN_KEYS
from tillwatch.sources.store import Store


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, average precision, Matthews correlation, MSE and F1 for each run."""
    run_metrics = metrics.evaluate(logged_verdicts(spark, data_dir), RUN_KEYS)
    return run_metrics.select(*RUN_KEYS, col("total").alias("row_count"), *METRICS)


def evaluate_models_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the evaluation metrics for each run using the logged sample weights."""
    run_metrics = metrics.evaluate(
        logged_verdicts(spark, data_dir), RUN_KEYS, weight="weight"
    )
    return run_metrics.select(*RUN_KEYS, col("total").alias("total_weight"), *METRICS)


def threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's full ROC and precision-recall curves."""
    return metrics.threshold_curves(logged_verdicts(spark, data_dir), RUN_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's predictions by true and predicted class."""
    return metrics.confusion_matrix(logged_verdicts(spark, data_dir), RUN_KEYS)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's metrics across its runs."""
    return metrics.summarise_runs(evaluate_models(spark, data_dir), ["model_name"])


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each run's scores to its observed fraud rates.

    The decision rule assumes that scores are calibrated probabilities.
    """
    return calibrate(logged_verdicts(spark, data_dir), RUN_KEYS)


def logged_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged predictions joined with their ground-truth labels."""
    return metrics.label_logged_predictions(
        *Store(spark, data_dir).read_all("model_scores", "users")
    )
