"""Exact evaluation metrics for any binary classifier, computed for many runs at once.

The input is a predictions table with ``label`` and ``prediction`` (1 or -1), ``score`` (null if the
classifier provides none) and any ``keys`` that identify a run. Fraud is the positive class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.labels import FRAUDSTER, NORMAL, encode_label
from tillwatch.functions.numbers import nan_to_null
from tillwatch.operators.enrichment import with_user_columns
from tillwatch.operators.windows import (
    GLOBAL_WINDOW_KEY,
    materialise_for_windows,
    with_running_totals,
)

METRICS = ("roc_auc", "avg_precision", "matthews", "mse", "f1_score")

# The columns that identify a run in the score log.
RUN_KEYS = ("model_name", "run_no")

# The cells of the confusion matrix, as (label, prediction).
CONFUSION_CELLS = {
    "tp": (FRAUDSTER, FRAUDSTER),
    "fp": (NORMAL, FRAUDSTER),
    "fn": (FRAUDSTER, NORMAL),
    "tn": (NORMAL, NORMAL),
}


def label_logged_predictions(scores: DataFrame, users: DataFrame) -> DataFrame:
    """Join true labels onto the score log, dropping duplicates and unregistered users."""
    labelled = with_user_columns(scores, users, "is_fraudster", how="inner")
    return labelled.select(
        "score_id",
        *RUN_KEYS,
        encode_label(col("is_fraudster")).alias("label"),
        encode_label(col("prediction") == FRAUDSTER).alias("prediction"),
        nan_to_null("score").alias("score"),
        coalesce("weight", lit(1.0)).alias("weight"),
    ).distinct()


def evaluate(
    predictions: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return each run's ``total``, its four ``CONFUSION_CELLS`` and the five ``METRICS``.

    ``roc_auc`` gives tied pairs half credit, and ``avg_precision`` is step-wise, not trapezoidal.
    Both use only scored rows, and are null unless those rows include both classes. ``matthews`` and
    ``f1_score`` are 0 where they are undefined.

    Args:
        weight: the sample weight column. Rows without a finite, positive weight are excluded.
    """
    row_weight = lit(1)
    if weight is not None:
        row_weight = col(weight)
        predictions = predictions.filter((row_weight > 0) & (row_weight < float("inf")))

    positives = col("positives")
    negatives = col("negatives")
    cum_tp = col("positives_so_far")
    cum_fp = col("negatives_so_far")
    total_positives = col("positives_total")
    total_negatives = col("negatives_total")
    has_both_classes = (total_positives > 0) & (total_negatives > 0)
    roc_auc_term = (negatives / total_negatives) * (
        (cum_tp - positives / 2) / total_positives
    )
    avg_precision_term = (positives / total_positives) * try_divide(
        cum_tp, cum_tp + cum_fp
    )
    runs = (
        _cumulative_counts_by_score(predictions, keys, row_weight)
        .groupBy(*keys)
        .agg(
            *[F.sum(cell).alias(cell) for cell in CONFUSION_CELLS],
            F.sum(when(has_both_classes, roc_auc_term)).alias("roc_auc"),
            F.sum(when(has_both_classes, avg_precision_term)).alias("avg_precision"),
        )
    )

    tp, fp, fn, tn = (col(cell).cast("double") for cell in CONFUSION_CELLS)
    mcc_denominator = sqrt((tp + fp) * (tp + fn)) * sqrt((tn + fp) * (tn + fn))
    return runs.withColumns(
        {
            "matthews": _ratio_or_zero(tp * tn - fp * fn, mcc_denominator),
            # Labels are 1 and -1, so each misclassification has a squared error of 4.
            "mse": 4 * (fp + fn) / (tp + fp + fn + tn),
            "f1_score": _ratio_or_zero(2 * tp, 2 * tp + fp + fn),
            "total": sum(col(cell) for cell in CONFUSION_CELLS),
        }
    )


def threshold_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``tp`` and ``fp`` at or above each distinct score, returned as ``threshold``.

    ``positives`` and ``negatives`` are the class totals over all of the run's scored rows.
    """
    scored = predictions.filter(col("score").isNotNull())
    return _cumulative_counts_by_score(scored, keys, lit(1)).select(
        *keys,
        col("score").alias("threshold"),
        col("positives_so_far").alias("tp"),
        col("negatives_so_far").alias("fp"),
        col("positives_total").alias("positives"),
        col("negatives_total").alias("negatives"),
    )


def threshold_curves(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every point of each run's ROC and precision-recall curves."""
    tp, fp = col("tp"), col("fp")
    return threshold_counts(predictions, keys).select(
        *keys,
        "threshold",
        tp,
        fp,
        (tp / (tp + fp)).alias("precision_at"),
        try_divide(tp, "positives").alias("recall"),
        try_divide(fp, "negatives").alias("false_positive_rate"),
    )


def confusion_matrix(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return four rows per run, each with its ``row_count`` and its share of the true class."""
    cells = [
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            col(cell).alias("row_count"),
            try_divide(cell, _class_size(label)).alias("class_share"),
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    cell_counts = predictions.groupBy(*keys).agg(*_confusion_cell_sums(lit(1)))
    return cell_counts.select(*keys, inline(array(*cells)))


def summarise_runs(runs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each metric's mean and sample standard deviation, also as text like ``0.76±0.03``."""
    mean = avg("value")
    stddev = stddev_samp("value")
    formatted = [bround(stat, 2).cast("string") for stat in (mean, stddev)]
    return (
        runs.unpivot(list(keys), list(METRICS), "metric", "value")
        .groupBy(*keys, "metric")
        .agg(
            count("value").alias("runs"),
            mean.alias("mean_value"),
            stddev.alias("std_value"),
            concat(formatted[0], lit("±"), formatted[1]).alias("summary"),
        )
    )


def _cumulative_counts_by_score(
    predictions: DataFrame, keys: Sequence[str], row_weight: Column
) -> DataFrame:
    """Return one row per run and score, with running class totals in descending score order.

    Null scores form their own group, which counts in the confusion cells but not in those totals.
    """
    score_counts = predictions.groupBy(*keys, "score").agg(
        *_confusion_cell_sums(row_weight)
    )
    score_counts = materialise_for_windows(score_counts, "score-steps")
    is_scored = col("score").isNotNull()
    class_counts = {
        "positives": when(is_scored, _class_size(FRAUDSTER)).otherwise(0),
        "negatives": when(is_scored, _class_size(NORMAL)).otherwise(0),
    }
    score_counts = score_counts.withColumns(
        {**class_counts, "_descending": -col("score")}
    )
    sum_columns = {name: col(name) for name in class_counts}
    return with_running_totals(
        score_counts, keys or [GLOBAL_WINDOW_KEY], ["_descending"], sum_columns
    )


def _confusion_cell_sums(row_weight: Column) -> list[Column]:
    sums = []
    for cell, (label, prediction) in CONFUSION_CELLS.items():
        in_cell = (col("label") == label) & (col("prediction") == prediction)
        sums.append(F.sum(when(in_cell, row_weight).otherwise(0)).alias(cell))
    return sums


def _class_size(label: int) -> Column:
    return sum(
        col(cell)
        for cell, (true_label, _) in CONFUSION_CELLS.items()
        if true_label == label
    )


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
