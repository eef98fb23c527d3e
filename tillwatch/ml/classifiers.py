"""Evaluation of any MLlib classifier with the same metrics as the fraud model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, log1p, signum, transform, when

from tillwatch.functions.labels import encode_label, predicted_label
from tillwatch.ml.model import (
    DEFAULT_SETTINGS,
    MISSING_VALUE,
    LabelledExamples,
    feature_vector,
)
from tillwatch.ml.sampling import Split
from tillwatch.operators.features import FeatureTable
from tillwatch.operators.metrics import evaluate
from tillwatch.operators.splits import DEFAULT_SEED
from tillwatch.runtime.threads import map_concurrently


def standard_classifiers() -> dict[str, Estimator]:
    """Return four baseline classifiers with lightweight hyperparameters."""
    tree_params = {
        "weightCol": "weight",
        "minInstancesPerNode": 5,
        "seed": DEFAULT_SEED,
    }
    linear_params = {
        "weightCol": "weight",
        "featuresCol": "linear_features",
        "maxIter": 50,
    }
    return {
        "boosted_trees": GBTClassifier(
            maxDepth=3, maxIter=15, stepSize=0.3, **tree_params
        ),
        "random_forest": RandomForestClassifier(
            maxDepth=8, numTrees=50, featureSubsetStrategy="onethird", **tree_params
        ),
        "logistic_regression": LogisticRegression(regParam=0.01, **linear_params),
        "linear_svm": LinearSVC(regParam=0.01, **linear_params),
    }


def evaluate_classifier(
    model: Transformer, table: FeatureTable, weight_col: str | None = None
) -> DataFrame:
    """Return one row with the confusion counts and the five metrics on the labelled users.

    The two ranking metrics are null if the model does not output a ``probability`` column.

    Args:
        model: any fitted classifier or pipeline that predicts 1 for fraud. Its input vector can be
            ``features`` or ``linear_features``, which is better suited to linear models.
        weight_col: the name of the table's sample weight column.
    """
    features_df = table.labelled().rows.withColumn("features", feature_vector())
    scored_df = model.transform(with_linear_features(features_df))
    score = lit(None).cast("double")
    prediction = encode_label(col("prediction") == 1)
    if "probability" in scored_df.columns:
        score = vector_to_array("probability")[1]
        prediction = predicted_label(score)
    return evaluate(
        scored_df.withColumns({"score": score, "prediction": prediction}),
        [],
        weight_col,
    )


def compare_classifiers(
    split: Split, classifiers: Mapping[str, Estimator]
) -> DataFrame:
    """Fit each ``classifier`` on the same training set and evaluate it on the test set."""
    examples = LabelledExamples.of(split.train).materialised()
    train_df = with_linear_features(examples.weighted(DEFAULT_SETTINGS.positive_weight))

    def fit_and_evaluate(name: str) -> DataFrame:
        metrics_df = evaluate_classifier(classifiers[name].fit(train_df), split.test)
        return metrics_df.select(lit(name).alias("classifier"), "*")

    results = map_concurrently(train_df.sparkSession, fit_and_evaluate, classifiers)
    return reduce(DataFrame.unionByName, results)


def with_linear_features(df: DataFrame) -> DataFrame:
    """Add ``linear_features``: signed log-scaled values followed by missing-value indicators."""
    values = vector_to_array("features")
    log_scaled = transform(
        values,
        lambda x: when(x == MISSING_VALUE, 0.0).otherwise(signum(x) * log1p(F.abs(x))),
    )
    is_missing = transform(values, lambda x: (x == MISSING_VALUE).cast("double"))
    return df.withColumn(
        "linear_features", array_to_vector(concat(log_scaled, is_missing))
    )
