"""Gradient-boosted trees trained on the feature table."""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, greatest, least, lit, transform, when

from tillwatch.functions.labels import FRAUDSTER, NORMAL, predicted_label
from tillwatch.operators.features import FeatureTable, feature_names, feature_values
from tillwatch.operators.splits import DEFAULT_SEED
from tillwatch.operators.vocabulary import Vocabulary
from tillwatch.runtime.scratch import materialise
from tillwatch.runtime.session import get_cache_capacity_bytes, enable_checkpoints
from tillwatch.sources.commits import get_published_dir, publishing

# Sentinel for ``positive_weight``: use the ratio of normal users to fraudsters in the training set.
BALANCED = None

# MLlib requires finite values and sums adjacent ones to compute split thresholds. Nulls are
# replaced with a sentinel below all real values, so that a tree split can isolate them.
_MAX_FEATURE_VALUE = sys.float_info.max / 4
MISSING_VALUE = -sys.float_info.max / 2

# Enough memory for the split statistics of a full level of a deep tree, to reduce data passes.
_SPLIT_STATS_MEMORY_MB = 512

_MAX_USERS_PER_TASK = 500_000

# Approximate MLlib cache usage per fit: a bin index per feature and recent predictions per user.
_CACHED_BYTES_PER_FEATURE = 4
_CACHED_BYTES_PER_USER = 200
# Leave the remaining memory as headroom for sorting and unevenly distributed partitions.
_CACHE_MEMORY_FRACTION = 0.7


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. The defaults give a small model that needs few passes over the data.

    Attributes:
        subsample: the fraction of users sampled to train each tree.
        positive_weight: the weight of a fraudster relative to a normal user, or ``BALANCED``.
        column_share: the fraction of features considered at each split.
        min_leaf_users: the minimum number of users in each child of a split.
        min_gain: the minimum variance reduction required for a split.
    """

    max_depth: int = 3
    learning_rate: float = 0.3
    subsample: float = 1.0
    trees: int = 15
    positive_weight: float | None = 2.0
    column_share: float = 1.0
    min_leaf_users: int = 10
    min_gain: float = 0.0


DEFAULT_SETTINGS = TreeSettings()


class ClassSizes(NamedTuple):
    """The number of users in each class."""

    normal: int
    fraudsters: int

    @classmethod
    def of(cls, table: FeatureTable) -> ClassSizes:
        counts = [count_if(col("label") == label) for label in (NORMAL, FRAUDSTER)]
        return cls(*table.rows.agg(*counts).first())

    def resolve(self, positive_weight: float | None) -> float:
        """Resolve ``positive_weight`` to a number. ``BALANCED`` gives 1.0 if a class is empty."""
        if positive_weight is not BALANCED:
            return float(positive_weight)
        return self.normal / self.fraudsters if min(self) else 1.0


class LabelledExamples(NamedTuple):
    """Labelled users in MLlib format: a ``features`` vector and a ``label`` of 0 or 1."""

    rows: DataFrame
    sizes: ClassSizes
    vocabulary: Vocabulary

    @classmethod
    def of(cls, table: FeatureTable, *extra_cols: str) -> LabelledExamples:
        return cls(
            _build_examples(table, *extra_cols), ClassSizes.of(table), table.vocabulary
        )

    def materialised(self) -> LabelledExamples:
        return self._replace(rows=materialise(self.rows, "examples"))

    def weighted(self, positive_weight: float | None) -> DataFrame:
        """Return the training rows with a ``weight`` column.

        MLlib samples by row position. Deterministic partitioning and ordering make the fit
        independent of the storage layout and let a lost partition be recomputed with the same sample.

        Raises:
            ValueError: there are no rows.
        """
        if not sum(self.sizes):
            raise ValueError("There are no labelled users to learn from")
        weight = when(col("label") == 1, self.sizes.resolve(positive_weight)).otherwise(
            1.0
        )
        return (
            self.rows.repartition(_partition_count(sum(self.sizes)), "user_id")
            .sortWithinPartitions("user_id")
            .withColumn("weight", weight)
        )


@dataclass(frozen=True)
class FraudModel:
    """A fitted tree ensemble and the vocabulary used to build its features."""

    trees: GBTClassificationModel
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        table: FeatureTable,
        settings: TreeSettings = DEFAULT_SETTINGS,
        seed: int = DEFAULT_SEED,
    ) -> FraudModel:
        """Fit a model on all labelled users in the table.

        Raises:
            ValueError: no user has a label.
        """
        return cls.fit_examples(LabelledExamples.of(table), settings, seed)

    @classmethod
    def fit_examples(
        cls, examples: LabelledExamples, settings: TreeSettings, seed: int
    ) -> FraudModel:
        """Fit a model on prepared examples, which can be reused across fits."""
        enable_checkpoints(examples.rows.sparkSession)
        estimator = GBTClassifier(
            weightCol="weight",
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            subsamplingRate=settings.subsample,
            maxIter=settings.trees,
            featureSubsetStrategy=str(float(settings.column_share)),
            minInstancesPerNode=settings.min_leaf_users,
            minInfoGain=settings.min_gain,
            maxMemoryInMB=_SPLIT_STATS_MEMORY_MB,
            seed=seed,
        )
        return cls(
            estimator.fit(examples.weighted(settings.positive_weight)),
            examples.vocabulary,
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> FraudModel:
        """Load the latest model saved at ``location``.

        Raises:
            FileNotFoundError: no model has been saved there.
        """
        model_dir = get_published_dir(spark, location)
        trees = GBTClassificationModel.read().session(spark).load(f"{model_dir}/trees")
        return cls(trees, Vocabulary.load(spark, model_dir))

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the trees and vocabulary, atomically replacing any previous model."""
        with publishing(spark, location) as model_dir:
            self.trees.write().session(spark).save(f"{model_dir}/trees")
            self.vocabulary.save(spark, model_dir)

    def score(self, table: FeatureTable) -> DataFrame:
        """Return the table's rows with fraud ``probability`` and ``prediction`` columns.

        Raises:
            ValueError: the table's vocabulary does not match the model's.
        """
        self._require_same_vocabulary(table)
        scored_df = self.trees.transform(
            table.rows.withColumn("features", feature_vector())
        )
        return (
            scored_df.drop("features", "rawPrediction")
            .withColumn("probability", vector_to_array("probability")[1])
            .withColumn("prediction", predicted_label(col("probability")))
        )

    def measure(self, table: FeatureTable, evaluator: Evaluator) -> float:
        """Apply an MLlib evaluator to the labelled users, encoding fraud as 1 and normal as 0."""
        self._require_same_vocabulary(table)
        return evaluator.evaluate(self.trees.transform(_build_examples(table)))

    def log_losses(self, table: FeatureTable) -> list[float]:
        """Return the mean log loss on the labelled users after each boosting round."""
        self._require_same_vocabulary(table)
        examples = _build_examples(table).withColumn("weight", lit(1.0))
        # MLlib reports the deviance, which is twice the log loss.
        return [deviance / 2 for deviance in self.trees.evaluateEachIteration(examples)]

    def importances(self) -> dict[str, float]:
        """Return normalised gain-based feature importances; all 0 if the model has no splits."""
        names = feature_names(self.vocabulary)
        return dict(
            zip(names, self.trees.featureImportances.toArray().tolist(), strict=True)
        )

    def _require_same_vocabulary(self, table: FeatureTable) -> None:
        if table.vocabulary != self.vocabulary:
            raise ValueError(
                "The features have other categories than the model was trained on. "
                "Build them with the model's vocabulary, or train a new model."
            )


def max_concurrent_fits(table: FeatureTable, num_users: float) -> int:
    """Estimate how many concurrent fits on ``num_users`` users executor memory can support.

    A fit scans its cached data once per level of each tree. Above this limit, concurrent fits
    evict each other's cached partitions, and every scan reads from disk.
    """
    num_features = len(feature_names(table.vocabulary))
    bytes_per_fit = max(num_users, 1) * (
        _CACHED_BYTES_PER_USER + _CACHED_BYTES_PER_FEATURE * num_features
    )
    return max(
        int(
            _CACHE_MEMORY_FRACTION
            * get_cache_capacity_bytes(table.rows.sparkSession)
            / bytes_per_fit
        ),
        1,
    )


def feature_vector() -> Column:
    """Return all features of a row as an MLlib vector."""

    def clamp_and_impute(value: Column) -> Column:
        clamped = least(
            greatest(value, lit(-_MAX_FEATURE_VALUE)), lit(_MAX_FEATURE_VALUE)
        )
        return when(value.isNull(), MISSING_VALUE).otherwise(clamped)

    return array_to_vector(transform(feature_values(), clamp_and_impute))


def _build_examples(table: FeatureTable, *extra_cols: str) -> DataFrame:
    is_fraudster = (col("label") == FRAUDSTER).cast("double")
    return table.labelled().rows.select(
        "user_id",
        is_fraudster.alias("label"),
        feature_vector().alias("features"),
        *extra_cols,
    )


def _partition_count(num_users: int) -> int:
    """Return a partition count that scales both the number and size of tasks with the data.

    Each tree level takes one pass, in which every task adds the cost of sending split statistics.
    """
    return math.ceil(max(math.sqrt(num_users / 1000), num_users / _MAX_USERS_PER_TASK))
