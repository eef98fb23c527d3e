"""Queries that build, store and inspect the model's features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import features as feature_job
from tillwatch.operators import one_hot, shares
from tillwatch.operators.categories import value_counts
from tillwatch.operators.versions import newest_payments
from tillwatch.operators.vocabulary import CATEGORY_COLUMNS, Vocabulary, frequent_values
from tillwatch.runtime.scratch import materialise, create_scratch_dir
from tillwatch.sources.feature_store import FeatureStore, UserIds
from tillwatch.sources.store import Store


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment categories that are frequent enough to become features."""
    return frequent_values(Store(spark, data_dir).read("payments"))


def one_hot_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index-to-category mapping for the vectors from ``one_hot_payments``."""
    return one_hot.build_one_hot_index(Store(spark, data_dir).read("payments"))


def one_hot_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each payment's currency, merchant country, source and state as a sparse 0/1 vector."""
    payments = Store(spark, data_dir).read("payments")
    one_hot_index = materialise(one_hot.build_one_hot_index(payments), "places")
    return one_hot.with_one_hot(payments, one_hot_index).select("id", "width", "ones")


def user_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's payments per currency, merchant country, source and state."""
    counts = value_counts(
        Store(spark, data_dir).read("payments"), CATEGORY_COLUMNS, ["user_id"]
    )
    return counts.withColumnRenamed("frequency", "payment_count")


def user_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each user's payments over the frequent categories."""
    payments = Store(spark, data_dir).read("payments")
    return shares.nonzero_category_shares(payments, Vocabulary.fit(payments))


def shares_with_saved_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category shares for the feed using a saved vocabulary fitted on stored payments."""
    payments, feed = Store(spark, data_dir).read_all("payments", "payment_feed")
    vocabulary_dir = create_scratch_dir(spark, "vocabulary")
    Vocabulary.fit(payments).save(spark, vocabulary_dir)
    new_payments = newest_payments(feed, ["user_id", *CATEGORY_COLUMNS])
    return shares.all_category_shares(
        new_payments, Vocabulary.load(spark, vocabulary_dir)
    )


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return its output in long format, one row per user and feature."""
    return _create_feature_store(spark, data_dir, export_csv=True).read().long_form()


def read_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored features and labels, reducing the share columns to three summary statistics."""
    return _create_feature_store(spark, data_dir).read().overview()


def lookup_user_features(
    spark: SparkSession, data_dir: str, user_ids: UserIds = None
) -> DataFrame:
    """Look up stored features for ``user_ids``, defaulting to the users in ``fraudsters``."""
    requested_ids = (
        Store(spark, data_dir).read("fraudsters") if user_ids is None else user_ids
    )
    return _create_feature_store(spark, data_dir).read(requested_ids).long_form()


def feature_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export features and labels to CSV, read them back and summarise the result."""
    return _create_feature_store(spark, data_dir, export_csv=True).read_csv().describe()


def feature_class_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's mean between fraudsters and other users."""
    return (
        feature_job.compute_features(Store(spark, data_dir)).labelled().class_contrast()
    )


def _create_feature_store(
    spark: SparkSession, data_dir: str, export_csv: bool = False
) -> FeatureStore:
    location = create_scratch_dir(spark, "feature-store")
    return feature_job.build_feature_store(
        spark, data_dir, location, export_csv=export_csv
    )
