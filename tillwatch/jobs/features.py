"""Feature engineering job: build the feature store from stored tables and exchange-rate pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.features import FeatureTable, build_features
from tillwatch.operators.rates import monthly_rates
from tillwatch.operators.vocabulary import Vocabulary
from tillwatch.runtime.scratch import scratch_scope
from tillwatch.sources.commits import get_published_dir
from tillwatch.sources.feature_store import FeatureStore
from tillwatch.sources.store import Store


def compute_features(
    store: Store,
    vocabulary: Vocabulary | None = None,
    payments: DataFrame | None = None,
    users: DataFrame | None = None,
) -> FeatureTable:
    """Build features from a store, optionally overriding its payments or users."""
    return build_features(
        store.read("payments") if payments is None else payments,
        store.read("users") if users is None else users,
        store.read("countries"),
        store.read("currency_details"),
        monthly_rates(store.read("rate_pages")),
        vocabulary,
    )


def build_feature_store(
    spark: SparkSession,
    source_location: str,
    feature_location: str,
    model_location: str | None = None,
    export_csv: bool = True,
) -> FeatureStore:
    """Atomically overwrite the stored features, labels and vocabulary, and their CSV export.

    Args:
        model_location: a saved model whose vocabulary is reused so that it can score the new
            features. If None, a new vocabulary is built from the data.
    """
    vocabulary = None
    if model_location is not None:
        vocabulary = Vocabulary.load(spark, get_published_dir(spark, model_location))
    with scratch_scope(spark):
        feature_table = compute_features(Store(spark, source_location), vocabulary)
        return FeatureStore.write(feature_table, feature_location, export_csv)
