"""Batch scoring job: recommend actions from stored features and a saved model, and apply locks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.ml.model import FraudModel
from tillwatch.operators.decisions import (
    DEFAULT_COSTS,
    LOCK_USER,
    LOCKED,
    Costs,
    with_action,
)
from tillwatch.operators.features import FeatureTable
from tillwatch.runtime.scratch import materialise, scratch_scope
from tillwatch.schema import USERS
from tillwatch.sources.feature_store import FeatureStore, UserIds
from tillwatch.sources.store import Store


def patrol(
    spark: SparkSession,
    feature_location: str,
    model_location: str,
    costs: Costs = DEFAULT_COSTS,
    user_ids: UserIds = None,
) -> DataFrame:
    """Recommend an action for every user in the feature store, or only for ``user_ids``.

    Returns:
        ``user_id, label, transaction_count, probability, action``. The label is for comparison
        only and is never passed to the model. Users missing from the feature store are omitted.

    Raises:
        FileNotFoundError: the model or the features are missing.
        ValueError: the feature vocabulary does not match the model's.
    """
    model = FraudModel.load(spark, model_location)
    store = FeatureStore(spark, feature_location)
    scored_df = model.score(
        FeatureTable.from_columns(store.features(user_ids), store.vocabulary)
    )
    labelled_df = scored_df.join(store.labels(user_ids), "user_id")
    decisions = with_action(labelled_df, "probability", costs)
    return decisions.select(
        "user_id", "label", "transaction_count", "probability", "action"
    )


def get_user_action(
    spark: SparkSession,
    feature_location: str,
    model_location: str,
    user_id: str,
    costs: Costs = DEFAULT_COSTS,
) -> str | None:
    """Return the recommended action for one user, or None if they are not in the feature store."""
    decision = patrol(spark, feature_location, model_location, costs, user_id).first()
    return decision["action"] if decision else None


def lock_users(spark: SparkSession, store_location: str, decisions: DataFrame) -> None:
    """Set ``state`` to ``LOCKED`` for stored users whose ``action`` is ``LOCK_USER``.

    Never unlocks or inserts users. Skips the write if all target users are already locked.
    """
    users_table = Store(spark, store_location).writable(USERS)
    ids_to_lock = decisions.filter(col("action") == LOCK_USER).select(
        col("user_id").alias("id")
    )
    with scratch_scope(spark):
        accounts = users_table.read_keys(materialise(ids_to_lock.distinct(), "to-lock"))
        updates = accounts.filter(col("state") != LOCKED).withColumn(
            "state", lit(LOCKED)
        )
        updates = materialise(updates, "locked")
        if not updates.isEmpty():
            users_table.upsert(updates, ["id"])
