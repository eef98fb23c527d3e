"""Streaming jobs that maintain the latest recommended action for each user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillwatch.jobs.features import compute_features
from tillwatch.jobs.updates import merge_feed
from tillwatch.ml.model import FraudModel
from tillwatch.operators.decisions import (
    DEFAULT_COSTS,
    Costs,
    latest_scores,
    with_action,
)
from tillwatch.operators.features import PAYMENT_INPUT_COLUMNS
from tillwatch.operators.joins import one_to_one_join
from tillwatch.runtime.scratch import materialise
from tillwatch.schema import PAYMENTS
from tillwatch.sources.buckets import COMPRESSION
from tillwatch.sources.store import Store
from tillwatch.streaming import runner

# Output table names and schemas.
LATEST_ACTIONS = "latest_actions"
_LATEST_ACTIONS_SCHEMA = "user_id string, score_id bigint, scored_at timestamp_ntz, score double, action string"
PATROL_ACTIONS = "patrol_actions"
_PATROL_ACTIONS_SCHEMA = (
    "user_id string, transaction_count bigint, probability double, action string"
)


def track_latest_actions(
    scores: DataFrame,
    store_location: str,
    costs: Costs = DEFAULT_COSTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each user's latest valid score and its action into ``LATEST_ACTIONS``.

    Spark's state store holds one score per user, so a late-arriving older score is ignored.
    Each micro-batch updates only the users that have a score in it.
    """
    actions_table = Store(scores.sparkSession, store_location).table(LATEST_ACTIONS)
    actions_table.create_if_missing(_LATEST_ACTIONS_SCHEMA)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        # A replayed batch must be read again to rebuild the state. The upsert is idempotent.
        actions_table.upsert(with_action(batch, "score", costs), ["user_id"])

    return runner.start(
        latest_scores(scores), process_batch, store_location, LATEST_ACTIONS, interval
    )


def patrol_feed(
    feed: DataFrame,
    source_location: str,
    model_location: str,
    store_location: str,
    costs: Costs = DEFAULT_COSTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Rescore users as their payments arrive, and upsert their actions into ``PATROL_ACTIONS``.

    The table has one row per user with a payment from the feed. The features cover all of
    that user's payments, and use the vocabulary saved with the model. The feed is merged into a
    branch of the source's payments table, so the source itself does not change.
    """
    spark = feed.sparkSession
    source = Store(spark, source_location)
    model = FraudModel.load(spark, model_location)
    actions_table = Store(spark, store_location).table(PATROL_ACTIONS)
    actions_table.create_if_missing(_PATROL_ACTIONS_SCHEMA)
    branch = Store(spark, f"{store_location}/{PATROL_ACTIONS}_inputs")
    if not branch.has(PAYMENTS.name):
        source.branch(branch.location, PAYMENTS)

    def refresh_actions(affected_users: DataFrame, payments: DataFrame) -> None:
        actions = with_action(
            _score_feed_users(payments, source, model), "probability", costs
        )
        actions_table.upsert(actions, ["user_id"], delete=affected_users)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        merge_feed(branch.table(PAYMENTS.name), batch, refresh_actions)

    return runner.start(feed, process_batch, store_location, PATROL_ACTIONS, interval)


def _score_feed_users(
    payments: DataFrame, source: Store, model: FraudModel
) -> DataFrame:
    """Score users with feed payments. Filtering after aggregation avoids shuffling the payments."""
    payments = materialise(
        payments.select(*PAYMENT_INPUT_COLUMNS, "message_no"), "payments", COMPRESSION
    )
    feed_payments = payments.filter(col("message_no").isNotNull())
    feed_users = materialise(feed_payments.select("user_id").distinct(), "feed-owners")
    features = compute_features(
        source,
        model.vocabulary,
        payments=payments,
        users=one_to_one_join(
            source.read("users"), feed_users.toDF("id"), "id", "left_semi"
        ),
    )
    scores = model.score(features).select("user_id", "transaction_count", "probability")
    # Materialise the scores, or Spark pushes the join below scoring and sorts all features.
    return one_to_one_join(
        materialise(scores, "scores"), feed_users, "user_id", "left_semi"
    )
