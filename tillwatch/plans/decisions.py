"""Queries that map logged fraud probabilities to actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.jobs.patrol import lock_users
from tillwatch.operators import decisions
from tillwatch.operators.decisions import DEFAULT_COSTS, Costs
from tillwatch.operators.metrics import RUN_KEYS
from tillwatch.plans.evaluation import logged_verdicts
from tillwatch.runtime.scratch import materialise, create_scratch_dir
from tillwatch.schema import USERS
from tillwatch.sources.store import Store

# Grid of false positive and false negative costs around the defaults.
SWEPT_POLICIES = tuple(Costs(fp, fn) for fp in (-5, -10, -20) for fn in (-10, -15, -30))


def choose_actions(
    spark: SparkSession, data_dir: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compute the three actions' expected utilities and the best action for each logged score."""
    valid_scores = decisions.filter_valid_scores(
        Store(spark, data_dir).read("model_scores")
    )
    distinct_scores = valid_scores.select("score_id", "user_id", "score").distinct()
    return decisions.with_utilities(distinct_scores, "score", costs)


def cost_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and fraudsters assigned to each action under each cost policy."""
    scores, users = Store(spark, data_dir).read_all("model_scores", "users")
    labels = users.select(col("id").alias("user_id"), "is_fraudster")
    scored_users = decisions.latest_scores(scores).join(labels, "user_id", "left")
    results = decisions.sweep_policies(scored_users, SWEPT_POLICIES)
    return results.withColumns(
        {cost: col(cost).cast("int") for cost in ("cost_fp", "cost_fn")}
    )


def best_lock_threshold(
    spark: SparkSession, data_dir: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Find the lock threshold that minimises misclassification cost for each run."""
    return decisions.find_best_lock_thresholds(
        logged_verdicts(spark, data_dir), RUN_KEYS, costs
    )


def apply_lock_actions(
    spark: SparkSession, data_dir: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Lock users based on their latest score, and return each user's state before and after."""
    source = Store(spark, data_dir)
    store = source.branch(create_scratch_dir(spark, "store"), USERS)
    latest_scores = decisions.latest_scores(source.read("model_scores"))
    actions = decisions.with_action(latest_scores, "score", costs).select(
        "user_id", "action"
    )
    actions = materialise(actions, "actions")
    states_before = (
        store.read("users").select("id", "state").toDF("user_id", "state_before")
    )
    lock_users(spark, store.location, actions)
    states_after = store.read("users").select("id", "state").toDF("user_id", "state")
    state_changed = col("state") != col("state_before")
    return (
        states_before.join(states_after, "user_id")
        .join(actions, "user_id", "left")
        .select(
            "user_id", "action", "state_before", "state", state_changed.alias("changed")
        )
    )
