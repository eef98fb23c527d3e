"""Map fraud probabilities to the action with the lowest expected cost."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from tillwatch.functions.labels import LABELS
from tillwatch.operators.metrics import threshold_counts
from tillwatch.operators.skew import broadcast_join_bounded
from tillwatch.operators.versions import max_row_per_key
from tillwatch.runtime.frames import create_local_dataframe

LOCK_USER = "LOCK_USER"
ALERT_AGENT = "ALERT_AGENT"
NONE = "NONE"
ACTIONS = (LOCK_USER, ALERT_AGENT, NONE)

# The account state after LOCK_USER has been applied.
LOCKED = "LOCKED"


@dataclass(frozen=True)
class Costs:
    """Misclassification costs, expressed as negative utilities.

    With the defaults, a user is locked at a probability of 0.6 or higher. Alerting an agent is
    never cheaper than doing nothing, so it is chosen only by the tie-break at exactly 0. It
    replaces ``NONE`` when a false positive costs at least as much as a false negative.
    """

    false_positive: float = -10
    false_negative: float = -15

    def utilities(self, probability: Column) -> tuple[Column, Column, Column]:
        """Return the expected utilities of the three ``ACTIONS``."""
        return (
            (1 - probability) * float(self.false_negative),
            probability * float(self.false_negative),
            probability * float(self.false_positive),
        )

    def best_action(self, probability: Column) -> Column:
        """Return the action with the highest utility, breaking ties in ``ACTIONS`` order.

        Invalid probabilities return null. NaN would otherwise compare greater than any number.
        """
        lock, alert, none = self.utilities(probability)
        best = when(lock >= greatest(alert, none), LOCK_USER).when(
            alert >= none, ALERT_AGENT
        )
        return when(_is_probability(probability), best.otherwise(NONE))


DEFAULT_COSTS = Costs()


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Filter the score log to rows whose score is in [0, 1]."""
    return scores.filter(_is_probability(col("score")))


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return ``user_id, score_id, scored_at, score`` for each user's latest valid score."""
    valid_scores = filter_valid_scores(scores).select(
        "user_id", "score_id", "scored_at", "score"
    )
    return max_row_per_key(valid_scores, "user_id", ["scored_at", "score_id"])


def with_utilities(
    df: DataFrame, probability_col: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Add the expected utility of each action and the best ``action``."""
    names = ("lock_utility", "alert_utility", "none_utility")
    utilities = dict(zip(names, costs.utilities(col(probability_col))))
    return with_action(df.withColumns(utilities), probability_col, costs)


def with_action(
    df: DataFrame, probability_col: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Add the best ``action`` for the fraud probability in ``probability_col``."""
    return df.withColumn("action", costs.best_action(col(probability_col)))


def sweep_policies(users: DataFrame, policies: Sequence[Costs]) -> DataFrame:
    """Count the users assigned to each action under each policy, in a single pass.

    Args:
        users: one row per user, with ``score`` and ``is_fraudster`` (null if unknown).
    """
    actions = [costs.best_action(col("score")) for costs in policies]
    decisions = users.select(
        "is_fraudster", posexplode(array(*actions)).alias("no", "action")
    )
    counts = decisions.groupBy("no", "action").agg(
        count("*").alias("user_count"),
        count_if("is_fraudster").alias("fraudster_count"),
        count_if(col("is_fraudster").isNull()).alias("unknown_count"),
    )
    grid = create_local_dataframe(
        users.sparkSession,
        [
            (policy_index, costs.false_positive, costs.false_negative, action)
            for (policy_index, costs), action in product(enumerate(policies), ACTIONS)
        ],
        "no int, cost_fp double, cost_fn double, action string",
    )
    return broadcast_join_bounded(grid, counts, ["no", "action"]).fillna(0).drop("no")


def count_action_outcomes(decisions: DataFrame) -> DataFrame:
    """Count users by ``label`` and ``action``, and add the total for each class."""
    grid = create_local_dataframe(
        decisions.sparkSession, product(LABELS, ACTIONS), "label int, action string"
    )
    counts = decisions.groupBy("label", "action").agg(count("*").alias("user_count"))
    class_total = F.sum("user_count").over(Window.partitionBy("label"))
    outcome_counts = broadcast_join_bounded(grid, counts, ["label", "action"]).fillna(0)
    return outcome_counts.withColumn("class_users", class_total)


def find_best_lock_thresholds(
    predictions: DataFrame, keys: Sequence[str], costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Find the lock threshold that would have maximised utility in each run.

    Ties go to the threshold that locks the fewest users. A null threshold means no user is locked.
    """

    def build_candidate(threshold: Column, tp: Column, fp: Column) -> Column:
        fn = col("positives") - tp
        utility = costs.false_positive * fp + costs.false_negative * fn
        return struct(
            (-utility).alias("cost"),
            (tp + fp).alias("locked_count"),
            threshold.alias("threshold"),
            fp.alias("fp"),
            fn.alias("fn"),
            utility.alias("utility"),
        )

    zero = lit(0).cast("bigint")
    candidate = least(
        build_candidate(col("threshold"), col("tp"), col("fp")),
        build_candidate(lit(None).cast("double"), zero, zero),
    )
    best = (
        threshold_counts(predictions, keys)
        .groupBy(*keys)
        .agg(F.min(candidate).alias("best"))
    )
    fields = ("threshold", "locked_count", "fp", "fn", "utility")
    return best.select(*keys, *[f"best.{field}" for field in fields])


def _is_probability(score: Column) -> Column:
    return score.between(0.0, 1.0)
