"""DuckDB SQL reference queries for ``plans.decisions``."""

from tillwatch.plans.evaluation_sql import THRESHOLDS
from tillwatch.plans.shared_sql import LATEST_SCORES, best_action

CHOOSE_ACTIONS = f"""
SELECT DISTINCT score_id, user_id, score, (1 - score) * -15 AS lock_utility,
       score * -15 AS alert_utility, score * -10 AS none_utility, {best_action("score")} AS action
FROM model_scores WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
"""

COST_POLICY_SWEEP = f"""
WITH {LATEST_SCORES},
cases AS (
    SELECT *, unnest(['LOCK_USER', 'ALERT_AGENT', 'NONE']) AS action
    FROM (
        SELECT *, unnest([-10, -15, -30]) AS cost_fn FROM (SELECT unnest([-5, -10, -20]) AS cost_fp)
    )
)
SELECT cost_fp, cost_fn, action, count(user_id) AS user_count,
       count(user_id) FILTER (is_fraudster) AS fraudster_count,
       count(user_id) FILTER (id IS NULL) AS unknown_count
FROM cases
LEFT JOIN latest_scores ON action = {best_action("score", "cost_fp", "cost_fn")}
LEFT JOIN users ON id = user_id
GROUP BY ALL
"""

BEST_LOCK_THRESHOLD = f"""
WITH {THRESHOLDS},
candidates AS (
    SELECT model_name, run_no, threshold, tp + fp AS locked_count, fp, positives - tp AS fn
    FROM thresholds
    UNION
    SELECT model_name, run_no, NULL, 0, 0, positives FROM thresholds
)
SELECT *, -10 * fp - 15 * fn AS utility FROM candidates
QUALIFY row_number() OVER (PARTITION BY model_name, run_no ORDER BY utility DESC, locked_count) = 1
"""

APPLY_LOCK_ACTIONS = f"""
WITH {LATEST_SCORES},
decided AS (
    SELECT id AS user_id, state AS state_before,
           CASE WHEN score IS NOT NULL THEN {best_action("score")} END AS action
    FROM users LEFT JOIN latest_scores ON id = user_id
)
SELECT user_id, action, state_before,
       CASE WHEN action = 'LOCK_USER' THEN 'LOCKED' ELSE state_before END AS state,
       state <> state_before AS changed
FROM decided
"""
