"""DuckDB SQL reference queries for ``plans.evaluation``."""

PREDICTIONS = """
verdicts AS (
    SELECT model_name, run_no, is_fraudster AS fraud, prediction = 1 AS accused,
           CASE WHEN NOT isnan(score) THEN score END AS score, coalesce(weight, 1) AS weight
    FROM (SELECT DISTINCT * FROM model_scores) JOIN users ON id = user_id
)"""

THRESHOLDS = f"""{PREDICTIONS},
thresholds AS (
    SELECT DISTINCT model_name, run_no, score AS threshold,
           count(*) FILTER (fraud) OVER downwards AS tp,
           count(*) FILTER (NOT fraud) OVER downwards AS fp,
           count(*) FILTER (fraud) OVER run AS positives,
           count(*) FILTER (NOT fraud) OVER run AS negatives
    FROM verdicts WHERE score IS NOT NULL
    WINDOW run AS (PARTITION BY model_name, run_no),
           downwards AS (PARTITION BY model_name, run_no ORDER BY score DESC)
)"""

# Per-score counts used to fit the calibration.
SCORE_STEPS = f"""
WITH {PREDICTIONS}
SELECT model_name, run_no, score, count(*) AS row_count, count(*) FILTER (fraud) AS fraudster_count
FROM verdicts WHERE score BETWEEN 0 AND 1
GROUP BY ALL ORDER BY ALL
"""


def _build_metrics_query(weight: str) -> str:
    """Build the metrics query, computing ROC AUC and average precision as means over positives."""
    return f"""
WITH {PREDICTIONS},
weighted AS (SELECT *, {weight}::DOUBLE AS w FROM verdicts WHERE isfinite(w) AND w > 0),
cells AS (
    SELECT model_name, run_no, sum(w) AS total,
           sum(w * (fraud AND accused)::INTEGER) AS tp,
           sum(w * (NOT fraud AND accused)::INTEGER) AS fp,
           sum(w * (fraud AND NOT accused)::INTEGER) AS fn,
           sum(w * (NOT fraud AND NOT accused)::INTEGER) AS tn
    FROM weighted GROUP BY ALL
),
ranked AS (
    SELECT *, sum(w) FILTER (fraud) OVER downwards / sum(w) OVER downwards AS precision_at,
           coalesce(sum(w) FILTER (NOT fraud) OVER upwards, 0) AS normal_at_most,
           coalesce(sum(w) FILTER (NOT fraud) OVER tied, 0) AS normal_tied,
           sum(w) FILTER (NOT fraud) OVER (PARTITION BY model_name, run_no) AS normal
    FROM weighted WHERE score IS NOT NULL
    WINDOW downwards AS (PARTITION BY model_name, run_no ORDER BY score DESC),
           upwards AS (PARTITION BY model_name, run_no ORDER BY score),
           tied AS (PARTITION BY model_name, run_no, score)
),
ranking AS (
    SELECT model_name, run_no,
           sum(w * (normal_at_most - normal_tied / 2) / normal) / sum(w) AS roc_auc,
           sum(w * precision_at) / sum(w) AS avg_precision
    FROM ranked WHERE fraud AND normal > 0 GROUP BY ALL
)
SELECT model_name, run_no, total, roc_auc, avg_precision,
       coalesce(
           (tp * tn - fp * fn) / nullif(sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0
       ) AS matthews,
       4 * (fp + fn) / total AS mse,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM cells LEFT JOIN ranking USING (model_name, run_no)"""


_METRIC_COLUMNS = "roc_auc, avg_precision, matthews, mse, f1_score"

EVALUATE_MODELS = f"""
SELECT model_name, run_no, total::BIGINT AS row_count, {_METRIC_COLUMNS} FROM ({_build_metrics_query("1")})
"""

EVALUATE_MODELS_WEIGHTED = f"""
SELECT model_name, run_no, total AS total_weight, {_METRIC_COLUMNS} FROM ({_build_metrics_query("weight")})
"""

THRESHOLD_CURVES = f"""
WITH {THRESHOLDS}
SELECT model_name, run_no, threshold, tp, fp, tp / (tp + fp) AS precision_at,
       tp / nullif(positives, 0) AS recall, fp / nullif(negatives, 0) AS false_positive_rate
FROM thresholds
"""

CONFUSION_MATRIX = f"""
WITH {PREDICTIONS},
counted AS (
    SELECT model_name, run_no, 2 * fraud::INTEGER - 1 AS label,
           2 * accused::INTEGER - 1 AS prediction, 1 AS n
    FROM verdicts
    UNION ALL
    SELECT DISTINCT model_name, run_no, unnest([1, 1, -1, -1]), unnest([1, -1, 1, -1]), 0
    FROM verdicts
)
SELECT model_name, run_no, label, prediction, sum(n)::BIGINT AS row_count,
       sum(n) / nullif(sum(sum(n)) OVER (PARTITION BY model_name, run_no, label), 0) AS class_share
FROM counted GROUP BY 1, 2, 3, 4
"""

SCORE_SUMMARY = f"""
SELECT model_name, metric, count(value) AS runs,
       avg(value) AS mean_value, stddev_samp(value) AS std_value,
       (round_even(mean_value, 2) + 0)::VARCHAR || '±' || round_even(std_value, 2)::VARCHAR
           AS summary
FROM ({EVALUATE_MODELS}) UNPIVOT INCLUDE NULLS (value FOR metric IN ({_METRIC_COLUMNS}))
GROUP BY 1, 2
"""
