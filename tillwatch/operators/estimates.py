"""Cheaper, approximate versions of the exact operators, each with a documented error.

They scan every row but shuffle only fixed-size sketches. Row counts are always exact.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    call_function,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    try_divide,
)

from tillwatch.functions.labels import FRAUDSTER, NORMAL
from tillwatch.operators.categories import unpivot_non_null_values
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.skew import with_bucket_index
from tillwatch.operators.vocabulary import CATEGORY_COLUMNS, MIN_SHARE
from tillwatch.operators.windows import with_unsliced_running_totals
from tillwatch.runtime.scratch import materialise

# Sketches are this many times more accurate than requested, to allow for rank rounding in small
# groups.
_SAFETY_FACTOR = 10


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return ``keys``, ``value_count`` and one named column per quantile, ignoring null values.

    Each estimate is an input value whose rank is off by at most ``rank_error * value_count``.
    """
    accuracy = math.ceil(_SAFETY_FACTOR / rank_error)
    estimates = percentile_approx(value_col, list(quantiles.values()), accuracy)
    return df.groupBy(*keys).agg(
        count(value_col).alias("value_count"),
        *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
    )


def approximate_frequent_values(
    payments: DataFrame,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Find values exceeding ``min_share`` of a column's ``entries`` with a frequent-items sketch.

    The long tail of rare values is never shuffled. A share is off by at most about a tenth of
    ``min_share``, so only values that close to the threshold can be misclassified.
    """
    k = math.ceil(1 / min_share)
    max_items_tracked = 2 * _SAFETY_FACTOR * k
    top_k = call_function("approx_top_k", col("value"), lit(k), lit(max_items_tracked))
    share = col("count") / col("entries")
    return (
        unpivot_non_null_values(payments, columns)
        .groupBy("column_name")
        .agg(top_k.alias("top"), count("*").alias("entries"))
        .select("column_name", "entries", inline("top"))
        .select(
            "column_name", col("item").alias("value"), share.alias("share"), "entries"
        )
        .filter(col("share") > min_share)
    )


def approximate_users_per_value(
    payments: DataFrame, columns: Sequence[str], standard_error: float = 0.01
) -> DataFrame:
    """Count payments per value and class, and estimate their distinct users with HyperLogLog.

    The estimate is unaffected by duplicate users or by partitioning.
    """
    return (
        unpivot_non_null_values(payments, columns, ["user_id", "is_fraudster"])
        .groupBy("column_name", "value", "is_fraudster")
        .agg(
            count("*").alias("payment_count"),
            approx_count_distinct("user_id", standard_error).alias("user_estimate"),
        )
    )


def approximate_roc_auc(
    predictions: DataFrame, keys: Sequence[str], bins: int = 255
) -> DataFrame:
    """Estimate each run's ``roc_auc`` to within ``1 / bins``, without sorting its scores.

    Scores are binned by the quantiles of the fraudsters' scores, and pairs within a bin count as
    ties. Each quantile value gets its own bin, so true ties stay exact. Each remaining bin holds
    about ``1 / bins`` of the fraudsters, regardless of the score distribution.
    """
    label, score = col("label"), col("score")
    scored = materialise(
        predictions.filter(score.isNotNull()).select(*keys, label, score), "scores"
    )
    quantiles = expr(f"array({', '.join(f'{i / (bins - 1)}D' for i in range(bins))})")
    bin_edges = (
        scored.filter(label == FRAUDSTER)
        .groupBy(*keys)
        .agg(percentile_approx(score, quantiles, _SAFETY_FACTOR * bins).alias("cuts"))
    )
    with_edges = lookup_join(scored, materialise(bin_edges, "bands"), keys)
    binned = with_bucket_index(with_edges, "passed", score, col("cuts"), bins)
    is_on_edge = get("cuts", col("passed") - 1).eqNullSafe(score)
    bin_index = 2 * col("passed") - is_on_edge.cast("int")
    counts = binned.groupBy(*keys, bin_index.alias("band")).agg(
        count_if(label == FRAUDSTER).alias("fraud"),
        count_if(label == NORMAL).alias("normal"),
    )
    fraud_count = col("fraud")
    normal_count = col("normal")
    normal_share_below = try_divide(
        col("normal_so_far") - normal_count / 2, "normal_total"
    )
    return (
        with_unsliced_running_totals(counts, keys, ["band"], {"normal": normal_count})
        .groupBy(*keys)
        .agg(
            F.sum(fraud_count).alias("positives"),
            F.sum(normal_count).alias("negatives"),
            try_divide(
                F.sum(fraud_count * normal_share_below), F.sum(fraud_count)
            ).alias("roc_auc"),
        )
    )
