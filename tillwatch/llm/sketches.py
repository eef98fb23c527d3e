"""Mergeable quantile sketches stored as DataFrame rows.

Implements DDSketch (Masson, Rim and Lee, 2019): a sketch counts non-negative values in buckets of
geometrically increasing width, so every quantile is accurate to within ``RELATIVE_ERROR``. Merging
sums the counts, which Spark partially aggregates before the shuffle. The result is independent of
row order, and a sketch has a few hundred buckets regardless of group size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, isnotnull, lit, log, when

RELATIVE_ERROR = 0.01

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values up to about 1e-9 fall into the lowest bucket, which represents zero.
_ZERO_BUCKET = math.floor(math.log(1e-9, _GAMMA))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group, as rows of ``keys``, ``bucket`` and ``count``. Ignores nulls."""
    bucket = ceil(log(value_col) / math.log(_GAMMA))
    non_null_rows = df.filter(isnotnull(value_col))
    return non_null_rows.groupBy(
        *keys, greatest(bucket, lit(_ZERO_BUCKET)).alias("bucket")
    ).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def sketch_quantiles(
    sketches: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``keys``, its total ``count``, and one quantile column per level."""
    cumulative_window = Window.partitionBy(*keys).orderBy("bucket")
    cdf = F.sum("count").over(cumulative_window) / F.sum("count").over(
        Window.partitionBy(*keys)
    )
    bucket_estimate = 2 * F.pow(_GAMMA, "bucket") / (_GAMMA + 1)
    value = when(col("bucket") > _ZERO_BUCKET, bucket_estimate).otherwise(0.0)
    quantiles = [
        F.min(when(col("_share") >= level, value)).alias(name)
        for name, level in levels.items()
    ]
    grouped = sketches.withColumn("_share", cdf).groupBy(*keys)
    return grouped.agg(F.sum("count").alias("count"), *quantiles)
