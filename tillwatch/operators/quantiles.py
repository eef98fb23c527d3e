"""Exact, linearly interpolated quantiles for groups of any size.

Spark's built-in ``percentile`` holds all distinct values of a group in one task's memory. This
module pre-aggregates by value, then finds the target ranks with a sliced running count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillwatch.functions.numbers import sum_or_zero, integer_divide
from tillwatch.operators.windows import (
    GLOBAL_WINDOW_KEY,
    materialise_for_windows,
    with_running_totals,
)
from tillwatch.runtime.scratch import materialise


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return ``keys``, ``value_count`` and one named column per quantile, ignoring null values.

    Groups with only nulls are omitted. Without keys the result is always one row.
    """
    value_counts = (
        df.filter(col(value_column).isNotNull())
        .groupBy(*keys, col(value_column).cast("double").alias("_value"))
        .agg(count("*").alias("copies"))
    )
    ranked = with_running_totals(
        materialise_for_windows(value_counts, "value-counts"),
        keys or [GLOBAL_WINDOW_KEY],
        ["_value"],
        {"copies": col("copies")},
    )
    return ranked.groupBy(*keys).agg(
        sum_or_zero("copies").alias("value_count"),
        *[
            ranked_quantile("_value", "copies", q).alias(name)
            for name, q in quantiles.items()
        ],
    )


def ranked_quantile(value_column: str, count_name: str, quantile: float) -> Column:
    """Build a quantile aggregate from running totals of ``count_name`` ordered by ``value_column``.

    The position ``(n - 1) * quantile`` is computed with integer arithmetic. A rounding error could
    push a threshold above the value it should equal, letting that value pass a strict filter.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, but got {quantile}")
    numerator, denominator = Fraction(quantile).limit_denominator().as_integer_ratio()
    position = (col(f"{count_name}_total") - 1) * numerator

    def value_at(scaled_position: Column) -> Column:
        reaches_position = col(f"{count_name}_so_far") > integer_divide(
            scaled_position, denominator
        )
        return F.min(when(reaches_position, col(value_column)))

    lower = value_at(position)
    upper = value_at(position + (denominator - 1))
    fraction = F.max(position % denominator) / denominator
    return when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)


def filter_below_quantile(
    df: DataFrame, value_column: str, quantile: float
) -> DataFrame:
    """Keep the rows whose value is strictly below the quantile, which is added as ``threshold``.

    The input is materialised first: floating-point sums may differ when recomputed, and the
    threshold must be compared with the same values it was derived from.
    """
    df = materialise(df, "untrimmed")
    threshold = exact_quantiles(df, [], value_column, {"threshold": quantile}).first()[
        "threshold"
    ]
    with_threshold = df.withColumn("threshold", lit(threshold).cast("double"))
    return with_threshold.filter(col(value_column) < col("threshold"))
