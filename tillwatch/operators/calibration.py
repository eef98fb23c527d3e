"""Calibration of classifier scores to probabilities that match the observed fraud rates.

Implements exact isotonic regression. With scores in ascending order, plot the cumulative fraudster
count against the cumulative row count. The best non-decreasing fit is the slope of the lower convex
hull of these points.

The hull is computed with quickhull, for all runs at once: the point farthest below a chord is a
vertex and splits the chord in two, while points on or above it are discarded. Each iteration shrinks
the search area fourfold, so the number of passes is logarithmic, and no task holds a whole run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from tillwatch.functions.labels import FRAUDSTER
from tillwatch.operators.decisions import filter_valid_scores
from tillwatch.operators.joins import lookup_join, one_to_one_join
from tillwatch.operators.windows import with_running_totals
from tillwatch.runtime.scratch import materialise


def calibrate(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit each run's fraud rate as a non-decreasing function of its score, by least squares.

    Scores that are null, NaN or outside [0, 1] are excluded. A run without fraudsters gets 0.

    Args:
        predictions_df: rows with ``label``, ``score`` and one or more ``keys`` identifying the run.

    Returns:
        Per run and distinct ``score``: ``row_count``, ``fraudster_count`` and ``calibrated``.
    """
    row_count = col("row_count")
    fraudster_count = col("fraudster_count")
    by_score = filter_valid_scores(predictions_df).groupBy(
        struct(*keys).alias("run"), "score"
    )
    counts_df = by_score.agg(
        count("*").alias("row_count"),
        count_if(col("label") == FRAUDSTER).alias("fraudster_count"),
    )
    points_df = _cumulative_sums_by_score(
        counts_df, {"x": row_count, "y": fraudster_count}
    )
    points_df = points_df.withColumn("point", _point(col("x_so_far"), col("y_so_far")))

    flagged_df = one_to_one_join(
        points_df, _find_lower_hull_vertices(points_df), ["run", "point"]
    )
    is_block_end = isnotnull("is_corner").cast("int")
    cumulative_df = _cumulative_sums_by_score(
        flagged_df.select(*counts_df.columns, "is_corner"), {"blocks": is_block_end}
    )
    blocks_df = cumulative_df.withColumn("block", col("blocks_so_far") - is_block_end)
    fraud_rate = (F.sum(fraudster_count) / F.sum(row_count)).alias("calibrated")
    calibrated_df = lookup_join(
        blocks_df, blocks_df.groupBy("run", "block").agg(fraud_rate), ["run", "block"]
    )
    return calibrated_df.select(
        "run.*", "score", row_count, fraudster_count, "calibrated"
    )


def _cumulative_sums_by_score(
    df: DataFrame, value_cols: dict[str, Column]
) -> DataFrame:
    cumulative_df = with_running_totals(
        materialise(df, "score-steps"), ["run"], ["score"], value_cols
    )
    return materialise(cumulative_df, "score-sums")


def _find_lower_hull_vertices(points_df: DataFrame) -> DataFrame:
    """Return ``run``, ``point`` and ``is_corner`` for lower hull vertices, excluding endpoints."""
    point, vertex = col("point"), col("corner")
    chords_df = points_df.select(
        "run",
        point,
        _point(lit(0), lit(0)).alias("start"),
        _point(col("x_total"), col("y_total")).alias("end"),
    )
    vertex_dfs = []
    while not (
        candidates_df := materialise(
            chords_df.filter(_scaled_depth_below_chord() > 0), "below-chords"
        )
    ).isEmpty():
        farthest_df = candidates_df.groupBy("run", "start").agg(
            max_by(point, _scaled_depth_below_chord()).alias("corner")
        )
        farthest_df = materialise(farthest_df, "corners")
        vertex_dfs.append(farthest_df.select("run", vertex.alias("point")))
        chords_df = lookup_join(candidates_df, farthest_df, ["run", "start"]).select(
            "run",
            point,
            when(point < vertex, col("start")).otherwise(vertex).alias("start"),
            when(point < vertex, vertex).otherwise(col("end")).alias("end"),
        )
    hull_df = reduce(
        DataFrame.unionByName, vertex_dfs, candidates_df.select("run", "point")
    )
    return hull_df.withColumn("is_corner", lit(True))


def _point(x: Column, y: Column) -> Column:
    return struct(x.cast("long").alias("x"), y.cast("long").alias("y"))


def _scaled_depth_below_chord() -> Column:
    """Return the exact vertical distance of ``point`` below its chord, times the chord's width."""

    def offset_from_start(name: str, axis: str) -> Column:
        return (col(name)[axis] - col("start")[axis]).cast("decimal(18,0)")

    x, y, width, height = (
        offset_from_start(name, axis) for name in ("point", "end") for axis in "xy"
    )
    return x * height - y * width
