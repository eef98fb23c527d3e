"""Amount distributions: summary statistics and the data for box, violin and pair plots."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    when,
)

from tillwatch.functions.numbers import power_of_two_bin, sum_or_zero
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.operators.skew import broadcast_join_bounded
from tillwatch.runtime.scratch import materialise

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend at most this many interquartile ranges beyond the box.
_WHISKER_IQR_FACTOR = 1.5
# A density curve extends this many bandwidths beyond the minimum and maximum values.
_CURVE_MARGIN = 2
_NEGLIGIBLE_DENSITY = 1e-30


def amount_summary(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count payments and payers by non-null keys, with the sum, mean and median of ``dollars``."""
    medians = exact_quantiles(payments, keys, "dollars", {"median_usd": 0.5})
    summary = payments.groupBy(*keys).agg(
        count("*").alias("payment_count"),
        count_distinct("user_id").alias("payers"),
        count("dollars").alias("priced"),
        sum_or_zero("dollars").alias("total_usd"),
        avg("dollars").alias("mean_usd"),
    )
    return summary.join(medians.drop("value_count"), list(keys), "left")


def box_statistics(profiles: DataFrame, measure: str) -> DataFrame:
    """Return the quartiles, whiskers and outlier count of a numeric column, per class."""
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    values = profiles.select("is_fraudster", col(measure).cast("double").alias("value"))
    values = materialise(values, "box-values")
    quartiles = exact_quantiles(values, ["is_fraudster"], "value", QUARTILES)
    fence_offset = _WHISKER_IQR_FACTOR * (q3 - q1)
    is_inlier = value.between(q1 - fence_offset, q3 + fence_offset)
    return (
        broadcast_join_bounded(values, quartiles, ["is_fraudster"], "inner")
        .groupBy("is_fraudster", col("value_count").alias("user_count"), *QUARTILES)
        .agg(
            least(F.min(when(is_inlier, value)), q1).alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), q3).alias("whisker_high"),
            count_if(~is_inlier).alias("outliers"),
        )
    )


def density_curves(
    profiles: DataFrame, measures: Sequence[str], points: int = 100
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per measure and class, using Scott's rule.

    Every value contributes to every grid point. A class with zero variance has no curve.
    """
    group_keys = ["measure", "is_fraudster"]
    value = col("value")
    bandwidth = col("bandwidth")
    double_columns = [
        col(measure).cast("double").alias(measure) for measure in measures
    ]
    values = profiles.unpivot(["is_fraudster"], double_columns, "measure", "value")
    values = materialise(values.filter(value.isNotNull()), "density-values")
    kde_params = (
        values.groupBy(*group_keys)
        .agg(
            count("*").alias("n"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            (stddev_samp(value) * F.pow(count("*"), -1 / 5)).alias("bandwidth"),
        )
        .filter(col("least") < col("greatest"))
    )
    start = col("least") - _CURVE_MARGIN * bandwidth
    end = col("greatest") + _CURVE_MARGIN * bandwidth
    x = start + (end - start) * col("point_no") / (points - 1)
    z = (col("x") - value) / bandwidth
    kernel = exp(-z * z / 2) / (bandwidth * math.sqrt(2 * math.pi))
    density = F.sum(kernel * col("copies") / col("n"))
    value_counts = values.groupBy(*group_keys, value).agg(count("*").alias("copies"))
    return (
        broadcast_join_bounded(value_counts, kde_params, group_keys, "inner")
        .withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
        .withColumn("x", x)
        .groupBy(*group_keys, "point_no")
        .agg(
            F.min("x").alias("x"),
            when(density < _NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(density)
            .alias("density"),
        )
    )


def pair_bins(profiles: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Build a 2D histogram of users per class for each pair of measures, with power-of-two bins."""
    bins = [power_of_two_bin(col(measure)).alias(measure) for measure in measures]
    cells = [
        struct(
            lit(x).alias("measure_x"),
            lit(y).alias("measure_y"),
            "is_fraudster",
            col(x).alias("bin_x"),
            col(y).alias("bin_y"),
        )
        for x, y in combinations(measures, 2)
    ]
    binned = profiles.select("is_fraudster", *bins).select(inline(array(*cells)))
    return binned.groupBy(*binned.columns).agg(count("*").alias("user_count"))
