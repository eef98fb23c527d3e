"""Frequency counts of categorical values, overall and per class.

Results are in long format (``column_name``, ``value``), so a single scan covers all columns.
Strings are compared exactly and sorted by code point. No operator assumes low cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillwatch.functions.clock import month_start
from tillwatch.functions.numbers import decimal_fraction
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.windows import with_row_numbers
from tillwatch.runtime.scratch import materialise

# The category that rare values are merged into.
OTHER = "OTHER"

_CLASSES = {"normal": False, "fraudster": True}


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name, value`` rows, keeping null values."""
    string_columns = [col(column).cast("string").alias(column) for column in columns]
    return df.unpivot(list(id_columns), string_columns, "column_name", "value")


def unpivot_non_null_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name, value`` rows, dropping null values."""
    return unpivot_columns(df, columns, id_columns).filter(col("value").isNotNull())


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count non-null values as ``frequency``, grouped by ``by``, ``column_name`` and ``value``."""
    values = unpivot_non_null_values(df, columns, by)
    return values.groupBy(*by, "column_name", "value").agg(
        count("*").alias("frequency")
    )


def class_crosstab(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each value by ``is_fraudster``, as ``normal_count`` and ``fraudster_count``.

    Rows with a null class are excluded from both counts.
    """
    count_aggs = [
        count_if(col("is_fraudster") == flag).alias(f"{name}_count")
        for name, flag in _CLASSES.items()
    ]
    values = unpivot_non_null_values(df, columns, ["is_fraudster"])
    return values.groupBy("column_name", "value").agg(*count_aggs)


def crosstab_to_value_counts(crosstab: DataFrame) -> DataFrame:
    """Convert a crosstab to value counts by summing both classes."""
    frequency = col("normal_count") + col("fraudster_count")
    return crosstab.select("column_name", "value", frequency.alias("frequency"))


def with_value_ranks(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``value_rank`` per column by descending frequency, breaking ties by value."""
    sortable = materialise(counts, "value-counts").withColumn(
        "_rarity", -col("frequency")
    )
    ranked = with_row_numbers(sortable, [*by, "column_name"], ["_rarity", "value"])
    return ranked.select(*counts.columns, col("row_no").cast("int").alias("value_rank"))


def top_values(crosstab: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` most frequent values of either class, with their rank in each.

    The rank is null for a class in which the value does not occur.
    """
    nonzero_counts = _counts_by_class(crosstab).filter(col("frequency") > 0)
    count_aggs, rank_aggs = [], []
    for name, flag in _CLASSES.items():
        in_class = col("is_fraudster") == flag
        count_aggs.append(
            F.sum(col("frequency") * in_class.cast("int")).alias(f"{name}_count")
        )
        rank_aggs.append(F.min(when(in_class, col("value_rank"))).alias(f"{name}_rank"))
    return (
        with_value_ranks(nonzero_counts, ["is_fraudster"])
        .groupBy("column_name", "value")
        .agg(*count_aggs, *rank_aggs)
        .filter(least("normal_rank", "fraudster_rank") <= top)
    )


def merge_rare_values(
    counts: DataFrame, below: float = 0.005, by: Sequence[str] = ()
) -> DataFrame:
    """Merge values whose share of their column is less than ``below`` into ``OTHER``.

    A column's only rare value is left as is, since merging would hide it for no gain. The result
    includes ``frequency``, ``source_values`` (the number of values merged) and ``column_total``.
    """
    group_keys = [*by, "column_name"]
    counts = materialise(counts, "value-counts")
    totals = counts.groupBy(*group_keys).agg(F.sum("frequency").alias("column_total"))
    counts = lookup_join(counts, totals, group_keys)
    is_rare = col("frequency") < col("column_total") * decimal_fraction(below)
    rare_counts = counts.groupBy(*group_keys).agg(
        count_if(is_rare).alias("rare_values")
    )
    merged_value = when(is_rare & (col("rare_values") > 1), OTHER).otherwise(
        col("value")
    )
    return (
        lookup_join(counts, rare_counts, group_keys)
        .groupBy(*group_keys, "column_total", merged_value.alias("value"))
        .agg(F.sum("frequency").alias("frequency"), count("*").alias("source_values"))
    )


def class_shares(crosstab: DataFrame, below: float = 0.01) -> DataFrame:
    """Return each value's ``frequency`` and ``percentage`` per class, with rare values merged.

    A value that occurs only in the other class is treated as rare.
    """
    merged = merge_rare_values(_counts_by_class(crosstab), below, ["is_fraudster"])
    percentage = 100 * col("frequency") / col("column_total")
    return merged.filter(col("frequency") > 0).select(
        "column_name",
        "is_fraudster",
        "value",
        "frequency",
        percentage.alias("percentage"),
    )


def monthly_drift(payments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure each month's drift from the overall value distribution, per column and class.

    ``distance`` is the total variation distance. Both distributions sum to 1, so it equals the sum
    of the positive differences (monthly minus overall share), and absent values need no row.
    """
    keys = ["column_name", "is_fraudster"]
    month_keys = [*keys, "month_start"]
    with_month = payments.withColumn("month_start", month_start(col("created_date")))
    counts = materialise(
        value_counts(with_month, columns, month_keys[1:]), "monthly-counts"
    )
    # In both windows, each partition has at most one row per month.
    totals = (
        counts.groupBy(*month_keys)
        .agg(F.sum("frequency").alias("payment_count"))
        .withColumn("overall", F.sum("payment_count").over(Window.partitionBy(*keys)))
    )
    value_total = F.sum("frequency").over(Window.partitionBy(*keys, "value"))
    diff = col("frequency") / col("payment_count") - col("value_total") / col("overall")
    return (
        lookup_join(counts.withColumn("value_total", value_total), totals, month_keys)
        .groupBy(*month_keys, "payment_count")
        .agg(F.sum(greatest(diff, lit(0.0))).alias("distance"))
    )


def _counts_by_class(crosstab: DataFrame) -> DataFrame:
    class_structs = [
        struct(lit(flag).alias("is_fraudster"), col(f"{name}_count").alias("frequency"))
        for name, flag in _CLASSES.items()
    ]
    return crosstab.select("column_name", "value", inline(array(*class_structs)))
