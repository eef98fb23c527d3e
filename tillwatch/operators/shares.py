"""Per-user features describing the distribution of payments over the vocabulary's categories.

A share's denominator is the user's payments with an in-vocabulary value in that column, so each
column's shares sum to 1. Nulls and out-of-vocabulary values are excluded from both the numerator
and the denominator.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    lit,
    map_from_entries,
    posexplode_outer,
    struct,
    transform,
    when,
)

from tillwatch.functions.lookups import literal_array, map_lookup
from tillwatch.operators.skew import broadcast_join_bounded
from tillwatch.operators.vocabulary import Vocabulary

# Maximum possible category combinations per user for which it is safe to repartition by user.
_MOST_COMBINATIONS = 1_000_000


def nonzero_category_shares(payments: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``user_id, column_name, value, share`` for the categories that a user has used."""
    column_total = F.sum("frequency").over(Window.partitionBy("user_id", "column_name"))
    share = col("frequency") / column_total
    category_counts = _with_category(
        _count_by_category_index(payments, vocabulary), vocabulary
    )
    return category_counts.select(
        "user_id", "column_name", "value", share.alias("share")
    )


def all_category_shares(payments: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per payer and category, with its share as defined by ``unpack_shares``."""
    payers = unpack_shares(pack_category_counts(payments, vocabulary), vocabulary)
    exploded = payers.select(
        "user_id", posexplode_outer("shares").alias("place", "share")
    )
    return _with_category(exploded, vocabulary).select(
        "user_id", "column_name", "value", "share"
    )


def pack_category_counts(payments: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row of sparse counts per payer, which is cheaper to shuffle than dense shares.

    Each row holds a map from category index to count, bounded by the vocabulary size, and the
    total of those counts for each payment column.
    """
    index = col("place")
    frequency = col("frequency")
    entries = collect_list(when(index.isNotNull(), struct(index, frequency)))
    totals = []
    for column, indices in vocabulary.places.items():
        in_column = index.between(min(indices.values()), max(indices.values()))
        totals.append(F.sum(when(in_column, frequency)).alias(_total(column)))
    counts = _count_by_category_index(payments, vocabulary)
    return counts.groupBy("user_id").agg(
        map_from_entries(entries).alias("_counts"), *totals
    )


def unpack_shares(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``pack_category_counts`` columns with ``shares``, an array in vocabulary order.

    An unused category has a share of 0. If a user has no in-vocabulary value in a payment column,
    all shares of that column are null.
    """

    def compute_shares(column: str) -> Column:
        return transform(
            literal_array(list(vocabulary.places[column].values())),
            lambda index: coalesce(col("_counts")[index], lit(0)) / col(_total(column)),
        )

    shares = concat(
        array().cast("array<double>"), *map(compute_shares, vocabulary.places)
    )
    return rows.withColumn("shares", shares).drop(
        "_counts", *map(_total, vocabulary.places)
    )


def _count_by_category_index(payments: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``user_id, place, frequency``, with a null ``place`` for out-of-vocabulary values.

    Category combinations are counted before exploding, so at most one narrow row per payment is
    shuffled instead of one per column.
    """
    index_columns = [
        map_lookup(col(name), indices).alias(name)
        for name, indices in vocabulary.places.items()
    ]
    combinations = payments.groupBy("user_id", *index_columns).agg(
        count("*").alias("frequency")
    )
    if (
        math.prod(len(indices) + 1 for indices in vocabulary.places.values())
        <= _MOST_COMBINATIONS
    ):
        # Shuffle once so that all later steps that group by user reuse the partitioning.
        combinations = combinations.repartition("user_id")
    index = explode_outer(array(*vocabulary.places).cast("array<int>"))
    return (
        combinations.select("user_id", index.alias("place"), "frequency")
        .groupBy("user_id", "place")
        .agg(F.sum("frequency").alias("frequency"))
    )


def _total(column: str) -> str:
    return f"_kept_{column}"


def _with_category(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return broadcast_join_bounded(
        rows, vocabulary.to_frame(rows.sparkSession), ["place"], "inner"
    )
