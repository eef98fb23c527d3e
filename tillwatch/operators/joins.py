"""Strategies for joining a large table with a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillwatch.operators.skew import SLICE_COUNT, find_skewed_groups
from tillwatch.runtime.frames import (
    estimate_size_bytes,
    is_plain_scan,
    measure_size_bytes,
    get_source_size_bytes,
)
from tillwatch.runtime.scratch import materialise

# Skip measuring a table whose source files are below the broadcast threshold by this factor.
_SAFETY_MARGIN = 1000

# Bloom filter size in 64-bit words, enough for up to about ten million keys.
_FILTER_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` with ``lookup``, which must have at most one row per join key.

    Broadcasts ``lookup`` if it fits the broadcast threshold, to avoid shuffling ``rows``.
    Otherwise falls back to ``salted_join``.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    lookup, can_broadcast = check_broadcast_size(lookup)
    if can_broadcast:
        return rows.join(broadcast(lookup), _as_key_list(on), how)
    return salted_join(rows, lookup, on, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Sort-merge join ``rows`` with ``lookup``, salting skewed keys to spread them across tasks."""
    keys = _as_key_list(on)
    skewed = find_skewed_groups(rows, keys)
    if skewed is None:
        return rows.join(lookup.hint("merge"), keys, how)
    # Salting by input partition also spreads out duplicate rows. Unlike a random salt it does not
    # depend on row order, so a retried task sends every row to the same shuffle partition.
    num_salts = coalesce(SLICE_COUNT, lit(1))
    salted = skewed.mark(rows).withColumn("_salt", spark_partition_id() % num_salts)
    replicated = skewed.mark(lookup).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    replicated = replicated.drop(SLICE_COUNT).hint("merge")
    return (
        salted.drop(SLICE_COUNT).join(replicated, [*keys, "_salt"], how).drop("_salt")
    )


def one_to_one_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, for ``rows`` that are also unique by key and so cannot be skewed."""
    lookup, can_broadcast = check_broadcast_size(lookup)
    # Spark estimates an array's size as one element, so without a hint it might broadcast ``rows``.
    return rows.join(
        lookup.hint("broadcast" if can_broadcast else "merge"), _as_key_list(on), how
    )


def bloom_semi_join(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` with ``wanted`` when few match but ``wanted`` is too large to broadcast.

    A fixed-size Bloom filter is broadcast instead. It only prefilters rows for the exact join.
    """
    candidates, _ = split_by_bloom_filter(rows, wanted, [key])
    return salted_join(materialise(candidates, "likely-rows"), wanted, key, "left_semi")


def bloom_filtered_join(
    rows: DataFrame, wanted: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    """Like ``one_to_one_join``, but shuffle only the rows that pass a Bloom filter.

    Args:
        how: ``left_semi`` or ``left_anti``. An anti join may scan ``rows`` twice.
    """
    keys = _as_key_list(on)
    wanted, can_broadcast = check_broadcast_size(wanted)
    if can_broadcast:
        return rows.join(broadcast(wanted), keys, how)
    candidates, unmatched = split_by_bloom_filter(rows, wanted, keys)
    joined = candidates.join(wanted.hint("merge"), keys, how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def group_semi_join(
    rows: DataFrame, wanted: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Semi-join ``rows`` with ``wanted`` when keys repeat and most rows may match.

    Only distinct keys are shuffled, to identify the Bloom filter's few false positives.
    """
    keys = _as_key_list(on)
    wanted, can_broadcast = check_broadcast_size(wanted)
    if can_broadcast:
        return rows.join(broadcast(wanted), keys, "left_semi")
    candidates, _ = split_by_bloom_filter(rows, wanted, keys)
    false_positives = (
        candidates.select(*keys)
        .distinct()
        .join(wanted.hint("merge"), keys, "left_anti")
    )
    return lookup_join(candidates, false_positives, keys, "left_anti")


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``wanted`` and definite non-matches.

    Null keys never match. A fixed-size Bloom filter is broadcast to avoid shuffling ``rows``.
    """
    might_match = expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    probed = rows
    # The filter requires identical key types: equal values of different types hash differently.
    if rows.select(*keys).dtypes == wanted.select(*keys).dtypes:
        word_index = pmod(xxhash64(*keys), lit(_FILTER_WORDS)).alias("_word")
        key_sql = ", ".join(f"`{key}`" for key in keys)
        mask = expr(
            " | ".join(f"shiftleft(1L, hash({seed}, {key_sql}))" for seed in range(3))
        )
        bloom_filter = wanted.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
        probed = rows.select("*", word_index).join(
            broadcast(bloom_filter), "_word", "left"
        )
        might_match &= col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched = (
        probed.filter(x).drop("_word", "_bits") for x in (might_match, ~might_match)
    )
    return candidates, unmatched


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def check_broadcast_size(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the table to join, and whether it fits ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate is far too high for a small table that is derived from a large one, and far
    too low for long texts and arrays. So the bytes are measured. A derived table is stored first,
    which keeps the measurement and the join from both computing it.
    """
    threshold = get_broadcast_threshold(table.sparkSession)
    if threshold < 0:
        return table, False
    if get_source_size_bytes(table) * _SAFETY_MARGIN <= threshold:
        return table, True
    if not is_plain_scan(table):
        table = materialise(table, "lookup")
    return (
        table,
        estimate_size_bytes(table) <= threshold
        and measure_size_bytes(table) <= threshold,
    )


def _as_key_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
