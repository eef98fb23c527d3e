"""Deduplication and upserts for a change feed with updates, duplicates and late messages."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tillwatch.operators.joins import bloom_filtered_join
from tillwatch.schema import PAYMENTS


def max_row_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    return _deduplicate_by_key(df, key, order_by, F.max)


def min_row_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return _deduplicate_by_key(df, key, order_by, F.min)


def newest_payments(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the latest version of each payment in the feed, including its ``message_no``.

    Args:
        columns: Columns to select besides ``id``. Spark cannot prune unused columns after the
            aggregation.
    """
    selected_columns = PAYMENTS.column_names if columns is None else ["id", *columns]
    return max_row_per_key(
        feed.select(*selected_columns, "message_no"), "id", ["message_no"]
    )


def with_message_no(payments: DataFrame) -> DataFrame:
    """Add a null ``message_no`` column if it is missing because no feed has been merged yet."""
    if "message_no" in payments.columns:
        return payments
    return payments.withColumn("message_no", lit(None).cast("bigint"))


def upsert_rows(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert ``changes``, which must be unique by ``key``, into ``target``.

    For large change sets, ``target`` is scanned twice to avoid shuffling it.
    """
    unchanged = bloom_filtered_join(target, changes.select(key), key, "left_anti")
    return unchanged.unionByName(changes, allowMissingColumns=True)


def _deduplicate_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Deduplicate by aggregation. Unlike a window, it shuffles at most one row per key per task."""
    other_columns = [column for column in df.columns if column not in (key, *order_by)]
    deduplicated = df.groupBy(key).agg(
        agg_func(struct(*order_by, *other_columns)).alias("_row")
    )
    return deduplicated.select(key, "_row.*").select(*df.columns)
