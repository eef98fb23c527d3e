"""Incremental updates to stored payments and their derived tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from tillwatch.operators.profiles import STATISTICS, stored_payer_statistics
from tillwatch.operators.versions import newest_payments, upsert_rows, with_message_no
from tillwatch.runtime.scratch import materialise, scratch_scope
from tillwatch.schema import PAYMENTS
from tillwatch.sources.buckets import COMPRESSION, BucketLayout
from tillwatch.sources.store import Store
from tillwatch.sources.table import StoredTable

USER_STATISTICS = "user_statistics"

_OWNER_COLUMNS = ("id", "user_id", "message_no")

# Receives the ``user_id`` of each user affected by a merge, and all their post-merge payments.
RefreshCallback = Callable[[DataFrame, DataFrame], None]


def merge_feed(
    payments: StoredTable, feed: DataFrame, refresh: RefreshCallback | None = None
) -> None:
    """Upsert new and corrected payments from the feed.

    Each row stores its source ``message_no`` and is only overwritten by a higher one. The merge is
    therefore idempotent, and the feed can be applied all at once or in batches in any order.

    The first small merge into a large table partitions it by user and creates a narrow owner index
    partitioned by ``id``. Later merges read only the affected buckets. A feed that would affect
    most buckets falls back to a full scan of the table in its existing layout.

    Args:
        payments: a table with ``id``, ``user_id`` and any of the other payment columns.
        refresh: callback that updates a per-user table. It runs before the payments are committed,
            while a reassigned payment's previous owner is still known. If the job fails between
            the two steps, the next run detects the same changes and calls it again.
    """
    with scratch_scope(payments.spark):
        feed_ids = materialise(feed.select("id").distinct(), "feed-ids", COMPRESSION)
        owner_index = _get_owner_index(payments, feed_ids.count())
        pending_df = _find_unapplied_updates(
            payments, (owner_index or payments).read_keys(feed_ids), feed
        )
        changes = materialise(pending_df, "changes", COMPRESSION)
        if changes.isEmpty():
            return
        updates = changes.drop("former_owner")
        if refresh is not None:
            user_ids = changes.select(
                explode(array("user_id", "former_owner")).alias("user_id")
            )
            affected_users = materialise(
                user_ids.dropna().distinct(), "concerned-users"
            )
            refresh(
                affected_users,
                upsert_rows(payments.read_groups(affected_users), updates, "id"),
            )
        if owner_index is None:
            payments.upsert(updates, ["id"])
            return
        old_keys = changes.select("id", col("former_owner").alias("user_id")).dropna()
        payments.upsert(updates, ["id", "user_id"], delete=old_keys)
        owner_index.upsert(
            updates.select(*_OWNER_COLUMNS), ["id"], batch_id=payments.version
        )


def build_user_statistics(spark: SparkSession, store_location: str) -> None:
    """Compute per-user statistics from the stored payments and overwrite ``USER_STATISTICS``."""
    store = Store(spark, store_location)
    with scratch_scope(spark):
        store.table(USER_STATISTICS).replace(
            _compute_statistics(store.read("payments"), refreshed=False)
        )


def apply_feed(spark: SparkSession, store_location: str, feed: DataFrame) -> None:
    """Merge a feed into the stored payments, and update ``USER_STATISTICS`` if it exists.

    Statistics are recomputed only for the previous and current owners of changed payments. Their
    rows are marked ``refreshed``, or deleted if the user has no remaining payments.
    """
    store = Store(spark, store_location)
    stats_table = store.table(USER_STATISTICS)

    def refresh_stats(users: DataFrame, payments: DataFrame) -> None:
        amounts = payments.select("user_id", "created_date", "amount_usd")
        materialised_df = materialise(amounts, "payments", COMPRESSION)
        stats_table.upsert(
            _compute_statistics(materialised_df, refreshed=True),
            ["user_id"],
            delete=users,
        )

    merge_feed(
        store.writable(PAYMENTS), feed, refresh_stats if stats_table.exists() else None
    )


def _get_owner_index(payments: StoredTable, lookup_count: int) -> StoredTable | None:
    """Return an up-to-date owner index, or None if bucketing would not reduce the data scanned.

    The index records the payments table version it reflects and is rebuilt on a mismatch, which
    happens after a load, an append, or a failure between the payments and index commits.
    """
    layout = payments.partition_by("user_id", lookup_count)
    if layout.count == 1:
        return None
    owner_index = StoredTable(payments.spark, f"{payments.location}/owners")
    if owner_index.last_batch != payments.version:
        index_df = with_message_no(payments.read()).select(*_OWNER_COLUMNS)
        owner_index.replace(
            index_df, BucketLayout("id", layout.count), batch_id=payments.version
        )
    return owner_index


def _find_unapplied_updates(
    payments: StoredTable, existing_df: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the latest feed version of each new or updated payment, with its ``former_owner``."""
    value_columns = [
        name for name in payments.column_names if name not in ("id", "message_no")
    ]
    latest_df = newest_payments(feed, value_columns)
    stored_df = (
        with_message_no(existing_df)
        .select(*_OWNER_COLUMNS)
        .toDF("id", "former_owner", "applied")
    )
    is_newer = col("applied").isNull() | (col("message_no") > col("applied"))
    return latest_df.join(stored_df, "id", "left").filter(is_newer).drop("applied")


def _compute_statistics(payments: DataFrame, refreshed: bool) -> DataFrame:
    stats_df = stored_payer_statistics(payments)
    return stats_df.select("user_id", *STATISTICS, lit(refreshed).alias("refreshed"))
