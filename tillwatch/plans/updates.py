"""Queries that apply the feed of new and corrected payments to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.money import stored_cents
from tillwatch.jobs.updates import USER_STATISTICS, apply_feed, build_user_statistics
from tillwatch.operators.versions import with_message_no
from tillwatch.runtime.scratch import create_scratch_dir
from tillwatch.schema import PAYMENTS
from tillwatch.sources.store import Store


def merge_payment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored payments and return them with the applied message number."""
    source_store = Store(spark, data_dir)
    target_store = source_store.branch(create_scratch_dir(spark, "store"), PAYMENTS)
    apply_feed(spark, target_store.location, source_store.read("payment_feed"))
    return with_message_no(target_store.read("payments")).withColumn(
        "amount_usd", stored_cents()
    )


def refresh_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-user payment statistics, then refresh them for users affected by the feed."""
    source_store = Store(spark, data_dir)
    target_store = source_store.branch(create_scratch_dir(spark, "store"), PAYMENTS)
    build_user_statistics(spark, target_store.location)
    apply_feed(spark, target_store.location, source_store.read("payment_feed"))
    return target_store.read(USER_STATISTICS)
