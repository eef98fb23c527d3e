"""Queries that run a streaming job over all available data and return its output table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, regexp_extract

from tillwatch.jobs.features import compute_features
from tillwatch.ml.model import FraudModel
from tillwatch.operators.validation import INVALID, LOADED, MALFORMED
from tillwatch.plans.loading import unpack_export
from tillwatch.runtime.scratch import create_scratch_dir
from tillwatch.schema import (
    EXPORTED_TABLES,
    MODEL_SCORES,
    PAYMENT_FEED,
    PAYMENTS,
    TableSpec,
)
from tillwatch.sources.store import Store
from tillwatch.streaming import actions, ingest, payments
from tillwatch.streaming.runner import read_parquet_stream


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exported CSV files as a stream and count each file's records by outcome."""
    store = _create_temp_store(spark)
    ingest.ingest_files(
        spark, unpack_export(spark, data_dir), store.location
    ).awaitTermination()
    outcome_dfs = []
    for table in EXPORTED_TABLES:
        target = ingest.IngestTarget(store, table)
        outcome_dfs.append(
            target.rejected.read().select("file", "table_name", "outcome")
        )
        outcome_dfs.append(
            target.valid.read().select("file", lit(table.name), lit(LOADED))
        )
    records = reduce(DataFrame.union, outcome_dfs)
    file_id = regexp_extract("file", "/file=([^/]+)/", 1).cast("bigint")
    outcomes = {"landed": LOADED, "malformed": MALFORMED, "invalid": INVALID}
    return records.groupBy(file_id.alias("file_id"), "table_name").agg(
        *[
            count_if(col("outcome") == outcome).alias(name)
            for name, outcome in outcomes.items()
        ]
    )


def stream_enrich_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming payment messages and compute USD amounts, with exactly-once semantics."""
    store = _create_temp_store(spark)
    feed = _read_table_stream(spark, data_dir, PAYMENT_FEED)
    payments.enrich_messages(feed, data_dir, store.location).awaitTermination()
    return store.read(payments.ENRICHED_MESSAGES).select(
        "message_no",
        "id",
        "user_id",
        "state",
        "amount_usd",
        "merchant_country_name",
        "is_crypto",
        "is_fraudster",
    )


def stream_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's payment count, total and mean interval from the feed."""
    store = _create_temp_store(spark)
    feed = _read_table_stream(spark, data_dir, PAYMENT_FEED)
    payments.track_user_totals(feed, store.location).awaitTermination()
    return store.read(payments.USER_TOTALS)


def stream_daily_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily payment volume by source and class."""
    store = _create_temp_store(spark)
    stream = _read_table_stream(spark, data_dir, PAYMENTS)
    payments.track_daily_volume(stream, data_dir, store.location).awaitTermination()
    return store.read(payments.DAILY_VOLUME)


def stream_latest_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest recommended action per user from the score stream."""
    store = _create_temp_store(spark)
    scores = _read_table_stream(spark, data_dir, MODEL_SCORES)
    actions.track_latest_actions(scores, store.location).awaitTermination()
    return store.read(actions.LATEST_ACTIONS)


def stream_patrol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then rescore users with it as their payments arrive."""
    model_dir = create_scratch_dir(spark, "model")
    FraudModel.fit(compute_features(Store(spark, data_dir))).save(spark, model_dir)
    store = _create_temp_store(spark)
    feed = _read_table_stream(spark, data_dir, PAYMENT_FEED)
    actions.patrol_feed(feed, data_dir, model_dir, store.location).awaitTermination()
    return store.read(actions.PATROL_ACTIONS)


def _create_temp_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_dir(spark, "store"))


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> DataFrame:
    return read_parquet_stream(
        spark, Store(spark, data_dir).parquet_path(table.name), table
    )
