"""Streaming jobs that enrich and aggregate payments.

Lookup tables are reloaded from the source store for each batch, so later batches see new rates
and newly listed fraudsters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.money import CENTS_PER_DOLLAR, stored_cents
from tillwatch.functions.numbers import sum_or_zero
from tillwatch.jobs.updates import merge_feed
from tillwatch.operators.enrichment import with_fraud_flag, with_merchant_country_name
from tillwatch.operators.pricing import with_dollars
from tillwatch.operators.profiles import payer_totals
from tillwatch.operators.rates import monthly_rates
from tillwatch.runtime.scratch import materialise
from tillwatch.schema import PAYMENT_FEED
from tillwatch.sources.store import Store
from tillwatch.sources.table import StoredTable
from tillwatch.streaming import runner

# Output table names and schemas.
ENRICHED_MESSAGES = "enriched_messages"
_ENRICHMENT_SCHEMA = "merchant_country_name string, is_crypto boolean, exponent int, is_fraudster boolean"
USER_TOTALS = "user_totals"
_USER_TOTALS_SCHEMA = (
    "user_id string, transaction_count bigint, first_date timestamp_ntz, last_date timestamp_ntz, "
    "mean_transaction_period bigint, total_amount_usd double"
)
_VERSIONS_SCHEMA = (
    "id string, user_id string, created_date timestamp_ntz, amount_usd double"
)
DAILY_VOLUME = "daily_volume"
_DAILY_VOLUME_SCHEMA = "payment_day date, source string, is_fraudster boolean, payment_count bigint, total_usd double"


def enrich_messages(
    feed: DataFrame,
    source_location: str,
    store_location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each message to ``ENRICHED_MESSAGES`` exactly once, even if late or redelivered.

    ``amount_usd`` is converted to dollars, or derived from the monthly rate when missing.
    """
    source = Store(feed.sparkSession, source_location)
    enriched_table = Store(feed.sparkSession, store_location).table(ENRICHED_MESSAGES)
    enriched_table.create_if_missing(
        f"{PAYMENT_FEED.schema.toDDL()}, {_ENRICHMENT_SCHEMA}"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        enriched_table.append(
            _enrich_messages(_deduplicate_messages(batch, enriched_table), source),
            batch_id,
        )

    return runner.start(
        feed, process_batch, store_location, ENRICHED_MESSAGES, interval
    )


def track_user_totals(
    feed: DataFrame, store_location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each user's payment count, date range, mean interval and total in ``USER_TOTALS``.

    A correction can retract a user's first or last payment, which a running aggregate cannot undo.
    The latest version of each payment is therefore stored too, and affected users are recomputed.
    """
    store = Store(feed.sparkSession, store_location)
    totals_table = store.table(USER_TOTALS)
    versions_table = store.table(f"{USER_TOTALS}_payments")
    totals_table.create_if_missing(_USER_TOTALS_SCHEMA)
    versions_table.create_if_missing(_VERSIONS_SCHEMA)

    def refresh_totals(affected_users: DataFrame, payments: DataFrame) -> None:
        totals_table.upsert(payer_totals(payments), ["user_id"], delete=affected_users)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        merge_feed(versions_table, batch, refresh_totals)

    return runner.start(feed, process_batch, store_location, USER_TOTALS, interval)


def track_daily_volume(
    payments: DataFrame,
    source_location: str,
    store_location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain payment counts and USD totals by day, source and fraud flag in ``DAILY_VOLUME``.

    Batches are added to the totals by event date, so a late payment counts on its creation day.
    """
    source = Store(payments.sparkSession, source_location)
    volume_table = Store(payments.sparkSession, store_location).table(DAILY_VOLUME)
    volume_table.create_if_missing(_DAILY_VOLUME_SCHEMA)
    key = ["payment_day", "source", "is_fraudster"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        daily_totals = (
            with_fraud_flag(batch, source.read("fraudsters"))
            .groupBy(*key)
            .agg(
                count("*").alias("payment_count"),
                (sum_or_zero(stored_cents()) / CENTS_PER_DOLLAR).alias("total_usd"),
            )
        )
        volume_table.upsert(
            _add_stored_totals(daily_totals, volume_table, key), key, batch_id=batch_id
        )

    payment_day = col("created_date").cast("date").alias("payment_day")
    projected_payments = payments.select(payment_day, "source", "user_id", "amount_usd")
    return runner.start(
        projected_payments, process_batch, store_location, DAILY_VOLUME, interval
    )


def _deduplicate_messages(batch: DataFrame, target_table: StoredTable) -> DataFrame:
    """Drop duplicate and already stored messages. A range filter enables Parquet data skipping."""
    messages = batch.distinct()
    if target_table.is_new():
        return messages
    min_message_no, max_message_no = batch.agg(
        F.min("message_no"), F.max("message_no")
    ).first()
    existing = target_table.read().filter(
        col("message_no").between(min_message_no, max_message_no)
    )
    return messages.join(existing.select("message_no"), "message_no", "left_anti")


def _enrich_messages(messages: DataFrame, source: Store) -> DataFrame:
    rates = monthly_rates(source.read("rate_pages"))
    enriched = with_fraud_flag(messages, source.read("fraudsters"))
    enriched = with_dollars(enriched, source.read("currency_details"), rates)
    enriched = with_merchant_country_name(enriched, source.read("countries"))
    return enriched.withColumn("amount_usd", col("dollars")).select(
        *PAYMENT_FEED.column_names,
        "merchant_country_name",
        "is_crypto",
        "exponent",
        "is_fraudster",
    )


def _add_stored_totals(
    batch_totals: DataFrame, table: StoredTable, key: list[str]
) -> DataFrame:
    if table.is_new():
        return batch_totals
    batch_totals = materialise(batch_totals, "batch-sums")
    sum_exprs = [
        F.sum(column).alias(column)
        for column in batch_totals.columns
        if column not in key
    ]
    return (
        batch_totals.unionByName(table.read_keys(batch_totals.select(*key)))
        .groupBy(*key)
        .agg(*sum_exprs)
    )
