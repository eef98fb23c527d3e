"""Queries that enrich payments from lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.labels import class_name
from tillwatch.functions.money import to_major_units
from tillwatch.operators import enrichment
from tillwatch.sources.store import Store


def enrich_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments with USD amount, country name, currency details and fraud flag."""
    tables = ("payments", "currency_details", "countries", "fraudsters")
    return enrichment.enrich_payments(*Store(spark, data_dir).read_all(*tables))


def strict_currency_lookup(
    spark: SparkSession, data_dir: str, fail_on_unknown: bool = False
) -> DataFrame:
    """Return payments in known currencies. Warn about others, or raise if ``fail_on_unknown``."""
    payments, currencies = Store(spark, data_dir).read_all(
        "payments", "currency_details"
    )
    matched = enrichment.filter_known_currency_payments(
        payments, currencies, fail_on_unknown
    )
    major_amount = to_major_units(col("amount"), col("exponent")).alias("major_amount")
    return matched.select("id", "currency", "is_crypto", "exponent", major_amount)


def unknown_currency_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments in unknown currencies, which ``strict_currency_lookup`` filters out."""
    payments, currencies = Store(spark, data_dir).read_all(
        "payments", "currency_details"
    )
    unmatched = enrichment.filter_unknown_currency_payments(payments, currencies)
    return unmatched.select("id", "user_id", "currency", "amount", "created_date")


def country_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truncated user and merchant country names for each payment."""
    payments, users, countries = Store(spark, data_dir).read_all(
        "payments", "users", "countries"
    )
    enriched = enrichment.with_user_columns(payments, users, "country")
    enriched = enrichment.with_short_user_country(enriched, countries)
    enriched = enrichment.with_short_merchant_country(enriched, countries)
    user_country = col("country_name").alias("user_country_name")
    return enriched.select("id", user_country, "merchant_country_name")


def label_payments_from_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's training label to their payments. The label is null for unknown users."""
    payments, users = Store(spark, data_dir).read_all("payments", "users")
    labelled = enrichment.with_user_columns(payments, users, "is_fraudster")
    label_name = class_name(col("is_fraudster")).alias("class_name")
    return labelled.select("id", "user_id", "is_fraudster", label_name)
