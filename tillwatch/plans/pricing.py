"""Exchange rate and USD conversion queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.money import stored_cents, stored_dollars
from tillwatch.operators import pricing, rates
from tillwatch.operators.enrichment import with_currency_details
from tillwatch.sources.store import Store


def fx_rates_from_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the USD exchange rate per currency and date from the stored HTML pages."""
    return rates.rates_from_pages(Store(spark, data_dir).read("rate_pages"))


def crypto_rates_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the USD price per cryptocurrency and date from the stored JSON responses."""
    return rates.rates_from_quotes(Store(spark, data_dir).read("crypto_quotes"))


def impute_amount_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's USD amount and its origin: stored, imputed or missing."""
    priced = priced_payments(Store(spark, data_dir))
    return priced.select(
        "id", "month_start", col("dollars").alias("amount_usd"), "origin"
    )


def impute_with_crypto_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing USD amounts from the rate pages, falling back to crypto quotes."""
    store = Store(spark, data_dir)
    priced = pricing.with_dollars(
        store.read("payments").filter(stored_cents().isNull()),
        store.read("currency_details"),
        rates.monthly_rates(store.read("rate_pages"), store.read("crypto_quotes")),
    )
    return priced.fillna({"rate_source": "none"}).select(
        "id",
        "currency",
        "usd_per_unit",
        "rate_source",
        col("dollars").alias("amount_usd"),
    )


def fixed_date_pricing(
    spark: SparkSession, data_dir: str, rate_date: date = pricing.DEFAULT_PRICING_DAY
) -> DataFrame:
    """Return each payment's USD amount at the ``rate_date`` rates alongside its stored amount."""
    store = Store(spark, data_dir)
    priced = pricing.with_fixed_rate_dollars(
        with_currency_details(store.read("payments"), store.read("currency_details")),
        rates.rates_for_day(store.read("rate_pages"), rate_date),
    )
    fixed = col("dollars").alias("fixed_usd")
    stored = stored_dollars().alias("stored_usd")
    return priced.select("id", "usd_per_unit", fixed, stored)


def imputation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report USD imputation counts and failure reasons per month and currency."""
    store = Store(spark, data_dir)
    fx_rates = rates.monthly_rates(store.read("rate_pages"))
    return pricing.imputation_coverage(
        store.read("payments"), store.read("currency_details"), fx_rates
    )


def priced_payments(store: Store) -> DataFrame:
    """Return a store's payments with ``dollars``, imputed from the rate pages where missing."""
    fx_rates = rates.monthly_rates(store.read("rate_pages"))
    return pricing.with_dollars(
        store.read("payments"), store.read("currency_details"), fx_rates
    )
