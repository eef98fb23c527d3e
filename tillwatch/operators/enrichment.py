"""Lookup joins that enrich payments and users with currency, country and fraud information.

The country table has no unique key. Duplicate codes are resolved to the first name in code point
order, so a lookup never duplicates rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring, upper

from tillwatch.functions.labels import encode_label
from tillwatch.functions.money import stored_dollars
from tillwatch.operators.joins import lookup_join

# Country names are truncated to this length for chart labels.
SHORT_NAME_LENGTH = 15

_log = logging.getLogger(__name__)


class UnknownCurrencyError(ValueError):
    """Raised when a payment's currency is missing from the currency table."""


def enrich_payments(
    payments: DataFrame,
    currencies: DataFrame,
    countries: DataFrame,
    fraudsters: DataFrame,
) -> DataFrame:
    """Add country name, currency details and fraud flag, and convert ``amount_usd`` to dollars."""
    enriched = with_fraud_flag(payments, fraudsters)
    enriched = with_currency_details(enriched, currencies)
    enriched = with_merchant_country_name(enriched, countries)
    return enriched.withColumn("amount_usd", stored_dollars()).select(
        *payments.columns,
        "merchant_country_name",
        "is_crypto",
        "exponent",
        "is_fraudster",
    )


def with_currency_details(
    df: DataFrame, currencies: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``is_crypto`` and ``exponent``; both are null for an unknown currency."""
    details = currencies.select(col("ccy").alias("currency"), "is_crypto", "exponent")
    return lookup_join(df, details, "currency", how)


def filter_unknown_currency_payments(
    payments: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return the payments whose currency is not in the currency table."""
    return with_currency_details(payments, currencies, "left_anti").select(
        *payments.columns
    )


def filter_known_currency_payments(
    payments: DataFrame, currencies: DataFrame, fail_on_unknown: bool = False
) -> DataFrame:
    """Return the payments whose currency is in the currency table, with currency details added.

    Unmatched payments are counted eagerly and logged in a warning, so none are dropped silently.

    Raises:
        UnknownCurrencyError: instead of logging the warning, if ``fail_on_unknown`` is set.
    """
    unmatched = filter_unknown_currency_payments(payments, currencies)
    count, example = unmatched.agg(F.count("*"), F.min("currency")).first()
    if count:
        message = f"{count} payments have an unknown currency, such as {example!r}"
        if fail_on_unknown:
            raise UnknownCurrencyError(message)
        _log.warning(message)
    return with_currency_details(payments, currencies, "inner")


def with_merchant_country_name(payments: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``merchant_country_name`` by a case-insensitive match on the three-letter code."""
    names = _country_names(countries, upper("code3")).toDF(
        "_code", "merchant_country_name"
    )
    with_join_key = payments.withColumn("_code", upper("merchant_country"))
    return lookup_join(with_join_key, names, "_code").drop("_code")


def with_short_merchant_country(payments: DataFrame, countries: DataFrame) -> DataFrame:
    """Add a truncated ``merchant_country_name`` by an exact match on the three-letter code."""
    names = _short_country_names(countries, "code3").toDF(
        "merchant_country", "merchant_country_name"
    )
    return lookup_join(payments, names, "merchant_country")


def with_short_user_country(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add a truncated ``country_name`` by an exact match on the two-letter code in ``country``."""
    names = _short_country_names(countries, "code").toDF("country", "country_name")
    return lookup_join(df, names, "country")


def with_fraud_flag(df: DataFrame, fraudsters: DataFrame) -> DataFrame:
    """Add a non-null ``is_fraudster`` flag that is true if the user appears in ``fraudsters``."""
    fraud_flags = fraudsters.select("user_id", lit(True).alias("is_fraudster"))
    joined = lookup_join(df, fraud_flags, "user_id")
    return joined.withColumn("is_fraudster", col("is_fraudster").isNotNull())


def with_user_columns(
    df: DataFrame, users: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join ``columns`` from ``users`` on ``user_id``; they are null for unregistered users."""
    return lookup_join(
        df, users.select(col("id").alias("user_id"), *columns), "user_id", how
    )


def known_users(users: DataFrame, countries: DataFrame) -> DataFrame:
    """Return users whose country is in ``countries``, keyed by ``user_id``, with ``country_name``.

    Only these users have attributes and a label in profiles and features.
    """
    names = _country_names(countries, col("code")).toDF("country", "country_name")
    matched = lookup_join(users, names, "country", "inner").select(
        *users.columns, "country_name"
    )
    return matched.withColumnRenamed("id", "user_id")


def labelled_users(users: DataFrame, countries: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``label`` for the users eligible for model training."""
    label = encode_label(col("is_fraudster"))
    return known_users(users, countries).select("user_id", label.alias("label"))


def _country_names(countries: DataFrame, code: Column) -> DataFrame:
    return countries.groupBy(code.alias("code")).agg(F.min("name").alias("name"))


def _short_country_names(countries: DataFrame, code_col: str) -> DataFrame:
    names = _country_names(countries, col(code_col))
    return names.withColumn("name", substring("name", 1, SHORT_NAME_LENGTH))
