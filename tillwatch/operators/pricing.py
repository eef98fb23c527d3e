"""USD amounts for payments, taken from their stored cents or imputed from an exchange rate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillwatch.functions.clock import month_start
from tillwatch.functions.money import dollars_at_rate, stored_dollars
from tillwatch.functions.numbers import sum_or_zero
from tillwatch.operators.enrichment import with_currency_details
from tillwatch.operators.joins import lookup_join

# The fixed rate date used to compare payments independently of exchange rate fluctuations.
DEFAULT_PRICING_DAY = date(2016, 1, 1)


def with_dollars(
    payments: DataFrame, currencies: DataFrame, rates: DataFrame
) -> DataFrame:
    """Add ``dollars``: the stored amount, falling back to conversion at the payment month's rate.

    ``origin`` records the source ("stored" or "imputed"), or "missing" if ``dollars`` is null
    because the rate or exponent is unavailable. Also adds the currency details and the columns of
    ``rates``, which comes from ``rates.monthly_rates``.
    """
    with_month = payments.withColumn("month_start", month_start(col("created_date")))
    with_rate = _with_monthly_rate(with_month, currencies, rates)
    stored = stored_dollars()
    imputed = dollars_at_rate()
    origin = when(stored.isNotNull(), "stored").when(imputed.isNotNull(), "imputed")
    return with_rate.withColumns(
        {"dollars": coalesce(stored, imputed), "origin": origin.otherwise("missing")}
    )


def with_fixed_rate_dollars(payments: DataFrame, day_rates: DataFrame) -> DataFrame:
    """Add ``usd_per_unit`` and ``dollars`` at one day's rates. Requires an ``exponent`` column."""
    return lookup_join(payments, day_rates, "currency").withColumn(
        "dollars", dollars_at_rate()
    )


def imputation_coverage(
    payments: DataFrame, currencies: DataFrame, rates: DataFrame
) -> DataFrame:
    """Count missing USD amounts and their imputation outcomes per month and currency.

    The rate and exponent are constant within a group, so they are joined after aggregation.
    """
    is_missing = stored_dollars().isNull()
    grouped = payments.groupBy(
        month_start(col("created_date")).alias("month_start"), "currency"
    )
    counts = grouped.agg(
        count("*").alias("payment_count"),
        count_if(is_missing).alias("missing"),
        sum_or_zero(when(is_missing, col("amount").cast("double"))).alias("amount"),
    )
    has_rate = col("usd_per_unit").isNotNull()
    has_exponent = col("exponent").isNotNull()
    outcomes = {
        "no_rate": ~has_rate,
        "no_exponent": has_rate & ~has_exponent,
        "imputed": has_rate & has_exponent,
    }
    return _with_monthly_rate(counts, currencies, rates).select(
        "month_start",
        "currency",
        "payment_count",
        "missing",
        *[
            when(condition, col("missing")).otherwise(0).alias(name)
            for name, condition in outcomes.items()
        ],
        coalesce(dollars_at_rate(), lit(0.0)).alias("imputed_usd"),
    )


def _with_monthly_rate(
    df: DataFrame, currencies: DataFrame, rates: DataFrame
) -> DataFrame:
    return lookup_join(
        with_currency_details(df, currencies), rates, ["month_start", "currency"]
    )
