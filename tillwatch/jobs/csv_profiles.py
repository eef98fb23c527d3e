"""Build user profiles directly from a CSV export to explore the data before loading it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwatch.operators import enrichment, validation
from tillwatch.operators.pricing import DEFAULT_PRICING_DAY, with_fixed_rate_dollars
from tillwatch.operators.profiles import (
    STATISTICS,
    payer_statistics,
    without_top_spenders,
)
from tillwatch.operators.rates import rates_for_day
from tillwatch.runtime.scratch import materialise
from tillwatch.runtime.threads import map_concurrently
from tillwatch.schema import COUNTRIES, CURRENCY_DETAILS, PAYMENTS, USERS, TableSpec
from tillwatch.sources.csv_export import read_export


class PricedExport:
    """An export's valid records, with payments converted to USD at one day's exchange rates.

    Payments whose currency is missing from the export's currency table cannot be converted. They
    are excluded, counted in a warning, and exposed as ``unknown_currency_payments``.
    """

    def __init__(
        self,
        spark: SparkSession,
        export: str,
        rate_pages: DataFrame,
        rate_date: date = DEFAULT_PRICING_DAY,
    ) -> None:
        tables = (PAYMENTS, CURRENCY_DETAILS, USERS, COUNTRIES)
        lines = read_export(spark, export, tables)

        def load_valid_records(table: TableSpec) -> DataFrame:
            records = validation.resolve_repeats(
                validation.check_records(lines, table), table
            )
            return materialise(validation.accepted(records), table.name)

        payments, currencies, self._users, self._countries = map_concurrently(
            spark, load_valid_records, tables
        )
        self.unknown_currency_payments = enrichment.filter_unknown_currency_payments(
            payments, currencies
        )
        matched_df = enrichment.filter_known_currency_payments(payments, currencies)
        self._priced = with_fixed_rate_dollars(
            matched_df, rates_for_day(rate_pages, rate_date)
        )

    def payments(self) -> DataFrame:
        """Return the payments with ``dollars``, the user's label and the merchant's country."""
        labelled_df = enrichment.with_user_columns(
            self._priced, self._users, "is_fraudster"
        )
        return enrichment.with_short_merchant_country(labelled_df, self._countries)

    def profiles(self) -> DataFrame:
        """Return each paying user's label, country and statistics, excluding the top spenders.

        ``transaction_count`` is null for unregistered users.
        """
        stats_df = without_top_spenders(payer_statistics(self._priced, col("dollars")))
        labelled_df = enrichment.with_user_columns(
            stats_df, self._users, "is_fraudster", "country"
        )
        enriched_df = enrichment.with_short_user_country(labelled_df, self._countries)
        transaction_count = when(
            col("is_fraudster").isNotNull(), col("transaction_count")
        )
        return enriched_df.withColumn("transaction_count", transaction_count).select(
            "user_id", "is_fraudster", "country_name", *STATISTICS
        )
