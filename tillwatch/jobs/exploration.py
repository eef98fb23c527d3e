"""Exploratory analysis job: build chart-ready tables comparing fraudsters with other users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from tillwatch.operators import categories, distributions, profiles, quality
from tillwatch.operators.enrichment import enrich_payments, with_merchant_country_name
from tillwatch.operators.joins import bloom_semi_join, check_broadcast_size
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.runtime.scratch import materialise, scratch_scope
from tillwatch.runtime.threads import run_concurrently
from tillwatch.schema import FRAUDSTERS
from tillwatch.sources.reports import Report
from tillwatch.sources.store import Store

# Columns analysed by each type of report section.
PAYMENT_CATEGORIES = (
    "state",
    "merchant_category",
    "merchant_country_name",
    "currency",
    "entry_method",
    "type",
    "source",
)
USER_CATEGORIES = ("has_email", "kyc", "country_name")
DENSITY_MEASURES = ("total_amount_usd", "median_amount_usd", "birth_year")
PAIRED_MEASURES = ("transaction_count", "total_amount_usd", "median_amount_usd")
USER_ATTRIBUTES = (
    "has_email",
    "phone_country",
    "terms_version",
    "state",
    "country",
    "birth_year",
    "kyc",
    "failed_sign_in_attempts",
)


def payment_crosstab(
    payments: DataFrame, countries: DataFrame, fraudsters: DataFrame
) -> DataFrame:
    """Count the values of ``PAYMENT_CATEGORIES`` for known fraudsters and for all other users.

    If the fraudster table is too large to broadcast, only the fraudsters' payments are shuffled.
    Their counts are then subtracted from the overall counts.
    """
    enriched_df = with_merchant_country_name(payments, countries).select(
        "user_id", *PAYMENT_CATEGORIES
    )
    fraudsters, can_broadcast = check_broadcast_size(fraudsters.select("user_id"))
    if can_broadcast:
        fraud_flags = broadcast(fraudsters.withColumn("is_fraudster", lit(True)))
        flagged_df = enriched_df.join(fraud_flags, "user_id", "left").fillna(
            {"is_fraudster": False}
        )
        return categories.class_crosstab(flagged_df, PAYMENT_CATEGORIES)
    fraudster_payments = bloom_semi_join(enriched_df, fraudsters, "user_id").select(
        "*", lit(True)
    )
    combined_df = enriched_df.withColumn("is_fraudster", lit(False)).union(
        fraudster_payments
    )
    counts = categories.class_crosstab(combined_df, PAYMENT_CATEGORIES)
    return counts.withColumn(
        "normal_count", col("normal_count") - col("fraudster_count")
    )


def payment_null_counts(
    payments: DataFrame, currencies: DataFrame, countries: DataFrame
) -> DataFrame:
    """Count nulls in enriched payments. The fraud flag is never null, so no labels are needed."""
    empty_fraudsters = create_local_dataframe(
        payments.sparkSession, [], FRAUDSTERS.schema
    )
    return quality.null_counts(
        enrich_payments(payments, currencies, countries, empty_fraudsters)
    )


def as_payment_counts(counts: DataFrame) -> DataFrame:
    return counts.withColumnRenamed("frequency", "payment_count")


def write_report(
    spark: SparkSession, store_location: str, report_location: str
) -> Report:
    """Overwrite the exploration report.

    Each table is opened once, so all sections use the same snapshot. Payments are aggregated into
    one crosstab and one row per user, from which eight of the ten sections are derived.
    """
    store = Store(spark, store_location)
    payments, users, countries = store.read_all("payments", "users", "countries")
    fraudsters, currencies = store.read_all("fraudsters", "currency_details")
    with scratch_scope(spark):
        payment_sections, user_sections = run_concurrently(
            spark,
            lambda: _payment_sections(
                payment_crosstab(payments, countries, fraudsters)
            ),
            lambda: _user_sections(payments, users, countries),
        )
        sections = {
            "null_counts": payment_null_counts(payments, currencies, countries),
            **payment_sections,
            **user_sections,
            "label_leakage": quality.label_leakage(users, USER_ATTRIBUTES),
        }
        return Report.write(spark, report_location, sections)


def _payment_sections(crosstab: DataFrame) -> dict[str, DataFrame]:
    crosstab = materialise(crosstab, "crosstab")
    ranked_counts = categories.with_value_ranks(
        categories.crosstab_to_value_counts(crosstab)
    )
    return {
        "value_frequencies": as_payment_counts(ranked_counts),
        "class_crosstab": crosstab,
        "top_payment_categories": categories.top_values(crosstab),
        "class_shares": as_payment_counts(categories.class_shares(crosstab)),
    }


def _user_sections(
    payments: DataFrame, users: DataFrame, countries: DataFrame
) -> dict[str, DataFrame]:
    stats_df = materialise(profiles.stored_payer_statistics(payments), "payers")
    typical_profiles = materialise(
        profiles.typical_profiles(users, countries, stats_df), "typical"
    )
    complete_profiles = profiles.complete_profiles(users, countries, stats_df)
    crosstab = categories.class_crosstab(typical_profiles, USER_CATEGORIES)
    return {
        "top_user_categories": categories.top_values(crosstab),
        "class_box_stats": distributions.box_statistics(
            typical_profiles, "transaction_count"
        ),
        "class_density": distributions.density_curves(
            typical_profiles, DENSITY_MEASURES
        ),
        "class_pair_bins": distributions.pair_bins(complete_profiles, PAIRED_MEASURES),
    }
