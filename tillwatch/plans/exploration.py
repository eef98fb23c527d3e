"""Exploratory queries that compare fraudsters with other users.

Payment labels come from the ``fraudsters`` table, and user labels from ``users.is_fraudster``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import exploration
from tillwatch.operators import categories, distributions, profiles
from tillwatch.operators.enrichment import with_fraud_flag, with_merchant_country_name
from tillwatch.operators.vocabulary import CATEGORY_COLUMNS
from tillwatch.plans.pricing import priced_payments
from tillwatch.plans.profiles import complete_profiles
from tillwatch.runtime.scratch import create_scratch_dir
from tillwatch.sources.store import Store


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploration report and return its table of contents."""
    return exploration.write_report(
        spark, data_dir, create_scratch_dir(spark, "report")
    ).contents()


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of each categorical payment column."""
    ranked = categories.with_value_ranks(_payment_value_counts(Store(spark, data_dir)))
    return exploration.as_payment_counts(ranked)


def merge_small_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each categorical payment column, merging rare values into one bucket."""
    merged = categories.merge_rare_values(_payment_value_counts(Store(spark, data_dir)))
    return exploration.as_payment_counts(merged.drop("column_total"))


def class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each categorical payment column by class."""
    tables = Store(spark, data_dir).read_all("payments", "countries", "fraudsters")
    return exploration.payment_crosstab(*tables)


def top_payment_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ten most frequent values of each categorical payment column between classes."""
    return categories.top_values(class_crosstab(spark, data_dir))


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage distribution of each categorical payment column within each class."""
    return exploration.as_payment_counts(
        categories.class_shares(class_crosstab(spark, data_dir))
    )


def class_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of USD amounts by payment type and class."""
    store = Store(spark, data_dir)
    flagged = with_fraud_flag(priced_payments(store), store.read("fraudsters"))
    return distributions.amount_summary(flagged, ["type", "is_fraudster"])


def monthly_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the category distributions, which the model assumes are stable."""
    flagged = with_fraud_flag(
        *Store(spark, data_dir).read_all("payments", "fraudsters")
    )
    return categories.monthly_drift(flagged, CATEGORY_COLUMNS)


def user_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank users' ``has_email``, KYC and country values, excluding outlier users."""
    trimmed = _typical_profiles(Store(spark, data_dir), profiles.payer_spend)
    counts = categories.value_counts(trimmed, exploration.USER_CATEGORIES)
    return categories.with_value_ranks(counts).withColumnRenamed(
        "frequency", "user_count"
    )


def top_user_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the most frequent ``has_email``, KYC and country values between classes."""
    trimmed = _typical_profiles(Store(spark, data_dir), profiles.payer_spend)
    return categories.top_values(
        categories.class_crosstab(trimmed, exploration.USER_CATEGORIES)
    )


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's box plot statistics for the number of payments per user."""
    trimmed = _typical_profiles(Store(spark, data_dir), profiles.payer_spend)
    return distributions.box_statistics(trimmed, "transaction_count")


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class kernel density estimates of total spend, median amount and birth year."""
    trimmed = _typical_profiles(
        Store(spark, data_dir), profiles.stored_payer_statistics
    )
    return distributions.density_curves(trimmed, exploration.DENSITY_MEASURES)


def class_pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class pairwise 2D histograms of payment count, total spend and median amount."""
    user_profiles = complete_profiles(Store(spark, data_dir))
    return distributions.pair_bins(user_profiles, exploration.PAIRED_MEASURES)


def _payment_value_counts(store: Store) -> DataFrame:
    enriched = with_merchant_country_name(*store.read_all("payments", "countries"))
    return categories.value_counts(enriched, exploration.PAYMENT_CATEGORIES)


def _typical_profiles(
    store: Store, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    payments, users, countries = store.read_all("payments", "users", "countries")
    return profiles.typical_profiles(users, countries, summarise(payments))
