"""Queries that build user profiles from payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.labels import class_name
from tillwatch.operators import profiles
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.operators.versions import min_row_per_key
from tillwatch.plans.pricing import priced_payments
from tillwatch.runtime.scratch import materialise
from tillwatch.sources.store import Store

# Quartiles and the outlier threshold, keyed by percentile.
SPEND_QUANTILES = {"25": 0.25, "50": 0.5, "75": 0.75, "99": profiles.OUTLIER_QUANTILE}


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's attributes, country name and four payment statistics."""
    store = Store(spark, data_dir)
    user_stats = profiles.payer_statistics(priced_payments(store), col("dollars"))
    return profiles.user_profiles(
        store.read("users"), store.read("countries"), user_stats
    )


def user_payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments per registered user, using stored USD amounts without imputation."""
    payments, users = Store(spark, data_dir).read_all("payments", "users")
    user_ids = users.select(col("id").alias("user_id"))
    return profiles.stored_payer_statistics(payments).join(user_ids, "user_id")


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled users whose profile has no missing values."""
    label = class_name(col("is_fraudster")).alias("class_name")
    return complete_profiles(Store(spark, data_dir)).select(
        "user_id", label, *profiles.STATISTICS
    )


def payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interval between each payment and the same user's previous payment."""
    payments = (
        Store(spark, data_dir).read("payments").select("id", "user_id", "created_date")
    )
    return profiles.with_payment_intervals(payments).drop("created_date")


def mean_period_in_feed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's mean payment interval in first-arrival order and event-time order."""
    feed = Store(spark, data_dir).read("payment_feed")
    messages = feed.select("id", "message_no", "user_id", "created_date")
    first_messages = min_row_per_key(messages, "id", ["message_no"]).drop("id")
    return profiles.mean_payment_intervals(
        materialise(first_messages, "bookings"), "message_no"
    )


def spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of total spend per paying user."""
    totals = profiles.payer_spend(Store(spark, data_dir).read("payments"))
    return unpivot_percentiles(
        exact_quantiles(totals, [], "total_amount_usd", SPEND_QUANTILES)
    )


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paying users whose total spend is below the 99th percentile."""
    totals = profiles.payer_spend(Store(spark, data_dir).read("payments"))
    return profiles.without_top_spenders(totals)


def complete_profiles(store: Store) -> DataFrame:
    """Return the user profiles with no missing values, computed from stored USD amounts."""
    payments, users, countries = store.read_all("payments", "users", "countries")
    return profiles.complete_profiles(
        users, countries, profiles.stored_payer_statistics(payments)
    )


def unpivot_percentiles(quantiles: DataFrame) -> DataFrame:
    """Unpivot a single row of ``SPEND_QUANTILES`` columns into one row per percentile."""
    df = quantiles.unpivot(
        "value_count", list(SPEND_QUANTILES), "percentile", "total_amount_usd"
    )
    return df.select(
        col("percentile").cast("int"),
        "total_amount_usd",
        col("value_count").alias("payers"),
    )
