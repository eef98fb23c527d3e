"""Approximate queries that trade a small, bounded error for less shuffling and sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.clock import month_start
from tillwatch.functions.money import stored_dollars
from tillwatch.operators import estimates
from tillwatch.operators.distributions import QUARTILES
from tillwatch.operators.enrichment import with_fraud_flag
from tillwatch.operators.metrics import RUN_KEYS
from tillwatch.operators.profiles import payer_spend
from tillwatch.operators.vocabulary import CATEGORY_COLUMNS
from tillwatch.plans.evaluation import logged_verdicts
from tillwatch.plans.profiles import SPEND_QUANTILES, unpivot_percentiles
from tillwatch.sources.store import Store


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of total spend per payer, with a rank error of at most 0.1%."""
    totals = payer_spend(Store(spark, data_dir).read("payments"))
    return unpivot_percentiles(
        estimates.approximate_quantiles(
            totals, [], "total_amount_usd", SPEND_QUANTILES, rank_error=0.001
        )
    )


def approx_user_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each payer's median payment amount, with a rank error of at most 1%."""
    payments = (
        Store(spark, data_dir).read("payments").withColumn("dollars", stored_dollars())
    )
    medians = estimates.approximate_quantiles(
        payments, ["user_id"], "dollars", {"median_amount_usd": 0.5}, rank_error=0.01
    )
    return medians.withColumnRenamed("value_count", "priced_count")


def approx_class_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount quartiles by month and class, with a rank error of at most 0.5%."""
    flagged = with_fraud_flag(
        *Store(spark, data_dir).read_all("payments", "fraudsters")
    )
    usd_payments = flagged.withColumns(
        {"month_start": month_start(col("created_date")), "dollars": stored_dollars()}
    ).filter(col("dollars").isNotNull())
    quartiles = estimates.approximate_quantiles(
        usd_payments,
        ["month_start", "is_fraudster"],
        "dollars",
        QUARTILES,
        rank_error=0.005,
    )
    return quartiles.withColumnRenamed("value_count", "priced_count")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logged run's ROC AUC, to within 0.004."""
    return estimates.approximate_roc_auc(logged_verdicts(spark, data_dir), RUN_KEYS)


def approx_category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which categories are frequent enough to become features."""
    return estimates.approximate_frequent_values(
        Store(spark, data_dir).read("payments")
    )


def approx_users_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per category.

    This helps distinguish a widespread pattern from the activity of a few high-volume users.
    """
    flagged = with_fraud_flag(
        *Store(spark, data_dir).read_all("payments", "fraudsters")
    )
    return estimates.approximate_users_per_value(flagged, CATEGORY_COLUMNS)
