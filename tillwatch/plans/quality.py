"""Data quality checks for missing and inconsistent values in the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.exploration import USER_ATTRIBUTES, payment_null_counts
from tillwatch.operators import quality
from tillwatch.operators.enrichment import labelled_users
from tillwatch.sources.store import Store


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the enriched payments."""
    tables = Store(spark, data_dir).read_all(
        "payments", "currency_details", "countries"
    )
    return payment_null_counts(*tables)


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key violations in user, currency and country references."""
    table_names = ("payments", "users", "fraudsters", "currency_details", "countries")
    return quality.find_foreign_key_violations(
        *Store(spark, data_dir).read_all(*table_names)
    )


def label_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose training label conflicts with the ``fraudsters`` table."""
    tables = Store(spark, data_dir).read_all("users", "fraudsters", "payments")
    return quality.find_label_conflicts(*tables)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training class counts and the class weight that balances them."""
    payments, users, countries = Store(spark, data_dir).read_all(
        "payments", "users", "countries"
    )
    return quality.class_balance(labelled_users(users, countries), payments)


def label_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect user columns that leak the label and must not be used as features."""
    return quality.label_leakage(Store(spark, data_dir).read("users"), USER_ATTRIBUTES)
