"""Data quality checks for the stored tables and the training label."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    try_divide,
    upper,
    when,
)

from tillwatch.functions.labels import FRAUDSTER, NORMAL
from tillwatch.operators.categories import unpivot_columns
from tillwatch.operators.skew import broadcast_join_bounded
from tillwatch.runtime.frames import create_local_dataframe


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name, null_count, row_count`` for every column in a single pass."""
    count_exprs = [
        count_if(col(column).isNull()).alias(column) for column in df.columns
    ]
    return (
        df.agg(count("*").alias("_rows"), *count_exprs)
        .unpivot("_rows", df.columns, "column_name", "null_count")
        .select("column_name", "null_count", col("_rows").alias("row_count"))
    )


def find_unmatched_values(
    df: DataFrame,
    column: str,
    target: DataFrame,
    target_column: str,
    ignore_case: bool = False,
) -> DataFrame:
    """Return each non-null ``value`` of a column missing from the target, with its ``row_count``."""
    normalise = upper if ignore_case else col
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(col(column).alias("value"))
        .agg(count("*").alias("row_count"))
    )
    target_keys = target.select(normalise(target_column).alias("known"))
    return counts.join(target_keys, normalise("value") == col("known"), "left_anti")


def find_foreign_key_violations(
    payments: DataFrame,
    users: DataFrame,
    fraudsters: DataFrame,
    currencies: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Run ``find_unmatched_values`` on every foreign key (``link``) of the five stored tables."""
    violations = {
        "payments.user_id": find_unmatched_values(payments, "user_id", users, "id"),
        "payments.currency": find_unmatched_values(
            payments, "currency", currencies, "ccy"
        ),
        "payments.merchant_country": find_unmatched_values(
            payments, "merchant_country", countries, "code3", ignore_case=True
        ),
        "fraudsters.user_id": find_unmatched_values(fraudsters, "user_id", users, "id"),
        "users.country": find_unmatched_values(users, "country", countries, "code"),
    }
    tagged = [
        df.select(lit(foreign_key).alias("link"), "*")
        for foreign_key, df in violations.items()
    ]
    return reduce(DataFrame.unionByName, tagged)


def find_label_conflicts(
    users: DataFrame, fraudsters: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the users for whom the fraudster list and the training label disagree."""
    labels = users.select(col("id").alias("user_id"), "is_fraudster")
    listed = fraudsters.select("user_id", lit(True).alias("listed"))
    is_listed = col("listed").isNotNull()
    is_labelled_fraud = col("is_fraudster")
    conflict_kind = (
        when(is_labelled_fraud.isNull(), "unknown_user")
        .when(is_listed & ~is_labelled_fraud, "listed_only")
        .when(~is_listed & is_labelled_fraud, "labelled_only")
    )
    payment_counts = payments.groupBy("user_id").agg(count("*").alias("payment_count"))
    return (
        labels.join(listed, "user_id", "full")
        .select("user_id", conflict_kind.alias("conflict_kind"))
        .filter(col("conflict_kind").isNotNull())
        .join(payment_counts, "user_id", "left")
        .fillna({"payment_count": 0})
    )


def class_balance(labels: DataFrame, payments: DataFrame) -> DataFrame:
    """Count both classes and the unlabelled payers.

    ``ratio`` is the positive class weight that balances the classes.
    """
    label = col("label")
    negatives = count_if(label == NORMAL)
    positives = count_if(label == FRAUDSTER)
    return labels.join(payments.select("user_id").distinct(), "user_id", "full").agg(
        negatives.alias("negatives"),
        positives.alias("positives"),
        count_if(label.isNull()).alias("unlabelled"),
        try_divide(negatives, positives).alias("ratio"),
    )


def label_leakage(users: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure how well each column alone predicts ``is_fraudster``. Null counts as a value.

    ``purity`` is the accuracy of predicting each value's majority class, and ``baseline`` that of
    predicting the overall majority class. A column ``leaks`` if it separates the classes perfectly.
    If ``users`` is empty, each column still gets a row, with null ``purity`` and ``baseline``.
    """
    normal, fraud = col("normal"), col("fraud")
    total_users = F.sum(normal + fraud)
    has_both_classes = least(F.sum(normal), F.sum(fraud)) > 0
    leakage_stats = (
        unpivot_columns(users, columns, ["is_fraudster"])
        .groupBy("column_name", "value")
        .agg(
            count_if(~col("is_fraudster")).alias("normal"),
            count_if("is_fraudster").alias("fraud"),
        )
        .groupBy("column_name")
        .agg(
            count("*").alias("distinct_values"),
            try_divide(F.sum(greatest(normal, fraud)), total_users).alias("purity"),
            try_divide(greatest(F.sum(normal), F.sum(fraud)), total_users).alias(
                "baseline"
            ),
            (has_both_classes & (F.max(least(normal, fraud)) == 0)).alias("leaks"),
        )
    )
    column_names = create_local_dataframe(
        users.sparkSession, zip(columns), "column_name string"
    )
    joined = broadcast_join_bounded(column_names, leakage_stats, ["column_name"])
    return joined.fillna({"distinct_values": 0, "leaks": False})
