"""The feature table, with one row of numeric features per user."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    array_size,
    avg,
    col,
    concat,
    count,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from tillwatch.functions.labels import (
    FRAUDSTER,
    NORMAL,
    encode_label,
    passed_identity_check,
)
from tillwatch.functions.numbers import nan_to_null
from tillwatch.operators.categories import value_counts
from tillwatch.operators.joins import one_to_one_join
from tillwatch.operators.pricing import with_dollars
from tillwatch.operators.profiles import skew_aware_payer_statistics, user_profiles
from tillwatch.operators.shares import pack_category_counts, unpack_shares
from tillwatch.operators.skew import (
    SkewedGroups,
    find_skewed_groups,
    skewed_groups_from_sample,
    is_sampled,
    broadcast_join_bounded,
)
from tillwatch.operators.vocabulary import CATEGORY_COLUMNS, Vocabulary
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.runtime.scratch import materialise
from tillwatch.runtime.threads import run_concurrently

# User profile features and their data types. Account state is deliberately excluded: it leaks the
# label, and the decisions themselves modify it.
PROFILE_FEATURES = {
    "has_email": "int",
    "birth_year": "int",
    "kyc": "int",
    "failed_sign_in_attempts": "int",
    "transaction_count": "bigint",
    "mean_transaction_period": "bigint",
    "total_amount_usd": "double",
    "median_amount_usd": "double",
}

# The payment columns required to build features.
PAYMENT_INPUT_COLUMNS = (
    "user_id",
    "created_date",
    "amount",
    "amount_usd",
    *CATEGORY_COLUMNS,
)

LABEL_SCHEMA = "user_id string, label int"


@dataclass(frozen=True)
class FeatureTable:
    """Per-user features and their category vocabulary.

    Attributes:
        rows: ``user_id``, the ``PROFILE_FEATURES``, ``shares`` and, where needed, ``label``.
            Shares are kept in one array column, because Spark is much slower on a hundred columns.
        vocabulary: the category of each element in ``shares``.
    """

    rows: DataFrame
    vocabulary: Vocabulary

    @classmethod
    def from_columns(cls, features: DataFrame, vocabulary: Vocabulary) -> FeatureTable:
        """Build a feature table from the wide format returned by ``to_columns``."""
        shares = f"CAST(array({', '.join(vocabulary.share_columns)}) AS array<double>) AS shares"
        return cls(
            features.selectExpr("user_id", *PROFILE_FEATURES, shares), vocabulary
        )

    def to_columns(self) -> DataFrame:
        """Return ``user_id`` and one column per feature, the wide format for storage and export."""
        shares = [
            f"shares[{i}] AS {name}"
            for i, name in enumerate(self.vocabulary.share_columns)
        ]
        return self.rows.selectExpr("user_id", *PROFILE_FEATURES, *shares)

    def labels(self) -> DataFrame:
        return self.rows.select("user_id", "label")

    def with_rows(self, rows: DataFrame) -> FeatureTable:
        return replace(self, rows=rows)

    def with_labels(self, labels: DataFrame) -> FeatureTable:
        return self.with_rows(one_to_one_join(self.rows, labels, "user_id", "inner"))

    def labelled(self) -> FeatureTable:
        """Filter to users with a non-null label."""
        return self.with_rows(self.rows.filter(col("label").isNotNull()))

    def materialised(self) -> FeatureTable:
        return self.with_rows(materialise(self.rows, "features"))

    def long_form(self) -> DataFrame:
        """Unpivot to ``user_id, feature, value, label``, keeping null values."""
        joined = broadcast_join_bounded(
            self._values(), self._name_frame(), ["feature_no"]
        )
        return joined.select("user_id", "feature", "value", "label")

    def overview(self) -> DataFrame:
        """Return the label, the profile features and three summary statistics of the shares.

        ``shares_filled`` counts the non-null shares and ``shares_used`` those above 0.
        ``shares_squared``, their sum of squares, rises as payments concentrate in fewer categories.
        """
        non_null_count = array_size("shares")
        sum_of_squares = aggregate(
            "shares", lit(0.0), lambda acc, share: acc + share * share
        )
        return self.rows.withColumn("shares", array_compact("shares")).select(
            "user_id",
            "label",
            *PROFILE_FEATURES,
            non_null_count.alias("shares_filled"),
            array_size(array_remove("shares", 0.0)).alias("shares_used"),
            when(non_null_count > 0, sum_of_squares).alias("shares_squared"),
        )

    def class_contrast(self) -> DataFrame:
        """Return each feature's non-null count and mean per class."""
        classes = {"normal": NORMAL, "fraudster": FRAUDSTER}
        values_by_class = {
            name: when(col("label") == label, col("value"))
            for name, label in classes.items()
        }
        return self._per_feature(
            {f"{name}_count": count(value) for name, value in values_by_class.items()},
            {f"{name}_mean": avg(value) for name, value in values_by_class.items()},
        )

    def describe(self) -> DataFrame:
        """Return the counts, sum, minimum and maximum of each feature and of the label."""
        value = col("value")
        counts = {"user_count": count("*"), "filled": count(value)}
        stats = {"total": F.sum(value), "lowest": F.min(value), "highest": F.max(value)}
        label_summary = self.rows.select(
            col("label").cast("double").alias("value")
        ).agg(lit("label").alias("feature"), *_alias_columns({**counts, **stats}))
        return self._per_feature(counts, stats).unionByName(label_summary)

    def _per_feature(
        self, counts: dict[str, Column], stats: dict[str, Column]
    ) -> DataFrame:
        """Aggregate ``value`` per feature. Every feature gets a row, even if the table is empty."""
        aggregated = (
            self._values()
            .groupBy("feature_no")
            .agg(*_alias_columns({**counts, **stats}))
        )
        joined = broadcast_join_bounded(self._name_frame(), aggregated, ["feature_no"])
        return joined.fillna(0, list(counts)).drop("feature_no")

    def _values(self) -> DataFrame:
        exploded = posexplode(feature_values()).alias("feature_no", "value")
        return self.rows.select("user_id", "label", exploded)

    def _name_frame(self) -> DataFrame:
        names = enumerate(feature_names(self.vocabulary))
        return create_local_dataframe(
            self.rows.sparkSession, names, "feature_no int, feature string"
        )


def feature_names(vocabulary: Vocabulary) -> list[str]:
    """Return the unsanitised name of each feature, such as ``source_api.v2``."""
    return [
        *PROFILE_FEATURES,
        *["_".join(category) for category in vocabulary.categories],
    ]


def feature_values() -> Column:
    """Return all features as a single array column, in ``feature_names`` order."""
    return concat(array(*PROFILE_FEATURES), "shares")


def feature_schema(vocabulary: Vocabulary) -> StructType:
    """Return the schema of ``FeatureTable.to_columns``."""
    share_types = dict.fromkeys(vocabulary.share_columns, "double")
    column_types = {"user_id": "string", **PROFILE_FEATURES, **share_types}
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    )


def build_features(
    payments: DataFrame,
    users: DataFrame,
    countries: DataFrame,
    currencies: DataFrame,
    rates: DataFrame,
    vocabulary: Vocabulary | None = None,
) -> FeatureTable:
    """Build features for every known user and every payer.

    The result is computed eagerly and materialised, so repeated scans are cheap.

    Args:
        payments: should be a plain scan or a materialised table, as it is read three times.
        rates: monthly exchange rates, for payments without a stored dollar amount.
        vocabulary: the vocabulary saved with a model, or None to fit one on ``payments``.
    """
    (vocabulary, skewed_payers), usd_payments = run_concurrently(
        payments.sparkSession,
        lambda: _find_vocabulary_and_skewed_payers(payments, vocabulary),
        lambda: with_dollars(payments, currencies, rates),
    )
    payer_stats = skew_aware_payer_statistics(
        usd_payments, col("dollars"), skewed_payers
    )
    encoded = user_profiles(users, countries, payer_stats).withColumns(
        {
            "label": encode_label(col("is_fraudster")),
            "kyc": passed_identity_check(col("kyc")),
            "total_amount_usd": nan_to_null("total_amount_usd"),
            "median_amount_usd": nan_to_null("median_amount_usd"),
        }
    )
    profiles = encoded.select("user_id", "label", *PROFILE_FEATURES)
    packed = profiles.join(
        pack_category_counts(payments, vocabulary), "user_id", "left"
    )
    return FeatureTable(unpack_shares(packed, vocabulary), vocabulary).materialised()


def _find_vocabulary_and_skewed_payers(
    payments: DataFrame, vocabulary: Vocabulary | None
) -> tuple[Vocabulary, SkewedGroups | None]:
    """Detect skewed payers and, if no vocabulary is given, fit one in the same scan."""
    if vocabulary is not None:
        return vocabulary, find_skewed_groups(payments, ["user_id"])
    sampled_payer = when(is_sampled(payments.sparkSession), col("user_id"))
    projected = payments.select(*CATEGORY_COLUMNS, sampled_payer.alias("user_id"))
    counts = materialise(value_counts(projected, projected.columns), "value-counts")
    is_payer = col("column_name") == "user_id"
    payer_counts = counts.filter(is_payer).select(
        col("value").alias("user_id"), "frequency"
    )
    return run_concurrently(
        payments.sparkSession,
        lambda: Vocabulary.from_counts(counts.filter(~is_payer)),
        lambda: skewed_groups_from_sample(payer_counts),
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
