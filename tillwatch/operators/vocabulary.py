"""The vocabulary of payment categories that are frequent enough to become features."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from tillwatch.functions.numbers import decimal_fraction
from tillwatch.operators.categories import value_counts
from tillwatch.operators.skew import broadcast_join_bounded
from tillwatch.runtime import files
from tillwatch.runtime.frames import create_local_dataframe

# Categorical columns that describe user behaviour, and the relative frequency a value must exceed.
CATEGORY_COLUMNS = ("currency", "merchant_country", "source", "state")
MIN_SHARE = 0.001


class Category(NamedTuple):
    """A distinct value of a categorical payment column."""

    column_name: str
    value: str


@dataclass(frozen=True)
class Vocabulary:
    """Frequent categories, grouped by column and listed in feature order.

    The vocabulary is saved with features and models and reused to encode new payments, so model
    inputs stay consistent. The frequency threshold bounds its size: under 1,000 values per column
    by default.
    """

    categories: tuple[Category, ...]

    @classmethod
    def fit(
        cls,
        payments: DataFrame,
        columns: Sequence[str] = CATEGORY_COLUMNS,
        min_share: float = MIN_SHARE,
    ) -> Vocabulary:
        return cls.from_counts(value_counts(payments, columns), min_share)

    @classmethod
    def from_counts(cls, counts: DataFrame, min_share: float = MIN_SHARE) -> Vocabulary:
        """Build a vocabulary from precomputed payment ``value_counts``."""
        frequent = _filter_frequent_values(counts, min_share).select(*Category._fields)
        return cls(tuple(sorted(Category(*row) for row in frequent.collect())))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Vocabulary:
        entries = json.loads(files.read_text(spark, f"{folder}/vocabulary.json"))
        return cls(tuple(Category(**entry) for entry in entries))

    def save(self, spark: SparkSession, folder: str) -> None:
        entries = [category._asdict() for category in self.categories]
        files.create_text_file(
            spark, f"{folder}/vocabulary.json", json.dumps(entries, indent=1)
        )

    @property
    def places(self) -> dict[str, dict[str, int]]:
        """Return each category's vocabulary-wide index as ``{column: {value: index}}``."""
        indices: dict[str, dict[str, int]] = {}
        for index, (column, value) in enumerate(self.categories):
            indices.setdefault(column, {})[value] = index
        return indices

    @property
    def share_columns(self) -> dict[str, Category]:
        """Map feature column names, such as ``source_7_api_v2``, to their categories.

        Spark and most databases treat column names as case-insensitive and handle dots and quotes
        poorly. The slugified value is only for readability; the index makes the name unique.
        """
        return {
            f"{category.column_name}_{index}_{_slugify(category.value)}": category
            for index, category in enumerate(self.categories)
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(index, *category) for index, category in enumerate(self.categories)]
        return create_local_dataframe(
            spark, rows, "place int, column_name string, value string"
        )


def frequent_values(
    payments: DataFrame,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Return the values whose relative frequency in their column is strictly above ``min_share``.

    Nulls are not counted. ``value_no`` indexes each column's frequent values from 0 in code point
    order.
    """
    return _filter_frequent_values(value_counts(payments, columns), min_share)


def _filter_frequent_values(counts: DataFrame, min_share: float) -> DataFrame:
    if not 0 < min_share < 1:
        raise ValueError(f"min_share must lie between 0 and 1, but is {min_share}")
    column_totals = counts.groupBy("column_name").agg(
        F.sum("frequency").alias("entries")
    )
    value_window = Window.partitionBy("column_name").orderBy("value")
    return (
        broadcast_join_bounded(counts, column_totals, ["column_name"])
        .filter(col("frequency") > col("entries") * decimal_fraction(min_share))
        .select(
            "column_name",
            "value",
            col("frequency").alias("payment_count"),
            (col("frequency") / col("entries")).alias("share"),
            (row_number().over(value_window) - 1).alias("value_no"),
        )
    )


def _slugify(value: str) -> str:
    return re.sub("[^a-z0-9]+", "_", value.lower())
