"""The feature store: features, labels and vocabulary, published atomically as one snapshot.

Features and labels share the same hash partitioning on ``user_id``, so a user lookup reads one
bucket of each.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from tillwatch.operators.features import LABEL_SCHEMA, FeatureTable, feature_schema
from tillwatch.operators.joins import one_to_one_join
from tillwatch.operators.vocabulary import Vocabulary
from tillwatch.runtime import files
from tillwatch.runtime.threads import run_concurrently
from tillwatch.sources.buckets import BucketLayout, scan
from tillwatch.sources.commits import get_published_dir, publishing
from tillwatch.sources.feature_csv import read_feature_csv, write_feature_csv

# A single id, a collection of ids, a DataFrame with a ``user_id`` column, or None for all users.
UserIds = str | Collection[str] | DataFrame | None

_LAYOUT_FILE = "buckets.json"
_TYPICAL_BYTES_PER_USER = 100


class FeatureStore:
    """A feature store snapshot, pinned to the latest version at construction time.

    Raises:
        FileNotFoundError: no features have been written at the location.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = get_published_dir(spark, location)
        self.vocabulary = Vocabulary.load(spark, self.folder)
        layout_path = f"{self.folder}/{_LAYOUT_FILE}"
        has_layout = files.exists(spark, layout_path)
        self.buckets = BucketLayout(
            *json.loads(files.read_text(spark, layout_path)) if has_layout else ()
        )

    @classmethod
    def write(
        cls, table: FeatureTable, location: str, export_csv: bool = False
    ) -> FeatureStore:
        """Replace the store's contents with ``table``, which is scanned once per output.

        Raises:
            ValueError: a ``user_id`` is null or duplicated. The store is left unchanged.
        """
        spark = table.rows.sparkSession
        estimated_bytes = _count_unique_users(table.rows) * _TYPICAL_BYTES_PER_USER
        layout = BucketLayout.for_size(spark, "user_id", estimated_bytes)
        with publishing(spark, location) as output_dir:
            table.vocabulary.save(spark, output_dir)
            files.create_text_file(
                spark, f"{output_dir}/{_LAYOUT_FILE}", json.dumps(layout)
            )
            writers = [
                partial(layout.write, table.to_columns(), f"{output_dir}/features"),
                partial(layout.write, table.labels(), f"{output_dir}/labels"),
            ]
            if export_csv:
                writers.append(partial(write_feature_csv, table, output_dir))
            run_concurrently(spark, *writers)
        return cls(spark, location)

    def features(self, user_ids: UserIds = None) -> DataFrame:
        """Return ``user_id`` and one column per feature. Unknown ids are ignored."""
        return self._read("features", feature_schema(self.vocabulary), user_ids)

    def labels(self, user_ids: UserIds = None) -> DataFrame:
        """Return ``user_id`` and ``label``, which is null for unlabelled users."""
        return self._read("labels", LABEL_SCHEMA, user_ids)

    def read(self, user_ids: UserIds = None) -> FeatureTable:
        """Return the features joined with their labels."""
        feature_table = FeatureTable.from_columns(
            self.features(user_ids), self.vocabulary
        )
        return feature_table.with_labels(self.labels(user_ids))

    def read_csv(self) -> FeatureTable:
        """Read the features and labels from the CSV export."""
        return read_feature_csv(self.spark, self.folder, self.vocabulary)

    def _read(
        self, name: str, schema: StructType | str, user_ids: UserIds
    ) -> DataFrame:
        read_buckets = partial(scan, self.spark, [f"{self.folder}/{name}"], schema)
        if user_ids is None:
            return read_buckets()
        if isinstance(user_ids, DataFrame):
            ids_df = user_ids.select("user_id").distinct()
            return one_to_one_join(
                read_buckets(self.buckets.holding(ids_df)),
                ids_df,
                "user_id",
                "left_semi",
            )
        requested_ids = [user_ids] if isinstance(user_ids, str) else list(user_ids)
        return read_buckets(self.buckets.holding(requested_ids)).filter(
            col("user_id").isin(requested_ids)
        )


def _count_unique_users(df: DataFrame) -> int:
    is_invalid_id = col("user_id").isNull() | (col("count") > 1)
    counts_df = df.groupBy("user_id").count()
    user_count, invalid_count = counts_df.agg(
        count("*"), count_if(is_invalid_id)
    ).first()
    if invalid_count:
        raise ValueError(
            f"Refusing to store features: {invalid_count} user ids are null or repeated"
        )
    return user_count
