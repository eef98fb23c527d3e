"""Read and write features and labels as CSV, for tools outside Spark.

Feature files have a header with the exact feature names. Label files have no header.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillwatch.operators.features import (
    LABEL_SCHEMA,
    FeatureTable,
    feature_names,
    feature_schema,
)
from tillwatch.operators.vocabulary import Vocabulary

# Standard CSV: escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_feature_csv(table: FeatureTable, folder: str) -> None:
    """Write ``features_csv`` and ``labels_csv`` under ``folder``. Neither may already exist."""
    features_df = table.to_columns().toDF("user_id", *feature_names(table.vocabulary))
    features_df.write.csv(f"{folder}/features_csv", header=True, **_CSV_OPTIONS)
    table.labels().write.csv(f"{folder}/labels_csv", header=False, **_CSV_OPTIONS)


def read_feature_csv(
    spark: SparkSession, folder: str, vocabulary: Vocabulary
) -> FeatureTable:
    """Read exported features and labels with explicit schemas.

    Spark cannot resolve column names that differ only in case, so the header is validated first
    and columns are then mapped by position.

    Raises:
        ValueError: the files were written with a different vocabulary.
    """
    expected_header = ["user_id", *feature_names(vocabulary)]
    # multiLine makes files unsplittable, so enable it only if a column name has a line break.
    options = {
        **_CSV_OPTIONS,
        "multiLine": any("\n" in name or "\r" in name for name in expected_header),
    }
    header = spark.read.csv(f"{folder}/features_csv", **options).first()
    if list(header or ()) != expected_header:
        raise ValueError(f"The features in {folder} do not match the vocabulary")
    schema = feature_schema(vocabulary)
    features_df = spark.read.csv(
        f"{folder}/features_csv", schema, header=True, mode="FAILFAST", **options
    )
    labels_df = spark.read.csv(
        f"{folder}/labels_csv", LABEL_SCHEMA, mode="FAILFAST", **_CSV_OPTIONS
    )
    return FeatureTable.from_columns(features_df, vocabulary).with_labels(labels_df)
