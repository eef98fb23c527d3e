"""Tests that the feature store always holds one complete, consistent version."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.failures import stop_before_commit
from tillwatch.operators.features import (
    LABEL_SCHEMA,
    PROFILE_FEATURES,
    FeatureTable,
    feature_schema,
)
from tillwatch.operators.vocabulary import Category, Vocabulary
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.sources.feature_csv import read_feature_csv
from tillwatch.sources.feature_store import FeatureStore

SIMILAR_VALUES = ("a", "A", "a ", " a", "a.", 'a,"', "a\\", "")


def make_table(spark, values=SIMILAR_VALUES):
    vocabulary = Vocabulary(tuple(Category("source", value) for value in values))
    shares = [i / 7 for i in range(len(values))]
    rows = [
        ("fraudster", 1, 1980, 0, 2, 2**40, 5, 0.1 + 0.2, 1e-9, *shares),
        ("unlabelled", *[None] * (len(PROFILE_FEATURES) + len(values))),
    ]
    features = create_local_dataframe(spark, rows, feature_schema(vocabulary))
    labels = create_local_dataframe(
        spark, [("fraudster", 1), ("unlabelled", None)], LABEL_SCHEMA
    )
    return FeatureTable.from_columns(features, vocabulary).with_labels(labels)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("features"))
    return FeatureStore.write(make_table(spark), location, export_csv=True)


def test_similar_feature_names_stay_distinct_in_tables_and_csv(spark, store):
    assert store.vocabulary == make_table(spark).vocabulary
    assert_same_rows(store.read().rows, make_table(spark).rows)
    assert_same_rows(store.read_csv().rows, make_table(spark).rows)


def test_csv_export_has_exact_feature_names_and_headerless_labels(store):
    def read_csv_files(dir_name):
        paths = Path(store.folder, dir_name).glob("*.csv")
        return [list(csv.reader(path.read_text().splitlines())) for path in paths]

    header = (
        "user_id",
        *PROFILE_FEATURES,
        *[f"source_{value}" for value in SIMILAR_VALUES],
    )
    assert {tuple(rows[0]) for rows in read_csv_files("features_csv")} == {header}
    assert sorted(sum(read_csv_files("labels_csv"), [])) == [
        ["fraudster", "1"],
        ["unlabelled", ""],
    ]


def test_feature_name_with_newline_round_trips_through_csv(spark, tmp_path):
    table = make_table(spark, ["two\nlines"])
    store = FeatureStore.write(table, str(tmp_path), export_csv=True)
    assert_same_rows(store.read_csv().rows, table.rows)


def test_read_csv_rejects_mismatched_vocabulary(spark, store):
    reordered = Vocabulary(store.vocabulary.categories[::-1])
    with pytest.raises(ValueError, match="do not match"):
        read_feature_csv(spark, store.folder, reordered)


@pytest.mark.parametrize(
    ("wanted", "found"),
    [
        ("fraudster", 1),
        ("FRAUDSTER", 0),
        (["unlabelled", "unlabelled", "nobody"], 1),
        ([], 0),
    ],
)
def test_lookups_return_each_stored_user_once(store, wanted, found):
    assert store.read(wanted).rows.count() == found


@pytest.mark.parametrize("user_id", [None, "same"])
def test_write_rejects_null_or_duplicate_user_ids(spark, tmp_path, user_id):
    table = make_table(spark)
    invalid_df = table.rows.withColumn("user_id", lit(user_id).cast("string"))
    with pytest.raises(ValueError, match="null or repeated"):
        FeatureStore.write(
            table.with_rows(invalid_df.limit(2 if user_id else 1)), str(tmp_path)
        )
    with pytest.raises(FileNotFoundError):
        FeatureStore(spark, str(tmp_path))


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    location = str(tmp_path / "features")
    old = make_table(spark, ["old"])
    new = make_table(spark, ["new", "newer"])
    FeatureStore.write(old, location)
    with stop_before_commit("features"):
        FeatureStore.write(new, location)
    assert_same_rows(FeatureStore(spark, location).read().long_form(), old.long_form())
    assert_same_rows(
        FeatureStore.write(new, location).read().long_form(), new.long_form()
    )
