"""Tests that large feature tables are split once, using tasks of bounded size."""

from __future__ import annotations

from pyspark.sql.functions import input_file_name

from tests.compare import assert_same_rows
from tests.meters import create_metered_session, count_shuffled_rows
from tests.rows import make_feature_table
from tillwatch.ml import sampling
from tillwatch.operators.features import PROFILE_FEATURES
from tillwatch.operators.splits import with_fold


def test_reading_a_fold_does_not_reshuffle_features(spark):
    table = make_feature_table(create_metered_session(spark), 2000)
    splits = sampling.cross_validation_splits(table)
    assert [count_shuffled_rows(split.test.rows) for split in splits] == [0, 0, 0]
    folds = with_fold(table.labels()).drop("label")
    assert_same_rows(splits[0].everyone.rows, table.rows.join(folds, "user_id"))


def test_task_count_scales_with_users_and_task_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_VALUES_PER_TASK", 100 * len(PROFILE_FEATURES))
    df = sampling.hold_out(
        make_feature_table(create_metered_session(spark), 3000)
    ).everyone.rows
    task_sizes = (
        df.select(input_file_name().alias("file")).groupBy("file").count().collect()
    )
    assert len(task_sizes) == 30 and max(row[1] for row in task_sizes) < 150
