"""Tests that table writes are atomic and scratch directories stay under the shared directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import assert_same_rows
from tests.failures import stop_before_commit
from tillwatch.runtime import scratch
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.runtime.session import shared_folder
from tillwatch.runtime.threads import map_concurrently
from tillwatch.sources import table as table_module
from tillwatch.sources.commits import get_published_dir, publishing
from tillwatch.sources.table import StoredTable


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "key int, text string")


@pytest.fixture
def stored(spark, tmp_path, frame):
    table = StoredTable(spark, str(tmp_path / "a table"))
    table.replace(frame((1, "one"), (2, "two"), (3, "three")))
    return table


@pytest.fixture(params=["folded", "kept apart", "joined"])
def update_policy(request, monkeypatch):
    """Run with updates compacted immediately, kept in separate directories, or merged into one."""
    max_share, max_dirs = {"folded": (0, 9), "kept apart": (99, 9), "joined": (99, 1)}[
        request.param
    ]
    monkeypatch.setattr(table_module, "_MAX_UPDATE_SHARE", max_share)
    monkeypatch.setattr(table_module, "_MAX_FOLDERS", max_dirs)


def make_large_df(spark):
    return spark.range(20_000).selectExpr("int(id) AS key", "md5(string(id)) AS text")


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "nothing")).read()


def test_reads_have_snapshot_isolation(stored, frame):
    snapshot_df = stored.read()
    stored.replace(frame((9, "nine")))
    assert snapshot_df.count() == 3
    assert_same_rows(stored.read(), [(9, "nine")])


def test_interrupted_write_preserves_previous_version(stored, frame):
    with stop_before_commit("a table"):
        stored.replace(frame((9, "nine")))
    with stop_before_commit("a table"):
        stored.upsert(frame((1, "changed")), ["key"])
    assert_same_rows(stored.read(), [(1, "one"), (2, "two"), (3, "three")])


@pytest.mark.usefixtures("update_policy")
def test_rows_are_inserted_updated_and_deleted(stored, frame):
    stored.upsert(
        frame((1, None), (4, "four")), ["key"], delete=frame((1, ""), (2, ""), (3, ""))
    )
    stored.upsert(frame((3, "back"), (4, "one")), ["key"])
    stored.append(frame((5, "five")))
    assert_same_rows(stored.read(), [(1, None), (3, "back"), (4, "one"), (5, "five")])
    old_values = frame((0, "one"), (0, "two"), (0, "four")).select("text")
    assert_same_rows(stored.read_groups(old_values), [(4, "one")])
    assert_same_rows(
        stored.read_keys(frame((2, ""), (3, "")).select("key")), [(3, "back")]
    )


def test_small_upsert_does_not_rewrite_table(spark, stored, frame):
    stored.replace(make_large_df(spark))
    (base_dir,) = stored.folders()
    stored.upsert(frame((7, "seven")), ["key"])
    assert base_dir in stored.folders()
    assert_same_rows(stored.read().filter("key = 7"), [(7, "seven")])


def test_small_appends_are_compacted_without_rewriting_base(
    spark, stored, frame, monkeypatch
):
    monkeypatch.setattr(table_module, "_MAX_FOLDERS", 3)
    stored.replace(make_large_df(spark))
    (base_dir,) = stored.folders()
    for key in (-1, -2, -3):
        stored.append(frame((key, "small")))
    assert len(stored.folders()) == 2
    assert base_dir in stored.folders()
    assert stored.read().count() == 20_003


def test_batch_replay_is_idempotent(stored, frame):
    stored.append(frame((4, "four")), batch_id=0)
    stored.compact()
    stored.append(frame((4, "four")), batch_id=0)
    stored.upsert(frame((5, "five")), ["key"], batch_id=0)
    assert stored.read().count() == 4


def test_rejects_stale_batch_id_after_checkpoint_loss(stored, frame):
    stored.append(frame((4, "four")), batch_id=5)
    with pytest.raises(ValueError, match="progress was lost"):
        stored.append(frame((5, "five")), batch_id=0)


def test_schema_evolution_allows_new_columns_but_not_type_changes(spark, stored):
    stored.append(create_local_dataframe(spark, [(4, 0.5)], "key int, share double"))
    assert_same_rows(
        stored.read().filter("key > 2"), [(3, "three", None), (4, None, 0.5)]
    )
    with pytest.raises(TypeError):
        stored.append(create_local_dataframe(spark, [("5",)], "key string"))


def test_upsert_does_not_modify_external_parquet_data(spark, tmp_path, frame):
    source_path = str(tmp_path / "delivered.parquet")
    frame((1, "one")).write.parquet(source_path)
    table = StoredTable(spark, str(tmp_path / "table"))
    table.create(frame().schema, source_path)
    table.upsert(frame((1, "changed")), ["key"])
    assert_same_rows(table.read(), [(1, "changed")])
    assert_same_rows(spark.read.parquet(source_path), [(1, "one")])


def test_second_concurrent_commit_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), publishing(spark, str(tmp_path)):
        with publishing(spark, str(tmp_path)) as committed_dir:
            pass
    assert get_published_dir(spark, str(tmp_path)) == committed_dir


def test_scratch_scope_removes_only_its_own_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    unscoped_dir = Path(scratch.create_scratch_dir(spark, "outside"))
    with scratch.scratch_scope(spark):
        map_concurrently(
            spark, lambda name: scratch.materialise(spark.range(3), name), "ab"
        )
        assert len(list(tmp_path.iterdir())) == 3
    assert list(tmp_path.iterdir()) == [unscoped_dir]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    settings = {"spark.checkpoint.dir": "hdfs:///shared"}
    session = SimpleNamespace(sparkContext=context, conf=settings)
    assert shared_folder(session) == "hdfs:///shared"
    settings.clear()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
