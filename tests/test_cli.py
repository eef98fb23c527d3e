"""Tests for the CLI commands, end to end from a raw export to locked accounts."""

from __future__ import annotations

import inspect
import json
import shutil
from unittest.mock import patch

import pytest

from tests.awkward_data import HOT_USER_ID
from tillwatch.cli import main
from tillwatch.operators.decisions import Costs
from tillwatch.schema import USERS
from tillwatch.sources.store import Store
from tillwatch.sources.table import StoredTable


def test_pipeline_from_export_to_locked_accounts(spark, awkward_dir, tmp_path, capsys):
    store_dir, features_dir, model_dir, actions_dir = (
        str(tmp_path / name) for name in "sfma"
    )
    main(["load", f"{awkward_dir}/csv_lines.parquet", store_dir])
    assert "conflict" in capsys.readouterr().out
    shutil.copy(f"{awkward_dir}/rate_pages.parquet", store_dir)
    main(["merge", f"{awkward_dir}/payment_feed.parquet", store_dir])
    main(["features", store_dir, features_dir, "--no-csv"])
    main(["train", features_dir, model_dir, "--quick", "--candidates", "1"])
    main(["decide", features_dir, model_dir, HOT_USER_ID, "--cost-fp", "-20"])
    assert HOT_USER_ID in capsys.readouterr().out
    main(["patrol", features_dir, model_dir, actions_dir])
    main(["lock", actions_dir, store_dir])

    lock_actions_df = (
        StoredTable(spark, actions_dir).read().filter("action = 'LOCK_USER'")
    )
    users_df = Store(spark, store_dir).read("users").withColumnRenamed("id", "user_id")
    assert {
        row.state for row in users_df.join(lock_actions_df, "user_id").collect()
    } == {"LOCKED"}


@pytest.mark.parametrize(
    ("command", "job", "expected"),
    [
        ("check E", "loading.check_export", {"export": "E"}),
        (
            "check E --tables users --ignore-unmatched",
            "loading.check_export",
            {"tables": [USERS]},
        ),
        (
            "load-database E jdbc:x O",
            "database_copy.load_export",
            {"store_location": "O"},
        ),
        ("database-features jdbc:x P", "database_copy.build_database_features", {}),
        (
            "stream-ingest E O --files-per-batch 3",
            "ingest.ingest_files",
            {"files_per_batch": 3},
        ),
        ("reload E S", "loading.reload_tables", {"export": "E", "store_location": "S"}),
        (
            "append E S --table users",
            "loading.append_table",
            {"export": "E", "table": USERS},
        ),
        ("statistics S", "updates.build_user_statistics", {"store_location": "S"}),
        ("backfill S H", "history.backfill_profiles", {"history_location": "H"}),
        ("explore S R", "exploration.write_report", {"report_location": "R"}),
        (
            "features S F --categories-of M",
            "features.build_feature_store",
            {"model_location": "M"},
        ),
        ("copy-tables S jdbc:x", "database_copy.copy_tables", {"store_location": "S"}),
        (
            "copy-features F jdbc:x",
            "database_copy.copy_features",
            {"feature_location": "F"},
        ),
        ("stream-ingest E O --interval 1h", "ingest.ingest_files", {"interval": "1h"}),
        ("stream-enrich I S O", "payments.enrich_messages", {"source_location": "S"}),
        ("stream-totals I O", "payments.track_user_totals", {"store_location": "O"}),
        ("stream-volume I S O", "payments.track_daily_volume", {"store_location": "O"}),
        ("stream-actions I O", "actions.track_latest_actions", {"costs": Costs()}),
        ("stream-patrol I S M O", "actions.patrol_feed", {"model_location": "M"}),
    ],
)
def test_cli_forwards_arguments_to_job(command, job, expected):
    with (
        patch("tillwatch.cli.build_session"),
        patch("tillwatch.cli.read_parquet_stream"),
        patch("tillwatch.cli.database_copy.describe_tables"),
        patch(f"tillwatch.cli.{job}", autospec=True) as mock_job,
    ):
        main(command.split())
    bound_args = inspect.signature(mock_job).bind(
        *mock_job.call_args.args, **mock_job.call_args.kwargs
    )
    assert {name: bound_args.arguments[name] for name in expected} == expected


def test_loads_declared_tables_and_raises_on_missing_selected_table(spark, tmp_path):
    declarations_path, export_dir, store_dir = (
        tmp_path / name for name in ("tables.json", "export", "store")
    )
    notes_spec = {
        "name": "notes",
        "columns": [{"name": "no", "kind": "int"}],
        "key": "no",
    }
    declarations_path.write_text(json.dumps([notes_spec]))
    export_dir.mkdir()
    (export_dir / "Notes_1.csv").write_text("no\n7")
    main(
        [
            "load",
            str(export_dir),
            str(store_dir),
            "--declarations",
            str(declarations_path),
        ]
    )
    assert Store(spark, str(store_dir)).read("notes").collect() == [(7,)]
    with pytest.raises(FileNotFoundError, match="users"):
        main(
            [
                "load",
                str(export_dir),
                str(store_dir),
                "--tables",
                "users",
                "--ignore-unmatched",
            ]
        )


def test_command_is_required(capsys):
    with pytest.raises(SystemExit):
        main([])
    assert "usage: tillwatch" in capsys.readouterr().err
