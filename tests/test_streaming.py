"""Tests that streaming results match batch results across micro-batches and restarts."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests import awkward_data
from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.failures import stop_before_commit
from tests.meters import create_metered_session, count_shuffled_rows
from tests.rows import make_message, uuid
from tillwatch.jobs.features import compute_features
from tillwatch.ml.model import FraudModel, TreeSettings
from tillwatch.operators.decisions import with_action
from tillwatch.operators.versions import newest_payments, upsert_rows
from tillwatch.plans import streams_sql, updates_sql
from tillwatch.schema import FRAUDSTERS, MODEL_SCORES, PAYMENT_FEED, PAYMENTS, TableSpec
from tillwatch.sources.store import Store
from tillwatch.streaming import actions, ingest, payments
from tillwatch.streaming.runner import read_parquet_stream

TABLES = awkward_data.build_tables()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver_roughly(spark, store, tmp_path):
    def deliver(
        spec: TableSpec, start_query: Callable, fail_at: str, first=(), last=()
    ) -> None:
        """Stream a table as three files. The second micro-batch fails once and is replayed twice."""
        rows = TABLES[spec.name]
        input_dir = tmp_path / "arriving"
        batches = [[*first, *rows[0::3]], rows[1::3], [*rows[2::3], *last]]

        def run_query() -> None:
            start_query(
                read_parquet_stream(spark, str(input_dir), spec)
            ).awaitTermination()

        for batch_id, batch in enumerate(batches):
            awkward_data.write_table(
                input_dir / f"{batch_id}.parquet", spec.name, batch
            )
            if batch_id == 1:
                with stop_before_commit(fail_at):
                    run_query()
                run_query()
                remove_batch_commit(store, batch_id)
            else:
                run_query()

    return deliver


def remove_batch_commit(store: Store, batch_id: int) -> None:
    """Simulate a crash after the batch's writes but before Spark commits it to the checkpoint."""
    (commits_dir,) = Path(store.location).glob("_progress/*/commits")
    for name in (str(batch_id), f".{batch_id}.crc"):
        (commits_dir / name).unlink()


def test_missing_source_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_parquet_stream(spark, str(tmp_path / "misspelt"), PAYMENT_FEED)


def test_each_message_is_enriched_exactly_once(store, awkward_dir, deliver_roughly):
    deliver_roughly(
        PAYMENT_FEED,
        lambda feed: payments.enrich_messages(feed, awkward_dir, store.location),
        payments.ENRICHED_MESSAGES,
    )
    with connect(awkward_dir) as connection:
        expected = connection.sql(streams_sql.STREAM_ENRICH_PAYMENTS)
        actual = store.read(payments.ENRICHED_MESSAGES).select(*expected.columns)
        assert_same_rows(actual, expected.fetchall())


def test_user_totals_reflect_corrections(store, awkward_dir, deliver_roughly):
    deliver_roughly(
        PAYMENT_FEED,
        lambda feed: payments.track_user_totals(feed, store.location),
        f"{payments.USER_TOTALS}_payments",
    )
    assert_matches_sql(
        store.read(payments.USER_TOTALS), streams_sql.STREAM_USER_STATS, awkward_dir
    )


def test_late_payments_are_counted_once_by_event_date(
    store, awkward_dir, deliver_roughly
):
    deliver_roughly(
        PAYMENTS,
        lambda stream_df: payments.track_daily_volume(
            stream_df, awkward_dir, store.location
        ),
        payments.DAILY_VOLUME,
    )
    volume = store.read(payments.DAILY_VOLUME)
    assert_matches_sql(volume, streams_sql.STREAM_DAILY_CLASS_COUNTS, awkward_dir)


def test_older_score_does_not_overwrite_newer_score(
    store, awkward_dir, deliver_roughly
):
    deliver_roughly(
        MODEL_SCORES,
        lambda scores: actions.track_latest_actions(scores, store.location),
        actions.LATEST_ACTIONS,
    )
    latest_actions = store.read(actions.LATEST_ACTIONS)
    assert_matches_sql(latest_actions, streams_sql.STREAM_LATEST_ACTIONS, awkward_dir)


def test_patrol_matches_batch_scores(
    spark, store, awkward_dir, deliver_roughly, tmp_path
):
    source = Store(spark, awkward_dir)
    model_path = str(tmp_path / "model")
    model = FraudModel.fit(
        compute_features(source), TreeSettings(trees=3, min_leaf_users=2)
    )
    model.save(spark, model_path)
    deliver_roughly(
        PAYMENT_FEED,
        lambda feed: actions.patrol_feed(feed, awkward_dir, model_path, store.location),
        "_inputs/payments",
        first=[make_message(9001, id="moved", user_id="former owner")],
        last=[make_message(9002, id="moved", user_id="new owner", source="never seen")],
    )
    latest_df = newest_payments(spark.read.parquet(str(tmp_path / "arriving")))
    merged_df = upsert_rows(source.read("payments"), latest_df, "id")
    scored_df = model.score(compute_features(source, model.vocabulary, merged_df))
    expected = with_action(
        scored_df.join(latest_df, "user_id", "left_semi"), "probability"
    )
    actual = store.read(actions.PATROL_ACTIONS)
    assert_same_rows(actual, expected.select(*actual.columns))
    owners = actual.filter(col("user_id").endswith("owner")).select("user_id")
    assert_same_rows(owners, [("new owner",)])


def test_patrol_filters_to_feed_users_without_shuffle(
    spark, awkward_dir, tmp_path, monkeypatch
):
    session = create_metered_session(spark)
    shuffled_row_counts = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store = Store(session, str(tmp_path / "store"))
    model_path = str(tmp_path / "model")
    settings = TreeSettings(max_depth=1, trees=1)
    FraudModel.fit(compute_features(Store(spark, awkward_dir)), settings).save(
        spark, model_path
    )

    def compute_features_spy(source, vocabulary, payments, users):
        shuffled_row_counts.append(count_shuffled_rows(payments))
        return compute_features(source, vocabulary, payments, users)

    monkeypatch.setattr(actions, "compute_features", compute_features_spy)
    feed = read_parquet_stream(
        session, f"{awkward_dir}/payment_feed.parquet", PAYMENT_FEED
    )
    actions.patrol_feed(
        feed, awkward_dir, model_path, store.location
    ).awaitTermination()
    assert shuffled_row_counts == [0]
    counts_sql = (
        f"SELECT user_id, count(*) AS transaction_count FROM ({updates_sql.MERGE_PAYMENT_FEED}) "
        "GROUP BY user_id HAVING count(message_no) > 0"
    )
    actual = store.read(actions.PATROL_ACTIONS).select("user_id", "transaction_count")
    assert_matches_sql(actual, counts_sql, awkward_dir)


def test_each_file_is_ingested_exactly_once(spark, store, tmp_path):
    input_dir = tmp_path / "arriving"
    input_dir.mkdir()

    def write_input_file(file_id: int) -> None:
        # The IDs are synthetic, and the last line is intentionally malformed.
        lines = ["USER_ID", uuid(1), uuid(file_id), "nobody"]
        (input_dir / f"fraudsters-{file_id}.csv").write_text("\n".join(lines))

    def run_query() -> None:
        query = ingest.ingest_files(
            spark, str(input_dir), store.location, [FRAUDSTERS], 1
        )
        query.awaitTermination()

    write_input_file(2)
    with stop_before_commit("quarantine/landing/fraudsters"):
        run_query()
    write_input_file(3)
    run_query()
    remove_batch_commit(store, 1)
    run_query()
    target = ingest.IngestTarget(store, FRAUDSTERS)
    filenames = {file_id: f"fraudsters-{file_id}.csv" for file_id in (2, 3)}
    expected = [(name, 1, uuid(1)) for name in filenames.values()]
    expected += [(name, 2, uuid(file_id)) for file_id, name in filenames.items()]
    assert_same_rows(target.valid.read(), expected)
    rejected_df = target.rejected.read().select("file", "line", "reason")
    assert_same_rows(
        rejected_df, [(name, "nobody", "user_id:type") for name in filenames.values()]
    )
