"""Tests that incremental updates match a full rebuild, regardless of order or interruptions."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_matches_sql, assert_same_rows
from tests.failures import stop_before_commit
from tests.meters import rows_read
from tests.rows import make_message, make_payment, table, user, uuid
from tillwatch.functions.money import stored_cents
from tillwatch.jobs.patrol import lock_users
from tillwatch.jobs.updates import USER_STATISTICS, apply_feed, build_user_statistics
from tillwatch.operators.profiles import STATISTICS, stored_payer_statistics
from tillwatch.plans import updates_sql
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.runtime.settings import BUCKET_BYTES
from tillwatch.schema import PAYMENT_FEED, PAYMENTS, USERS
from tillwatch.sources.store import Store


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_feed_merge_is_idempotent_and_handles_out_of_order_batches(
    spark, awkward_dir, store
):
    source = Store(spark, awkward_dir)
    source.branch(store.location, PAYMENTS)
    feed = source.read("payment_feed")
    apply_feed(spark, store.location, feed.filter("message_no >= 350"))
    apply_feed(spark, store.location, feed.filter("message_no < 360"))
    version = store.table("payments").version
    apply_feed(spark, store.location, feed)
    assert store.table("payments").version == version
    merged_df = store.read("payments").withColumn("amount_usd", stored_cents())
    assert_matches_sql(merged_df, updates_sql.MERGE_PAYMENT_FEED, awkward_dir)


@pytest.mark.parametrize("stopped_at", [USER_STATISTICS, "payments"])
def test_retried_merge_removes_reassigned_payment_from_previous_owner(
    spark, store, stopped_at
):
    payments = [
        make_payment(id=owner, user_id=owner, amount_usd=100.0)
        for owner in ("ann", "bo", "cy")
    ]
    store.table("payments").replace(table(spark, PAYMENTS, payments))
    build_user_statistics(spark, store.location)
    feed = table(
        spark, PAYMENT_FEED, [make_message(1, id="ann", user_id="bo", amount_usd=300.0)]
    )
    with stop_before_commit(f"store/{stopped_at}"):
        apply_feed(spark, store.location, feed)
    apply_feed(spark, store.location, feed)
    expected = [("bo", 2, 0, 4.0, 2.0, True), ("cy", 1, None, 1.0, 1.0, False)]
    assert_same_rows(store.read(USER_STATISTICS), expected)


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory):
    """Return a store whose payments exceed the session's bucket size, partitioned by a merge."""
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES.key, 50_000)
    store = Store(session, str(tmp_path_factory.mktemp("large") / "store"))
    rng = Random(1)
    payments = [
        make_payment(
            id=uuid(n),
            user_id=uuid(n % 1000),
            merchant_category=rng.randbytes(50).hex(),
        )
        for n in range(20_000)
    ]
    store.table("payments").replace(table(session, PAYMENTS, payments))
    build_user_statistics(session, store.location)
    merge(store, make_message(1, id=uuid(1), user_id=uuid(2)))
    return store


def merge(store: Store, *messages: dict) -> None:
    apply_feed(store.spark, store.location, table(store.spark, PAYMENT_FEED, messages))


def assert_owner_and_statistics(store: Store, payment_id: str, owner: str) -> None:
    payments = store.read("payments")
    assert_same_rows(
        payments.filter(col("id") == payment_id).select("user_id"), [(owner,)]
    )
    expected_df = stored_payer_statistics(payments).select("user_id", *STATISTICS)
    assert_same_rows(store.read(USER_STATISTICS).drop("refreshed"), expected_df)


def test_single_message_merge_scans_under_ten_percent_of_payments(large_store):
    with rows_read(large_store.spark, "store/payments/data") as payment_rows_scanned:
        with rows_read(
            large_store.spark, "store/payments/owners"
        ) as owner_rows_scanned:
            merge(large_store, make_message(2, id=uuid(1), user_id=uuid(3)))
    assert 0 < payment_rows_scanned.value < 2000 and 0 < owner_rows_scanned.value < 2000
    assert_owner_and_statistics(large_store, uuid(1), uuid(3))


def test_owner_lookup_succeeds_after_interrupted_commit_and_append(large_store):
    with stop_before_commit("payments/owners"):
        merge(large_store, make_message(3, id=uuid(10), user_id=uuid(11)))
    appended_df = table(
        large_store.spark, PAYMENTS, [make_payment(id="appended", user_id=uuid(20))]
    )
    large_store.table("payments").append(appended_df)
    merge(
        large_store,
        make_message(4, id=uuid(10), user_id=uuid(12)),
        make_message(5, id="appended"),
    )
    assert large_store.read("payments").count() == 20_001
    assert_owner_and_statistics(large_store, uuid(10), uuid(12))


def test_lock_users_updates_only_state_and_is_idempotent(spark, store):
    accounts = [
        user(id="to lock"),
        user(id="locked", state="LOCKED"),
        user(id="left alone"),
    ]
    users = table(spark, USERS, accounts)
    store.table("users").replace(users)
    actions = {"to lock": "LOCK_USER", "locked": "NONE", "unknown": "LOCK_USER"}
    decisions = create_local_dataframe(
        spark, actions.items(), "user_id string, action string"
    )
    with stop_before_commit("store/users"):
        lock_users(spark, store.location, decisions)
    assert_same_rows(store.read("users"), users)

    lock_users(spark, store.location, decisions)
    version = store.table("users").version
    lock_users(spark, store.location, decisions)
    assert store.table("users").version == version
    expected_state = when(col("id") == "left alone", "ACTIVE").otherwise("LOCKED")
    assert_same_rows(store.read("users"), users.withColumn("state", expected_state))
