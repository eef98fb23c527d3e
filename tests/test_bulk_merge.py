"""Tests that merging a large feed does not rewrite or shuffle unchanged payments."""

from __future__ import annotations

from random import Random

import pytest

from tests.compare import assert_same_rows
from tests.meters import create_metered_session, count_shuffled_rows
from tests.rows import make_message, make_payment, table, uuid
from tillwatch.jobs.updates import apply_feed
from tillwatch.operators import joins
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.runtime.settings import BUCKET_BYTES
from tillwatch.schema import PAYMENT_FEED, PAYMENTS
from tillwatch.sources.store import Store

STORED, MOVED = 10_000, 400


@pytest.fixture
def store(spark, tmp_path):
    session = create_metered_session(spark)
    session.conf.set(BUCKET_BYTES.key, 50_000)
    store = Store(session, str(tmp_path))
    rng = Random(1)
    payments = [
        make_payment(
            id=uuid(n), user_id=uuid(n % 500), merchant_category=rng.randbytes(50).hex()
        )
        for n in range(STORED)
    ]
    store.table("payments").replace(table(session, PAYMENTS, payments))
    return store


def reassign_payments_and_check(store: Store, count: int) -> None:
    feed = [make_message(n, id=uuid(n), user_id="new owner") for n in range(count)]
    apply_feed(store.spark, store.location, table(store.spark, PAYMENT_FEED, feed))
    expected = [(uuid(n), "new owner", n) for n in range(count)]
    expected += [(uuid(n), uuid(n % 500), None) for n in range(count, STORED)]
    assert_same_rows(
        store.read("payments").select("id", "user_id", "message_no"), expected
    )


def test_large_feed_does_not_rewrite_or_shuffle_unchanged_payments(store):
    (base_dir,) = store.table("payments").folders()
    reassign_payments_and_check(store, MOVED)
    assert base_dir in store.table("payments").folders()
    assert count_shuffled_rows(store.read("payments")) <= 5 * MOVED


def test_merges_alternating_large_and_small_feeds(store):
    reassign_payments_and_check(store, MOVED)
    small_feed = [make_message(MOVED + 1, id=uuid(MOVED + 1), user_id="new owner")]
    apply_feed(
        store.spark, store.location, table(store.spark, PAYMENT_FEED, small_feed)
    )
    assert all("bucket_no=" in path for path in store.read("payments").inputFiles())
    reassign_payments_and_check(store, 2 * MOVED)


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("kind", ["int", "bigint"])
def test_saturated_bloom_filter_preserves_join_results(cramped, monkeypatch, how, kind):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    df = create_local_dataframe(
        cramped, [(str(n), n) for n in (None, 0, *range(200))], "text string, k int"
    )
    keys_df = create_local_dataframe(
        cramped, [(n,) for n in (None, *range(0, 300, 9))], f"k {kind}"
    )
    assert_same_rows(
        joins.bloom_filtered_join(df, keys_df, "k", how), df.join(keys_df, "k", how)
    )
