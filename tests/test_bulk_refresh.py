"""Tests that a bulk refresh selects the affected users' payments without a full shuffle."""

from __future__ import annotations

from tests.compare import assert_same_rows
from tests.meters import create_metered_session, count_shuffled_rows
from tests.rows import make_message, make_payment, table, uuid
from tillwatch.jobs.updates import merge_feed
from tillwatch.operators import joins
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.schema import PAYMENT_FEED, PAYMENTS
from tillwatch.sources.table import StoredTable


def test_refresh_shuffles_only_changed_payments(spark, tmp_path):
    session = create_metered_session(spark)
    shuffle_counts = []
    payments_table = StoredTable(session, str(tmp_path))
    payments = [
        make_payment(id=uuid(n), user_id=uuid(n % 500), amount=1) for n in range(10_000)
    ]
    payments_table.replace(table(session, PAYMENTS, payments))
    feed = [make_message(n, id=uuid(n), user_id=uuid(n), amount=2) for n in range(300)]

    def refresh(_users_df, user_payments_df):
        shuffle_counts.append(count_shuffled_rows(user_payments_df))
        expected = [
            (uuid(n), 2 if n < 300 else 1) for n in range(10_000) if n % 500 < 300
        ]
        assert_same_rows(user_payments_df.select("id", "amount"), expected)

    merge_feed(payments_table, table(session, PAYMENT_FEED, feed), refresh)
    assert len(shuffle_counts) == 1 and shuffle_counts[0] <= 6 * len(feed)


def test_group_semi_join_drops_bloom_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 4)
    session = create_metered_session(spark)
    rows = [(None, -1), *[(uuid(n % 400), n) for n in range(2000)]]
    df = create_local_dataframe(session, rows, "k string, n int")
    keys_df = create_local_dataframe(
        session, [(None,), *[(uuid(n),) for n in range(0, 600, 4)]], "k string"
    )
    assert_same_rows(
        joins.group_semi_join(df, keys_df, "k"), df.join(keys_df, "k", "left_semi")
    )
