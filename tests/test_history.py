"""Tests for point-in-time correctness of backfilled snapshots and replayed decisions."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.awkward_data import write_tables
from tests.compare import assert_matches_sql, assert_same_rows, connect, roc_auc
from tests.rows import make_payment, uuid
from tillwatch.jobs.history import backfill_profiles, replay_patrol
from tillwatch.plans.history import TRAINING_DAY, patrol_replay
from tillwatch.plans.history_sql import REPLAYED_PAYMENT_TOTALS
from tillwatch.runtime.scratch import materialise


def test_backfill_covers_inactive_months_and_is_idempotent(spark, tmp_path):
    payments = [
        make_payment(created_date=datetime(2016, 12, 31, 23, 59, 59), amount_usd=100.0),
        make_payment(created_date=datetime(2017, 2, 1), amount_usd=400.0),
        make_payment(created_date=datetime(2017, 2, 9), user_id=uuid(2)),
    ]
    write_tables(tmp_path, {"payments": payments})
    expected = [
        (date(2017, 1, 1), uuid(1), 1, None, 1.0, 1.0),
        (date(2017, 2, 1), uuid(1), 1, None, 1.0, 1.0),
        (date(2017, 3, 1), uuid(1), 2, 31 * 24, 5.0, 2.5),
        (date(2017, 3, 1), uuid(2), 1, None, 0.0, None),
    ]
    for _ in range(2):
        assert_same_rows(
            backfill_profiles(spark, str(tmp_path), str(tmp_path / "past")), expected
        )


@pytest.fixture(scope="module")
def replay(spark, sample_dir):
    return materialise(patrol_replay(spark, sample_dir), "replay")


def test_replayed_totals_match_sql(replay, sample_dir):
    totals = replay.drop("probability", "action", "first_lock")
    assert_matches_sql(totals, REPLAYED_PAYMENT_TOTALS, sample_dir)


def test_fraudsters_rank_high_and_only_earliest_lock_is_flagged(replay):
    rows = replay.sort("check_date", ascending=False).collect()
    assert roc_auc([(row.label, row.probability) for row in rows]) > 0.7
    assert all((row.action == "LOCK_USER") == (row.probability >= 0.6) for row in rows)
    first_lock_dates = {
        row.user_id: row.check_date for row in rows if row.action == "LOCK_USER"
    }
    assert first_lock_dates
    assert_same_rows(
        [row[:2] for row in rows if row.first_lock], first_lock_dates.items()
    )


def test_replay_ignores_payments_on_or_after_check_date(
    spark, sample_dir, replay, tmp_path
):
    check_date = date(2017, 7, 1)
    for name in ("users", "countries", "currency_details", "rate_pages"):
        (tmp_path / f"{name}.parquet").symlink_to(
            Path(sample_dir, f"{name}.parquet").resolve()
        )
    with connect(sample_dir) as connection:
        prior_payments = connection.view("payments").filter(
            f"created_date < DATE '{check_date}'"
        )
        prior_payments.write_parquet(str(tmp_path / "payments.parquet"))
    without_future = replay_patrol(
        spark, str(tmp_path), TRAINING_DAY, [check_date, check_date]
    )
    with_future = replay.filter(replay.check_date == check_date)
    columns = (
        "user_id",
        "transaction_count",
        "total_amount_usd",
        "probability",
        "action",
    )
    assert_same_rows(without_future.select(*columns), with_future.select(*columns))


def test_replay_requires_a_check_date(spark, empty_dir):
    with pytest.raises(ValueError, match="check date"):
        replay_patrol(spark, empty_dir, TRAINING_DAY, [])
