"""Point-in-time queries for historical snapshots and backtesting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.history import backfill_profiles, replay_patrol
from tillwatch.runtime.scratch import create_scratch_dir

TRAINING_DAY = date(2017, 1, 1)

# First day of each of the twelve months after TRAINING_DAY.
CHECK_DATES = tuple(
    date(2017 + month // 12, month % 12 + 1, 1) for month in range(1, 13)
)


def backfill_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end payment statistics per user, for audits and leakage-free training."""
    return backfill_profiles(spark, data_dir, create_scratch_dir(spark, "history"))


def patrol_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly lock decisions on new users with a model trained as of 2017-01-01."""
    return replay_patrol(spark, data_dir, TRAINING_DAY, CHECK_DATES)
