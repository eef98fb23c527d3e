"""Historical jobs: backfill monthly user statistics and backtest fraud decisions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    map_from_arrays,
    when,
)

from tillwatch.functions.numbers import sum_or_zero
from tillwatch.jobs.features import compute_features
from tillwatch.ml.model import FraudModel
from tillwatch.operators.decisions import DEFAULT_COSTS, LOCK_USER, Costs, with_action
from tillwatch.operators.features import PAYMENT_INPUT_COLUMNS
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.pricing import with_dollars
from tillwatch.operators.profiles import monthly_payer_statistics
from tillwatch.operators.rates import monthly_rates
from tillwatch.runtime.scratch import materialise, scratch_scope
from tillwatch.sources.store import Store
from tillwatch.sources.table import StoredTable


def backfill_profiles(
    spark: SparkSession, source_location: str, history_location: str
) -> DataFrame:
    """Write month-end snapshots of per-user payment statistics and return the stored result.

    All snapshots are overwritten atomically, so reruns leave no partial or duplicate snapshots.
    """
    store = Store(spark, source_location)
    history_table = StoredTable(spark, history_location)
    with scratch_scope(spark):
        usd_payments = _priced(store, store.read("payments"))
        history_table.replace(monthly_payer_statistics(usd_payments, col("dollars")))
    return history_table.read()


def replay_patrol(
    spark: SparkSession,
    source_location: str,
    cutoff_date: date,
    check_dates: Iterable[date],
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Backtest by training on data before ``cutoff_date`` and scoring newer users at each date.

    Each decision uses only payments made before its check date. Account attributes use current
    values rather than point-in-time values.

    Returns:
        One row per labelled user created on or after ``cutoff_date`` and ``check_date`` after their
        signup date, with ``label``, the features ``transaction_count`` and ``total_amount_usd``
        (null before the first payment), the USD volume on or after that date (``later_usd``), the
        fraud ``probability``, the ``action``, and whether this is the user's ``first_lock``.

    Raises:
        ValueError: ``check_dates`` is empty, or no labelled user exists before ``cutoff_date``.
    """
    dates = sorted(set(check_dates))
    if not dates:
        raise ValueError("A replay needs at least one check date")
    store = Store(spark, source_location)
    payments = store.read("payments").select(*PAYMENT_INPUT_COLUMNS)
    users = store.read("users")
    is_train = _created_date() < lit(cutoff_date)
    train_features = compute_features(
        store, payments=payments.filter(is_train), users=users.filter(is_train)
    )
    model = FraudModel.fit(train_features)

    test_users = users.filter(~is_train).withColumn("user_id", col("id"))
    signup_dates = test_users.select("user_id", _created_date().alias("joined"))
    payments = materialise(
        lookup_join(payments, signup_dates, "user_id", "inner"), "payments"
    )
    # Treat each (user, check date) pair as a separate user so one feature build covers all dates.
    user_dates = _expand_by_check_date(test_users, dates, after=_created_date())
    prior_payments = _expand_by_check_date(
        payments, dates, after=greatest(_created_date(), "joined")
    )
    case_id = col("case_id")
    test_features = compute_features(
        store,
        model.vocabulary,
        prior_payments.withColumn("user_id", case_id),
        _cases_as_users(user_dates, users.columns),
    )
    scored_df = model.score(test_features.labelled()).withColumnRenamed(
        "user_id", "case_id"
    )
    decisions = (
        with_action(scored_df, "probability", costs)
        .join(user_dates.select("case_id", "user_id", "check_date"), "case_id")
        .join(
            _remaining_dollars_by_day(_priced(store, payments), dates),
            "user_id",
            "left",
        )
    )
    check_date = col("check_date")
    first_lock_date = F.min(when(col("action") == LOCK_USER, check_date))
    return decisions.select(
        "user_id",
        check_date,
        "label",
        "transaction_count",
        "total_amount_usd",
        coalesce(col("dollars_from")[check_date], lit(0.0)).alias("later_usd"),
        "probability",
        "action",
        check_date.eqNullSafe(
            first_lock_date.over(Window.partitionBy("user_id"))
        ).alias("first_lock"),
    )


def _created_date() -> Column:
    return col("created_date").cast("date")


def _expand_by_check_date(df: DataFrame, dates: list[date], after: Column) -> DataFrame:
    later_dates = F.filter(array(*map(lit, dates)), lambda day: day > after)
    exploded_df = df.withColumn("check_date", explode(later_dates))
    return exploded_df.withColumn("case_id", concat_ws(" ", "check_date", "user_id"))


def _cases_as_users(user_dates: DataFrame, user_columns: list[str]) -> DataFrame:
    return user_dates.withColumn("id", col("case_id")).select(*user_columns)


def _remaining_dollars_by_day(usd_payments: DataFrame, dates: list[date]) -> DataFrame:
    """Return a per-user map from each date to the total USD paid on or after that date."""
    totals = [
        sum_or_zero(when(_created_date() >= lit(day), col("dollars"))) for day in dates
    ]
    totals_by_date = map_from_arrays(array(*map(lit, dates)), array(*totals))
    return usd_payments.groupBy("user_id").agg(totals_by_date.alias("dollars_from"))


def _priced(store: Store, payments: DataFrame) -> DataFrame:
    rates = monthly_rates(store.read("rate_pages"))
    return with_dollars(payments, store.read("currency_details"), rates)
