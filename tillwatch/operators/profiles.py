"""Per-user payment statistics and user profiles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    month,
    sequence,
    spark_partition_id,
    when,
    year,
)

from tillwatch.functions.clock import mean_gap_hours, micros_between
from tillwatch.functions.money import CENTS_PER_DOLLAR, stored_cents
from tillwatch.functions.numbers import sum_or_zero
from tillwatch.operators.enrichment import known_users
from tillwatch.operators.quantiles import filter_below_quantile, ranked_quantile
from tillwatch.operators.skew import (
    SLICE,
    SLICE_COUNT,
    SkewedGroups,
    find_skewed_groups,
)
from tillwatch.operators.windows import (
    with_previous_row,
    with_running_totals,
    with_unsliced_running_totals,
)
from tillwatch.runtime.scratch import materialise

STATISTICS = (
    "transaction_count",
    "mean_transaction_period",
    "total_amount_usd",
    "median_amount_usd",
)

# Payers whose total spend is at or above this quantile are excluded from user comparisons.
OUTLIER_QUANTILE = 0.99

# Months are numbered from 1, starting at this date.
_EPOCH = date(1970, 1, 1)


def payer_totals(payments: DataFrame) -> DataFrame:
    """Return each payer's count, first and last date, mean interval in hours and stored USD total.

    These all support partial aggregation before the shuffle, so prefer this to
    ``payer_statistics`` when the median is not needed.
    """
    first = F.min("created_date")
    last = F.max("created_date")
    count = F.count("*")
    return payments.groupBy("user_id").agg(
        count.alias("transaction_count"),
        first.alias("first_date"),
        last.alias("last_date"),
        mean_gap_hours(micros_between(first, last), count).alias(
            "mean_transaction_period"
        ),
        (sum_or_zero(stored_cents()) / CENTS_PER_DOLLAR).alias("total_amount_usd"),
    )


def payer_spend(payments: DataFrame) -> DataFrame:
    """Return only the transaction count and stored USD total of each payer."""
    return payer_totals(payments).select(
        "user_id", "transaction_count", "total_amount_usd"
    )


def payer_statistics(
    payments: DataFrame, amount: Column, per_dollar: int = 1
) -> DataFrame:
    """Return ``user_id``, ``priced_count`` and the four ``STATISTICS`` of every payer.

    Payments in every state are included. A payer without amounts has total 0 and a null median.
    The median is exact: non-skewed payers need one shuffle and a sort, while skewed payers are
    pre-aggregated by amount and then ranked in slices.

    Args:
        amount: each payment's amount, null if it has none.
        per_dollar: the number of ``amount`` units per dollar.
    """
    skewed = find_skewed_groups(payments.select("user_id"), ["user_id"])
    return skew_aware_payer_statistics(payments, amount, skewed, per_dollar)


def skew_aware_payer_statistics(
    payments: DataFrame,
    amount: Column,
    skewed: SkewedGroups | None,
    per_dollar: int = 1,
) -> DataFrame:
    """Compute ``payer_statistics`` with one scan and one shuffle of the payments."""
    df = payments.select("user_id", amount.alias("amount"), "created_date")
    if skewed is None:
        return _slice_statistics(df, ["user_id"], per_dollar).drop("first", "last")

    # Salt skewed payers across slices. Each slice yields a partial aggregate per amount.
    salted = skewed.mark(df).withColumn(SLICE, spark_partition_id() % col(SLICE_COUNT))
    is_skewed = col(SLICE).isNotNull()
    skewed_amount = when(is_skewed, col("amount")).alias("busy_amount")
    partial = _slice_statistics(salted, ["user_id", SLICE], per_dollar, skewed_amount)
    partial = materialise(partial, "payer-slices")
    merged = _skewed_payer_statistics(
        partial.filter(is_skewed), ["user_id"], per_dollar
    ).drop("first", "last")
    return partial.filter(~is_skewed).select(*merged.columns).unionByName(merged)


def stored_payer_statistics(payments: DataFrame) -> DataFrame:
    """Return ``payer_statistics`` for stored amounts only, using whole cents for exact sums."""
    return payer_statistics(payments, stored_cents(), CENTS_PER_DOLLAR)


def monthly_payer_statistics(payments: DataFrame, amount: Column) -> DataFrame:
    """Return monthly snapshots: ``as_of``, ``user_id`` and the ``STATISTICS`` of earlier payments.

    ``as_of`` is the first day after each month, from the payer's first month to the table's last.
    Payments are exploded into later months only after the shuffle or, for skewed payers, after
    pre-aggregation by amount. The medians are exact.
    """
    created_date = col("created_date")
    df = materialise(
        payments.select("user_id", amount.alias("amount"), created_date), "amounts"
    )
    skewed = find_skewed_groups(df, ["user_id"])
    df = df.withColumn(
        "month_no", 12 * (year(created_date) - _EPOCH.year) + month(created_date)
    )
    last_month = df.agg(F.max("month_no")).first()[0] or 0
    snapshot_month = explode(sequence("month_no", lit(last_month)))
    keys = ["user_id", "month_no"]

    non_skewed_df = skewed.mark(df).filter(isnull(SLICE_COUNT)) if skewed else df
    exploded = non_skewed_df.repartition("user_id").withColumn(
        "month_no", snapshot_month
    )
    snapshots = _slice_statistics(exploded, keys, per_dollar=1)
    if skewed:
        amount_counts = (
            skewed.mark(df)
            .filter(isnotnull(SLICE_COUNT))
            .groupBy(*keys, col("amount").alias("busy_amount"))
            .agg(
                F.count("*").alias("transaction_count"),
                F.min(created_date).alias("first"),
                F.max(created_date).alias("last"),
            )
        )
        exploded = amount_counts.withColumn("month_no", snapshot_month)
        snapshots = snapshots.unionByName(
            _skewed_payer_statistics(exploded, keys, per_dollar=1)
        )
    as_of = add_months(lit(_EPOCH), col("month_no"))
    return snapshots.select(as_of.alias("as_of"), "user_id", *STATISTICS)


def user_profiles(
    users: DataFrame, countries: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Combine account attributes and payment statistics with a full outer join.

    A known user without payments has null statistics. A payer who is not a known user has null
    attributes and no label, and can be scored but not used for training.
    """
    statistics = statistics.select("user_id", *STATISTICS)
    return known_users(users, countries).join(statistics, "user_id", "full")


def complete_profiles(
    users: DataFrame, countries: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Return the profiles with no missing values."""
    return known_users(users, countries).dropna().join(statistics.dropna(), "user_id")


def without_top_spenders(
    payers: DataFrame, quantile: float = OUTLIER_QUANTILE
) -> DataFrame:
    """Keep payers with ``total_amount_usd`` strictly below the quantile, added as ``threshold``."""
    return filter_below_quantile(payers, "total_amount_usd", quantile)


def typical_profiles(
    users: DataFrame, countries: DataFrame, payers: DataFrame
) -> DataFrame:
    """Return the profiles of known users with payments, excluding the top spenders."""
    return known_users(users, countries).join(without_top_spenders(payers), "user_id")


def with_payment_intervals(payments: DataFrame) -> DataFrame:
    """Add the id of the user's previous payment and the microseconds elapsed since it."""
    lagged = with_previous_row(payments, ["user_id"], ["created_date", "id"])
    return lagged.select(
        *payments.columns,
        col("previous.id").alias("previous_id"),
        _interval_micros().alias("gap_us"),
    )


def mean_payment_intervals(payments: DataFrame, order_column: str) -> DataFrame:
    """Return each payer's mean interval in hours, ordered by a unique column and ordered by time.

    The first exceeds the second when payments were recorded out of chronological order.
    """
    count = F.count("*")
    span = micros_between(F.min("created_date"), F.max("created_date"))
    return (
        with_previous_row(payments, ["user_id"], [order_column], carry=["created_date"])
        .groupBy("user_id")
        .agg(
            count.alias("transaction_count"),
            # Sum as decimal: a high-volume payer's out-of-order intervals can overflow 64 bits.
            mean_gap_hours(
                F.sum(_interval_micros().cast("decimal(18,0)")), count
            ).alias("period_feed_order"),
            mean_gap_hours(span, count).alias("period_time_order"),
        )
    )


def _interval_micros() -> Column:
    return F.abs(micros_between(col("previous.created_date"), col("created_date")))


def _slice_statistics(
    df: DataFrame, keys: Sequence[str], per_dollar: int, *extra_keys: Column
) -> DataFrame:
    ranked = with_unsliced_running_totals(
        df, keys, ["amount"], {"priced": _priced(lit(1))}
    )
    created_date = col("created_date")
    return _summarise(
        ranked.groupBy(*keys, *extra_keys),
        per_dollar,
        lit(1),
        created_date,
        created_date,
    )


def _skewed_payer_statistics(
    partial: DataFrame, keys: Sequence[str], per_dollar: int
) -> DataFrame:
    amount_counts = partial.groupBy(*keys, col("busy_amount").alias("amount")).agg(
        F.sum("transaction_count").alias("copies"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    frequency = col("copies")
    ranked = with_running_totals(
        materialise(amount_counts, "busy-payers"),
        keys,
        ["amount"],
        {"priced": _priced(frequency)},
    )
    return _summarise(
        ranked.groupBy(*keys), per_dollar, frequency, col("first"), col("last")
    )


def _priced(frequency: Column) -> Column:
    return when(col("amount").isNotNull(), frequency).otherwise(0)


def _summarise(
    ranked: GroupedData, per_dollar: int, frequency: Column, first: Column, last: Column
) -> DataFrame:
    """Aggregate rows that each represent ``frequency`` payments of the same amount."""
    count = F.sum(frequency)
    span = micros_between(F.min(first), F.max(last))
    return ranked.agg(
        F.min(first).alias("first"),
        F.max(last).alias("last"),
        F.max("priced_total").alias("priced_count"),
        count.alias("transaction_count"),
        mean_gap_hours(span, count).alias("mean_transaction_period"),
        (sum_or_zero(col("amount") * frequency) / per_dollar).alias("total_amount_usd"),
        (ranked_quantile("amount", "priced", 0.5) / per_dollar).alias(
            "median_amount_usd"
        ),
    )
