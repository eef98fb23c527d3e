"""Tests for scans, joins and shuffles in the physical plans of the highest-volume queries."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests.meters import rows_read
from tillwatch.operators.rates import monthly_rates, rates_for_day
from tillwatch.plans import (
    enrichment,
    exploration,
    features,
    pricing,
    profiles,
    quality,
)
from tillwatch.runtime.settings import SLICE_ROWS
from tillwatch.sources.store import Store


@pytest.fixture
def plan_of(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return (
        lambda query: query(session, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def get_payment_scan_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each scan of the payments table."""
    schemas = re.findall(
        r"FileScan .*/payments\.parquet.*ReadSchema: struct<(.*)>", plan
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    "query",
    [
        enrichment.enrich_payments,
        enrichment.country_short_names,
        pricing.impute_amount_usd,
    ],
)
def test_small_lookups_use_broadcast_joins(plan_of, query):
    plan = plan_of(query)
    assert len(get_payment_scan_columns(plan)) == 1
    assert set(re.findall(r"\w+Join|Cartesian|Python", plan)) == {"BroadcastHashJoin"}


def test_profiles_read_five_columns_and_shuffle_payments_once(plan_of):
    plan = plan_of(profiles.user_profiles)
    assert get_payment_scan_columns(plan) == [
        {"user_id", "currency", "amount", "created_date", "amount_usd"}
    ]
    # One shuffle is for payments and the other is for users.
    assert plan.count("Exchange hashpartitioning(user_id") == 2


def test_rate_date_filters_are_pushed_down_to_scan(plan_of):
    def get_plan(rates_fn):
        return plan_of(
            lambda spark, data_dir: rates_fn(Store(spark, data_dir).read("rate_pages"))
        )

    assert "EqualTo(rate_date,2016-01-01)" in get_plan(
        lambda pages: rates_for_day(pages, date(2016, 1, 1))
    )
    assert re.search(r"FileScan .*dayofmonth\(rate_date", get_plan(monthly_rates))


def test_crosstab_uses_one_scan_and_partial_aggregation(plan_of):
    plan = plan_of(exploration.class_crosstab)
    assert len(get_payment_scan_columns(plan)) == 1
    assert re.search(r"Exchange hashpartitioning\(column_name.*\n.*partial_count", plan)


def test_category_shares_use_two_shuffles(plan_of):
    assert (
        plan_of(features.user_category_shares).count("Exchange hashpartitioning") == 2
    )


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (profiles.user_profiles, 2),
        (profiles.payment_gaps, 2),
        (features.build_feature_store, 3),
    ],
)
def test_scan_count_is_bounded_with_skewed_users(spark, sample_dir, query, scans):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS.key, 400)
    user_counts = (
        Store(spark, sample_dir).read("payments").groupBy("user_id").count().collect()
    )
    assert max(row[1] for row in user_counts) > 3 * 400
    with rows_read(session, "payments.parquet") as rows_scanned:
        query(session, sample_dir).write.format("noop").mode("overwrite").save()
    assert rows_scanned.value == scans * sum(row[1] for row in user_counts)


def test_null_counts_do_not_shuffle_payments(plan_of):
    plan = plan_of(quality.null_counts)
    assert "fraudsters" not in plan and "hashpartitioning(user_id" not in plan
