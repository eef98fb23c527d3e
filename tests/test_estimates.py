"""Tests that each estimate is within its stated error bound of the brute-force result."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows, connect
from tillwatch.operators import estimates as operators
from tillwatch.plans import estimates, evaluation_sql, features_sql, shared_sql
from tillwatch.runtime.frames import create_local_dataframe


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def fetch_amounts_by(data_dir, keys):
    sql = f"""
        WITH {shared_sql.FLAGGED_PAYMENTS}
        SELECT {keys}, coalesce(list(cents / 100) FILTER (cents IS NOT NULL), [])
        FROM flagged GROUP BY ALL
    """
    return {tuple(key): amounts for *key, amounts in fetch(data_dir, sql)}


def assert_rank_within_error(estimate, values, quantile, error):
    assert sum(value < estimate for value in values) <= (quantile + error) * len(values)
    assert sum(value > estimate for value in values) <= (1 - quantile + error) * len(
        values
    )


def test_spend_quantiles(spark, data_dir):
    sql = f"WITH {shared_sql.STORED_STATISTICS} SELECT total_amount_usd FROM stored_statistics"
    totals = [total for (total,) in fetch(data_dir, sql)]
    rows = estimates.approx_spend_quantiles(spark, data_dir).collect()
    assert sorted(row.percentile for row in rows) == [25, 50, 75, 99]
    for row in rows:
        assert row.payers == len(totals)
        assert_rank_within_error(
            row.total_amount_usd, totals, row.percentile / 100, 0.001
        )


def test_spend_quantiles_without_payers(spark, empty_dir):
    expected = [(percentile, None, 0) for percentile in (25, 50, 75, 99)]
    assert_same_rows(estimates.approx_spend_quantiles(spark, empty_dir), expected)


def test_user_medians(spark, data_dir):
    amounts_by_user = fetch_amounts_by(data_dir, "user_id")
    for user_id, count, median in estimates.approx_user_medians(
        spark, data_dir
    ).collect():
        user_amounts = amounts_by_user.pop((user_id,))
        assert count == len(user_amounts)
        assert (median is None) == (not user_amounts)
        assert_rank_within_error(median, user_amounts, 0.5, 0.01)
    assert not amounts_by_user


def test_class_quartiles(spark, data_dir):
    amounts_by_group = fetch_amounts_by(
        data_dir, "date_trunc('month', created_date)::DATE, is_fraudster"
    )
    for row in estimates.approx_class_quartiles(spark, data_dir).collect():
        group_amounts = amounts_by_group.pop((row.month_start, row.is_fraudster))
        assert row.priced_count == len(group_amounts)
        for quantile, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert_rank_within_error(estimate, group_amounts, quantile, 0.005)
    assert not any(amounts_by_group.values())


def test_roc_auc_of_logged_runs(spark, data_dir):
    exact_auc = {
        row[:2]: row[3] for row in fetch(data_dir, evaluation_sql.EVALUATE_MODELS)
    }
    class_counts_sql = f"""
        WITH {evaluation_sql.THRESHOLDS}
        SELECT DISTINCT model_name, run_no, positives, negatives FROM thresholds
    """
    rows = estimates.approx_roc_auc(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in rows], fetch(data_dir, class_counts_sql))
    for row in rows:
        assert row.roc_auc == pytest.approx(exact_auc[row[:2]], abs=0.004)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_roc_auc_with_clustered_tied_or_perfectly_separated_scores(request, session):
    rng = Random(5)
    samplers = {
        "crowded": lambda label: 0.5 + 1e-12 * rng.gauss(label, 2),
        "tied": lambda label: rng.choice([0.5, 0.5, rng.gauss(0.5 + label / 9, 0.1)]),
        "perfect": lambda label: label + rng.random(),
    }
    scores = {
        (run, label): [sample_score(label) for _ in range(1200)]
        for run, sample_score in samplers.items()
        for label in (1, -1)
    }
    rows = [(*group, score) for group, values in scores.items() for score in values]
    spark = request.getfixturevalue(session)
    predictions_df = create_local_dataframe(
        spark, rows, "run string, label int, score double"
    )
    actual = operators.approximate_roc_auc(predictions_df, ["run"]).collect()
    assert len(actual) == len(samplers)
    for row in actual:
        u_statistic = sum(
            (p > n) + (p == n) / 2
            for p in scores[row.run, 1]
            for n in scores[row.run, -1]
        )
        assert 0 <= row.roc_auc <= 1
        assert row.roc_auc == pytest.approx(u_statistic / 1200**2, abs=0.004)


def test_vocabulary(spark, data_dir):
    sql = f"""
        SELECT column_name, value, share, round(payment_count / share)::BIGINT
        FROM ({features_sql.CATEGORY_VOCABULARY})
    """
    assert_same_rows(
        estimates.approx_category_vocabulary(spark, data_dir), fetch(data_dir, sql)
    )


def test_vocabulary_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    source = (
        when(bucket < 12, "above")
        .when(bucket < 20, "below")
        .otherwise(col("id").cast("string"))
    )
    payments_df = spark.range(1_000_000).select(source.alias("source"))
    (actual,) = operators.approximate_frequent_values(payments_df, ["source"]).collect()
    assert (actual.value, actual.entries) == ("above", 1_000_000)
    assert actual.share == pytest.approx(0.0012, abs=0.0001)


def test_distinct_user_estimate_is_unaffected_by_repeat_payments(spark):
    def estimate_user_count(num_payments, num_partitions):
        payments_df = spark.range(
            num_payments, numPartitions=num_partitions
        ).selectExpr(
            "string(id % 50000) AS user_id", "'TILL' AS source", "false AS is_fraudster"
        )
        return (
            operators.approximate_users_per_value(payments_df, ["source"])
            .first()
            .user_estimate
        )

    assert (
        estimate_user_count(50_000, 1)
        == estimate_user_count(170_000, 60)
        == pytest.approx(50_000, rel=0.05)
    )


def test_users_per_category(spark, data_dir):
    columns = "currency merchant_country source state"
    sql = f"""
        WITH {shared_sql.FLAGGED_PAYMENTS}
        SELECT column_name, value, is_fraudster, count(*), count(DISTINCT user_id)
        FROM ({shared_sql.build_unpivot_query("flagged", columns, "is_fraudster, user_id")}) GROUP BY ALL
    """
    exact_counts = {row[:4]: row[4] for row in fetch(data_dir, sql)}
    for row in estimates.approx_users_per_category(spark, data_dir).collect():
        assert row.user_estimate == pytest.approx(
            exact_counts.pop(row[:4]), rel=0.05, abs=2
        )
    assert not exact_counts
