"""Small test cases with hand-computed results that verify business rules independently of SQL."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import ceil, col, explode, lit, sequence

from tests.compare import assert_same_rows
from tests.rows import make_message, make_payment, make_rate_row, table, user, uuid
from tillwatch import schema
from tillwatch.operators import (
    categories,
    decisions,
    enrichment,
    metrics,
    profiles,
    rates,
    shares,
)
from tillwatch.operators.pricing import with_dollars
from tillwatch.operators.vocabulary import Category, Vocabulary
from tillwatch.runtime.frames import create_local_dataframe

COUNTS_SCHEMA = "column_name string, value string, frequency bigint"
PREDICTIONS_SCHEMA = "run int, label int, score double, prediction int"


@pytest.fixture
def currencies(spark):
    details = [{"ccy": "AAA", "exponent": 2, "is_crypto": False}]
    return table(spark, schema.CURRENCY_DETAILS, details)


@pytest.fixture
def countries(spark):
    rows = [
        {"code": "AA", "code3": "aAA", "name": name} for name in ("Zedland", "Ayland")
    ]
    return table(spark, schema.COUNTRIES, rows)


@pytest.fixture
def verdicts(spark):
    labels = [1, 1, -1, 1, -1, -1, -1, -1]
    scores = [0.9, 0.8, 0.8, 0.4, 0.6, 0.3, 0.2, 0.1]
    rows = [
        (1, label, score, 1 if score > 0.5 else -1)
        for label, score in zip(labels, scores)
    ]
    return create_local_dataframe(spark, rows, PREDICTIONS_SCHEMA)


def test_parses_first_valid_rate_per_currency_from_page(spark):
    html = (
        make_rate_row("AAA", "n/a")
        + make_rate_row("BBB", "2")
        + make_rate_row("AAA", "1.5")
    )
    page = {"rate_date": date(2017, 2, 1), "html": html + make_rate_row("AAA", "3")}
    actual_df = rates.rates_for_day(
        table(spark, schema.RATE_PAGES, [page]), date(2017, 2, 1)
    )
    assert_same_rows(actual_df, [("AAA", 1.5), ("BBB", 2.0)])


def test_imputes_only_missing_usd_amounts_using_same_month_rate(spark, currencies):
    page = {"rate_date": date(2017, 2, 1), "html": make_rate_row("AAA", "1.25")}
    monthly_rates = rates.monthly_rates(table(spark, schema.RATE_PAGES, [page]))
    payments = [
        make_payment(id="stored", amount_usd=700.0),
        make_payment(id="zero", amount_usd=0.0),
        make_payment(id="nan", amount_usd=math.nan),
        make_payment(id="next month", created_date=datetime(2017, 3, 1)),
    ]
    priced_df = with_dollars(
        table(spark, schema.PAYMENTS, payments), currencies, monthly_rates
    )
    expected = [
        ("stored", 7.0, "stored"),
        ("zero", 0.0, "stored"),
        ("nan", 12.5, "imputed"),
        ("next month", None, "missing"),
    ]
    assert_same_rows(priced_df.select("id", "dollars", "origin"), expected)


def test_country_join_is_case_insensitive_and_does_not_duplicate_rows(spark, countries):
    payments = table(spark, schema.PAYMENTS, [make_payment(merchant_country="AAa")])
    enriched_df = enrichment.with_merchant_country_name(payments, countries)
    assert_same_rows(enriched_df.select("merchant_country_name"), [("Ayland",)])


def test_currency_filter_logs_or_raises_on_unknown_currency(spark, currencies, caplog):
    payments = table(
        spark, schema.PAYMENTS, [make_payment(id="good"), make_payment(currency="aaa")]
    )
    valid_df = enrichment.filter_known_currency_payments(payments, currencies)
    assert_same_rows(valid_df.select("id"), [("good",)])
    assert "1 payments have an unknown currency, such as 'aaa'" in caplog.text
    with pytest.raises(enrichment.UnknownCurrencyError):
        enrichment.filter_known_currency_payments(
            payments, currencies, fail_on_unknown=True
        )


def test_profiles_keep_users_without_payments_and_payers_without_account(
    spark, countries
):
    payment_rows = [
        make_payment(amount_usd=cents, created_date=datetime(2017, 1, 1, hour))
        for hour, cents in zip([0, 1, 2, 3, 11], [100.0, 200.0, 300.0, 1000.0, None])
    ]
    payments = table(
        spark, schema.PAYMENTS, [*payment_rows, make_payment(user_id=uuid(3))]
    )
    users = table(spark, schema.USERS, [user(), user(id=uuid(2), is_fraudster=True)])
    actual_df = profiles.user_profiles(
        users, countries, profiles.stored_payer_statistics(payments)
    )
    expected = [
        (uuid(1), False, 5, 2, 16.0, 2.5),
        (uuid(2), True, None, None, None, None),
        (uuid(3), None, 1, None, 0.0, None),
    ]
    assert_same_rows(
        actual_df.select("user_id", "is_fraudster", *profiles.STATISTICS), expected
    )


def test_late_arriving_payments_increase_mean_interval(spark):
    hours = enumerate([0, 10, 1])
    feed = [
        make_message(seq_no, created_date=datetime(2017, 1, 1, hour))
        for seq_no, hour in hours
    ]
    intervals_df = profiles.mean_payment_intervals(
        table(spark, schema.PAYMENT_FEED, feed), "message_no"
    )
    assert_same_rows(intervals_df, [(uuid(1), 3, 9, 5)])


def test_filters_out_top_spenders_and_null_totals(spark):
    totals = create_local_dataframe(
        spark, zip([1.0, 2.0, 3.0, 10.0, None]), "total_amount_usd double"
    )
    assert_same_rows(
        profiles.without_top_spenders(totals), [(1.0, 9.79), (2.0, 9.79), (3.0, 9.79)]
    )


@pytest.mark.parametrize(
    ("values", "kept"),
    [(["A"] * 999 + ["B"], "A"), (["A"] * 998 + ["B"] + [None] * 500, "AB")],
    ids=["exactly at the cut", "nulls are not entries"],
)
def test_vocabulary_frequency_threshold_is_exclusive(spark, values, kept):
    vocabulary = Vocabulary.fit(
        create_local_dataframe(spark, zip(values), "source string"), ["source"]
    )
    assert vocabulary.categories == tuple(Category("source", value) for value in kept)


@pytest.mark.parametrize("most_combinations", [0, 100])
def test_category_shares_exclude_out_of_vocabulary_values(
    spark, monkeypatch, most_combinations
):
    monkeypatch.setattr(shares, "_MOST_COMBINATIONS", most_combinations)
    vocabulary = Vocabulary(tuple(Category("source", value) for value in "ABC"))
    rows = [("mixed", value) for value in "AABZ"] + [("odd", "Z")]
    actual_df = shares.all_category_shares(
        create_local_dataframe(spark, rows, "user_id string, source string"), vocabulary
    )
    expected = [
        *[
            ("mixed", "source", value, share)
            for value, share in zip("ABC", [2 / 3, 1 / 3, 0.0])
        ],
        *[("odd", "source", value, None) for value in "ABC"],
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ({"A": 994, "B": 3, "C": 3}, {"A": 994, "OTHER": 6}),
        ({"A": 997, "B": 3}, {"A": 997, "B": 3}),
        ({"A": 990, "B": 5, "C": 5}, {"A": 990, "B": 5, "C": 5}),
        ({"OTHER": 994, "B": 3, "C": 3}, {"OTHER": 1000}),
    ],
)
def test_merges_two_or_more_rare_values_into_other(spark, before, after):
    counts = create_local_dataframe(
        spark, [("source", *entry) for entry in before.items()], COUNTS_SCHEMA
    )
    merged_df = categories.merge_rare_values(counts)
    assert_same_rows(merged_df.select("value", "frequency"), after.items())


def test_evaluate_computes_confusion_counts_and_metrics(verdicts):
    actual_df = metrics.evaluate(verdicts, ["run"]).select(
        *metrics.CONFUSION_CELLS, *metrics.METRICS
    )
    assert_same_rows(
        actual_df, [(2, 2, 1, 3, 5 / 6, 34 / 45, 4 / math.sqrt(240), 1.5, 4 / 7)]
    )


def test_sample_weights_are_equivalent_to_replicated_rows(verdicts):
    weighted_df = verdicts.withColumn("weight", ceil(col("score") * 4).cast("int"))
    replicated_df = weighted_df.withColumn("copy", explode(sequence(lit(1), "weight")))
    assert_same_rows(
        metrics.evaluate(weighted_df, ["run"], weight="weight"),
        metrics.evaluate(replicated_df, ["run"]),
    )


def test_ranking_metrics_are_null_without_scores(spark):
    predictions = create_local_dataframe(
        spark, [(1, 1, None, -1), (1, -1, None, -1)], PREDICTIONS_SCHEMA
    )
    actual_df = metrics.evaluate(predictions, ["run"]).select(*metrics.METRICS)
    assert_same_rows(actual_df, [(None, None, 0.0, 2.0, 0.0)])


def test_summaries_round_half_to_even_and_drop_trailing_zero(spark):
    runs = zip(
        [0.73, 0.76, 0.79], [0.7] * 3, [0.125] * 3, [1.0, None, None], [None] * 3
    )
    runs_df = create_local_dataframe(
        spark, runs, ", ".join(f"{metric} double" for metric in metrics.METRICS)
    )
    summaries = metrics.summarise_runs(runs_df).select("metric", "summary")
    expected = ["0.76±0.03", "0.7±0.0", "0.12±0.0", None, None]
    assert_same_rows(summaries, zip(metrics.METRICS, expected))


@pytest.mark.parametrize(
    ("costs", "expected"),
    [
        (
            decisions.Costs(),
            ["ALERT_AGENT", "NONE", "NONE", "LOCK_USER", "LOCK_USER", None],
        ),
        (decisions.Costs(-20, -10), [*["ALERT_AGENT"] * 2, *["LOCK_USER"] * 3, None]),
    ],
)
def test_selects_lowest_cost_action_and_prefers_stricter_on_tie(spark, costs, expected):
    scores = create_local_dataframe(
        spark, zip([0.0, 0.3, 0.59, 0.6, 1.0, None]), "p double"
    )
    assert [
        row.action for row in decisions.with_action(scores, "p", costs).collect()
    ] == expected


def test_action_is_null_for_invalid_probability(spark):
    scores = create_local_dataframe(spark, zip([math.nan, 1.5, -0.1]), "p double")
    assert [row.action for row in decisions.with_action(scores, "p").collect()] == [
        None
    ] * 3


def test_best_lock_threshold_is_null_when_no_locking_is_optimal(spark, verdicts):
    misclassified_df = create_local_dataframe(
        spark, [(2, -1, 0.9, 1), (2, -1, 0.8, 1), (2, 1, 0.1, -1)], PREDICTIONS_SCHEMA
    )
    thresholds_df = decisions.find_best_lock_thresholds(
        verdicts.union(misclassified_df), ["run"]
    )
    assert_same_rows(thresholds_df, [(1, 0.4, 5, 2, 0, -20), (2, None, 0, 0, 1, -15)])
