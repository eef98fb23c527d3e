"""Report tests on small inputs, with expected results computed by hand rather than by SQL."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from tests.awkward_data import csv_line
from tests.compare import assert_same_rows
from tests.rows import make_payment, make_rate_row, table, user, uuid
from tillwatch import schema
from tillwatch.jobs import exploration
from tillwatch.jobs.csv_profiles import PricedExport
from tillwatch.operators import (
    categories,
    decisions,
    distributions,
    metrics,
    one_hot,
    pricing,
    quality,
    rates,
)
from tillwatch.runtime.frames import create_local_dataframe

FEBRUARY = date(2017, 2, 1)
CROSSTAB_SCHEMA = (
    "column_name string, value string, normal_count bigint, fraudster_count bigint"
)


@pytest.fixture
def currencies(spark):
    details = [("AAA", 2, False), ("BBB", None, False), ("CCC", 3, True)]
    return create_local_dataframe(spark, details, schema.CURRENCY_DETAILS.schema)


@pytest.fixture
def countries(spark):
    return table(
        spark, schema.COUNTRIES, [{"code": "AA", "code3": "aAA", "name": "Ayland"}]
    )


@pytest.fixture
def pages(spark):
    page = {
        "rate_date": FEBRUARY,
        "html": make_rate_row("AAA", "1.5") + make_rate_row("BBB", "2"),
    }
    return table(spark, schema.RATE_PAGES, [page])


@pytest.fixture
def verdicts(spark):
    rows = [(1, 0.9, 1), (1, 0.6, 1), (-1, 0.6, 1), (1, 0.2, -1), (-1, 0.1, -1)]
    return create_local_dataframe(
        spark, rows, "label int, score double, prediction int"
    )


def payments(spark, *rows):
    return table(spark, schema.PAYMENTS, rows)


def test_parses_only_well_formed_quotes_with_numeric_price(spark):
    prices = {
        '{"A":{"USD":5},"m":{"k":1,"k":1}}': 5.0,
        ' { "x" : [1, "]\\""] , "x" : 0, "A" : { "EUR" : {}, "USD" : -1.5e2 } } ': -150.0,
        '{"\\u0041":{"USD":0}}': 0.0,
        '{"A":{"USD":5}},"end of payload"': None,
        '{"A":{"USD":5}},{"end":0}] and more': None,
        '{"A":{"USD":5}} {}': None,
        '{"A":{"USD":5}': None,
        '[{"A":{"USD":5}}]': None,
        '{"A":[{"USD":5}]}': None,
        '{"A":"{\\"USD\\":5}"}': None,
        '{"A":{"USD":"5"}}': None,
        '{"A":{"USD":null}}': None,
        '{"A":{"USD":NaN}}': None,
        '{"a":{"USD":5},"A":{"usd":5}}': None,
        "": None,
        None: None,
    }
    rows = [
        (n, date(2017, 1, n), "A", payload) for n, payload in enumerate(prices, start=1)
    ]
    actual_df = rates.rates_from_quotes(
        create_local_dataframe(spark, rows, schema.CRYPTO_QUOTES.schema)
    )
    expected = [
        (n, price) for n, price in enumerate(prices.values(), 1) if price is not None
    ]
    assert_same_rows(actual_df.select("quote_id", "usd_per_unit"), expected)


def test_missing_page_rate_falls_back_to_first_valid_crypto_quote(
    spark, pages, currencies
):
    quotes = [("AAA", "9"), ("CCC", "null"), ("CCC", "40"), ("CCC", "50")]
    rows = [
        (n, FEBRUARY, ccy, f'{{"{ccy}":{{"USD":{usd}}}}}')
        for n, (ccy, usd) in enumerate(quotes)
    ]
    monthly_rates = rates.monthly_rates(
        pages, create_local_dataframe(spark, rows, schema.CRYPTO_QUOTES.schema)
    )
    unpriced_df = payments(spark, make_payment(), make_payment(currency="CCC"))
    priced_df = pricing.with_dollars(unpriced_df, currencies, monthly_rates)
    assert_same_rows(
        priced_df.select("rate_source", "dollars"), [("page", 15.0), ("crypto", 40.0)]
    )


def test_imputation_coverage_reports_reasons_for_missing_amounts(
    spark, pages, currencies
):
    rows = [
        make_payment(amount_usd=1.0),
        *[make_payment(currency=ccy) for ccy in ("AAA", "AAA", "BBB", "CCC")],
    ]
    monthly_rates = rates.monthly_rates(pages)
    assert_same_rows(
        pricing.imputation_coverage(payments(spark, *rows), currencies, monthly_rates),
        [
            (FEBRUARY, "AAA", 3, 2, 0, 0, 2, 30.0),
            (FEBRUARY, "BBB", 1, 1, 0, 1, 0, 0.0),
            (FEBRUARY, "CCC", 1, 1, 1, 0, 0, 0.0),
        ],
    )


def test_csv_profiles_exclude_top_spender(spark, pages, tmp_path):
    rows = [
        make_payment(amount=n, created_date=datetime(2017, 1, n // 100))
        for n in (100, 200, 600)
    ]
    rows += [
        make_payment(user_id=uuid(2), amount=400),
        make_payment(user_id=uuid(3), amount=10**6),
    ]
    records_by_table = {
        "payments": rows,
        "users": [user()],
        "countries": [{"code": "AA", "name": "The Kingdom of Ayland"}],
        "currency_details": [{"ccy": "AAA", "exponent": 2, "is_crypto": False}],
    }
    for name, records in records_by_table.items():
        lines = map(
            csv_line, [records[0].keys(), *[record.values() for record in records]]
        )
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    assert_same_rows(
        PricedExport(spark, str(tmp_path), pages, FEBRUARY).profiles(),
        [
            (uuid(1), False, "The Kingdom of ", 3, 60, 13.5, 3.0),
            (uuid(2), None, None, None, None, 6.0, 6.0),
        ],
    )


def test_box_statistics_use_observed_values_for_whiskers_and_count_outliers(spark):
    df = create_local_dataframe(
        spark, [(True, n) for n in (1, 2, 3, 4, 8)], "is_fraudster boolean, n int"
    )
    expected = [(True, 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)]
    assert_same_rows(distributions.box_statistics(df, "n"), expected)


def test_kernel_density_at_midpoint_of_two_values(spark):
    rows = [(True, 0), (True, 2), (True, None), (False, 7), (False, 7)]
    df = create_local_dataframe(spark, rows, "is_fraudster boolean, n int")
    curve = distributions.density_curves(df, ["n"], points=3).sort("point_no").collect()
    bandwidth = math.sqrt(2) * 2**-0.2
    assert [point.x for point in curve] == pytest.approx(
        [-2 * bandwidth, 1, 2 + 2 * bandwidth]
    )
    expected_density = math.exp(-0.5 / bandwidth**2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    assert curve[1].density == pytest.approx(expected_density)


def test_pair_bins_use_power_of_two_boundaries(spark):
    rows = [(True, 4, 1), (True, 7, 1), (True, 8, 1), (False, 4, 1)]
    df = create_local_dataframe(spark, rows, "is_fraudster boolean, a int, b int")
    bins = (
        distributions.pair_bins(df, ["a", "b"]).sort("is_fraudster", "bin_x").collect()
    )
    actual = [(row.is_fraudster, row.bin_x - row.bin_y, row.user_count) for row in bins]
    assert actual == [(False, 2, 1), (True, 2, 2), (True, 3, 1)]


def test_top_values_and_shares_per_class(spark):
    counts = [("c", "x", 6, 0), ("c", "y", 2, 1), ("c", "z", 1, 1), ("c", "w", 1, 0)]
    crosstab = create_local_dataframe(spark, counts, CROSSTAB_SCHEMA)
    expected = [("c", "x", 6, 0, 1, None), ("c", "y", 2, 1, 2, 1)]
    assert_same_rows(categories.top_values(crosstab, top=1), expected)
    normal_shares = [
        (False, "x", 6, 60.0),
        (False, "y", 2, 20.0),
        (False, "OTHER", 2, 20.0),
    ]
    assert_same_rows(
        categories.class_shares(crosstab, below=0.2).drop("column_name"),
        [*normal_shares, (True, "y", 1, 50.0), (True, "z", 1, 50.0)],
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_crosstab_with_and_without_broadcast_join(request, session):
    spark = request.getfixturevalue(session)
    df = payments(spark, make_payment(), make_payment(), make_payment(user_id=uuid(2)))
    fraudsters = table(
        spark, schema.FRAUDSTERS, [{"user_id": uuid(2)}, {"user_id": uuid(3)}]
    )
    crosstab = exploration.payment_crosstab(
        df, table(spark, schema.COUNTRIES, []), fraudsters
    )
    assert {row[2:] for row in crosstab.collect()} == {(2, 1)}


def test_monthly_drift_is_total_variation_distance(spark):
    rows = [
        (False, datetime(2017, month, 9), value)
        for month, value in zip((1, 1, 1, 2), "aabb")
    ]
    df = create_local_dataframe(
        spark, rows, "is_fraudster boolean, created_date timestamp_ntz, c string"
    )
    actual_df = categories.monthly_drift(df, ["c"]).select("payment_count", "distance")
    assert_same_rows(actual_df, [(3, 2 / 3 - 1 / 2), (1, 1 / 2)])


def test_label_leakage_flags_only_leaky_column_and_handles_empty_input(spark):
    rows = [(True, None, 1), (False, "a", 1), (False, "a", 1), (False, "A", 2)]
    users = create_local_dataframe(
        spark, rows, "is_fraudster boolean, telling string, useless int"
    )
    columns = ["telling", "useless"]
    expected = [("telling", 3, 1.0, 0.75, True), ("useless", 2, 0.75, 0.75, False)]
    assert_same_rows(quality.label_leakage(users, columns), expected)
    empty_input_report = quality.label_leakage(users.limit(0), columns)
    assert_same_rows(
        empty_input_report, [(column, 0, None, None, False) for column in columns]
    )


def test_class_balance(spark):
    labels = create_local_dataframe(
        spark, zip("abcd", (1, -1, -1, -1)), "user_id string, label int"
    )
    payers = create_local_dataframe(spark, zip("aazz"), "user_id string")
    assert_same_rows(quality.class_balance(labels, payers), [(3, 1, 1, 3.0)])


def test_null_counts_include_nan_but_not_empty_strings(spark, currencies, countries):
    matched_payment = make_payment(
        merchant_country="AAA", merchant_category="", amount_usd=math.nan
    )
    df = payments(spark, matched_payment, make_payment(currency="???", amount_usd=0.0))
    null_counts = exploration.payment_null_counts(df, currencies, countries).collect()
    assert len(null_counts) == 16 and {row.row_count for row in null_counts} == {2}
    null_cols = "amount_usd merchant_category merchant_country merchant_country_name is_crypto exponent"
    assert {row[0]: row[1] for row in null_counts if row[1]} == dict.fromkeys(
        null_cols.split(), 1
    )


def test_one_hot_indices_are_ordered_by_column_then_code_point(spark):
    df = create_local_dataframe(
        spark, [("b", "x"), ("B", None)], "second string, first string"
    )
    one_hot_index = one_hot.build_one_hot_index(df, df.columns)
    expected = [("b", "x", 3, [1, 2]), ("B", None, 3, [0])]
    assert_same_rows(one_hot.with_one_hot(df, one_hot_index, df.columns), expected)


def test_finds_foreign_key_violations_and_label_conflicts(spark, currencies, countries):
    payments_df = payments(
        spark,
        make_payment(merchant_country="Aaa"),
        make_payment(user_id="x", currency="aaa"),
    )
    accounts = [user(), user(id="labelled", is_fraudster=True, country="aa")]
    users = table(spark, schema.USERS, accounts)
    fraudsters = create_local_dataframe(spark, zip([uuid(1), "y"]), "user_id string")
    assert_same_rows(
        quality.find_foreign_key_violations(
            payments_df, users, fraudsters, currencies, countries
        ),
        [
            ("payments.user_id", "x", 1),
            ("payments.currency", "aaa", 1),
            ("fraudsters.user_id", "y", 1),
            ("users.country", "aa", 1),
        ],
    )
    assert_same_rows(
        quality.find_label_conflicts(users, fraudsters, payments_df),
        [
            (uuid(1), "listed_only", 1),
            ("labelled", "labelled_only", 0),
            ("y", "unknown_user", 0),
        ],
    )


def test_confusion_matrix_and_threshold_curves(verdicts):
    expected_cells = [
        (1, 1, 2, 2 / 3),
        (1, -1, 1, 1 / 3),
        (-1, 1, 1, 0.5),
        (-1, -1, 1, 0.5),
    ]
    assert_same_rows(metrics.confusion_matrix(verdicts, []), expected_cells)
    expected_points = [
        (0.9, 1, 0, 1.0, 1 / 3, 0.0),
        (0.6, 2, 1, 2 / 3, 2 / 3, 0.5),
        (0.2, 3, 1, 3 / 4, 1.0, 0.5),
        (0.1, 3, 2, 3 / 5, 1.0, 1.0),
    ]
    assert_same_rows(metrics.threshold_curves(verdicts, []), expected_points)


def test_higher_false_positive_cost_replaces_no_action_with_alerts(spark):
    rows = [(0.9, True), (0.55, False), (0.1, None)]
    users = create_local_dataframe(spark, rows, "score double, is_fraudster boolean")
    sweep_df = decisions.sweep_policies(
        users, [decisions.Costs(-10, -15), decisions.Costs(-20, -15)]
    )
    assert_same_rows(
        sweep_df.drop("cost_fn"),
        [
            (-10.0, "LOCK_USER", 1, 1, 0),
            (-10.0, "ALERT_AGENT", 0, 0, 0),
            (-10.0, "NONE", 2, 0, 1),
            (-20.0, "LOCK_USER", 2, 1, 0),
            (-20.0, "ALERT_AGENT", 1, 0, 1),
            (-20.0, "NONE", 0, 0, 0),
        ],
    )
