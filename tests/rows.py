"""Factories for small test tables with overridable defaults. All values are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, when

from tillwatch.operators.features import PROFILE_FEATURES, FeatureTable
from tillwatch.operators.vocabulary import Vocabulary
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.schema import TableSpec

_payment_id_counter = count(1_000_000)


def uuid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012x}"


def make_payment(**overrides: object) -> dict:
    return {
        "id": uuid(next(_payment_id_counter)),
        "user_id": uuid(1),
        "currency": "AAA",
        "amount": 1000,
        "state": "COMPLETED",
        "created_date": datetime(2017, 2, 15),
        "merchant_category": None,
        "merchant_country": None,
        "entry_method": "tap",
        "type": "PURCHASE",
        "source": "TILL",
        "amount_usd": None,
        **overrides,
    }


def make_message(message_no: int, **overrides: object) -> dict:
    return {
        "message_no": message_no,
        "sent_at": datetime(2018, 1, 1),
        **make_payment(**overrides),
    }


def user(**overrides: object) -> dict:
    return {
        "id": uuid(1),
        "has_email": 1,
        "phone_country": "AA",
        "is_fraudster": False,
        "terms_version": date(2016, 1, 1),
        "created_date": datetime(2015, 6, 1),
        "state": "ACTIVE",
        "country": "AA",
        "birth_year": 1980,
        "kyc": "PASSED",
        "failed_sign_in_attempts": 0,
        **overrides,
    }


def make_rate_row(code: str, rate: str) -> str:
    cell = '<td class="historicalRateTable-rateHeader">'
    return f"<tr><td><a href='/x'>{code}</a></td><td>Coin</td>{cell}1</td>{cell}{rate}</td></tr>"


def table(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    values = [[row.get(name) for name in spec.column_names] for row in rows]
    return create_local_dataframe(spark, values, spec.schema)


def make_feature_table(spark: SparkSession, num_users: int) -> FeatureTable:
    user_segment = col("id") % 5
    features_df = spark.range(num_users).select(
        col("id").cast("string").alias("user_id"),
        when(user_segment == 0, 1).otherwise(-1).alias("label"),
        *[
            user_segment.cast(data_type).alias(name)
            for name, data_type in PROFILE_FEATURES.items()
        ],
        array().cast("array<double>").alias("shares"),
    )
    return FeatureTable(features_df, Vocabulary(()))
