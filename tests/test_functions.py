"""Edge-case tests for column expressions."""

from __future__ import annotations

import csv
import math
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tillwatch.functions import clock, labels, numbers
from tillwatch.runtime.frames import create_local_dataframe


def evaluate(spark, expression, data_type, values):
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(col("x"))).collect()]


def parse_csv_strict(line):
    """Parse a line with Python's CSV reader, returning None if it does not round-trip."""
    fields = next(csv.reader([line])) or [""]
    quoting_variants = [
        [
            '"' + field.replace('"', '""') + '"',
            *([] if {'"', ","} & set(field) else [field]),
        ]
        for field in fields
    ]
    is_valid = any(
        ",".join(candidate) == line for candidate in product(*quoting_variants)
    )
    return [field or None for field in fields] if is_valid else None


def test_time_differences_ignore_daylight_saving(spark):
    start = lit("2017-03-26 00:30:00").cast("timestamp_ntz")
    ends = [
        datetime(2017, 3, 26, 1, 30, 0, 1),
        datetime(2017, 3, 26, 2, 30),
        datetime(1, 1, 1),
    ]
    micros = evaluate(
        spark, lambda end: clock.micros_between(start, end), "timestamp_ntz", ends
    )
    microsecond = datetime.resolution
    assert micros == [
        (end - datetime(2017, 3, 26, 0, 30)) // microsecond for end in ends
    ]


def test_bins_change_exactly_at_powers_of_two(spark):
    powers = [2.0**k for k in range(62)]
    just_below = [math.nextafter(power, 0) for power in powers]
    bins = evaluate(
        spark, numbers.power_of_two_bin, "double", [*powers, *just_below, 0.0, -3.0]
    )
    assert bins == [*range(62), *range(-1, 61), -1, -1]


def test_label_expressions_preserve_nulls(spark):
    flags = [True, False, None]
    assert evaluate(spark, labels.encode_label, "boolean", flags) == [1, -1, None]
    assert evaluate(spark, labels.class_name, "boolean", flags) == [
        "Fraudster",
        "Normal",
        None,
    ]


def test_identity_check_requires_exact_passed_status(spark):
    outcomes = ["PASSED", "passed", "PASSED ", None]
    assert evaluate(spark, labels.passed_identity_check, "string", outcomes) == [
        1,
        0,
        0,
        0,
    ]
