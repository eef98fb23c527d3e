"""Helpers for exact arithmetic and consistent handling of NaN and null."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, log2, nanvl, rint, when


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark aggregates skip nulls but propagate NaN."""
    return nanvl(value, lit(None).cast("double"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values; 0 if all of them are null."""
    return coalesce(F.sum(value), lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers and drop the remainder, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def decimal_fraction(fraction: float) -> Column:
    """Return a fraction as a decimal literal to avoid rounding errors in threshold comparisons."""
    return lit(Decimal(str(fraction)))


def power_of_two_bin(value: Column) -> Column:
    """Return the largest integer k with 2^k <= value, or -1 for values below 1."""
    # log2 is subject to rounding error, so compare the value against the nearest power of two.
    rounded_log = rint(log2(value))
    exponent = when(F.pow(lit(2.0), rounded_log) > value, rounded_log - 1).otherwise(
        rounded_log
    )
    return when(value < 1, -1).otherwise(exponent.try_cast("int"))
