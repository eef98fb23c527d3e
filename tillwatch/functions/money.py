"""Conversions between minor units, cents and dollars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.functions.numbers import nan_to_null

CENTS_PER_DOLLAR = 100


def stored_cents() -> Column:
    """Return a stored payment's ``amount_usd`` in cents, replacing NaN with null."""
    return nan_to_null("amount_usd")


def stored_dollars() -> Column:
    """Return a stored payment's ``amount_usd`` in dollars; null if it is missing."""
    return stored_cents() / CENTS_PER_DOLLAR


def to_major_units(amount: Column, exponent: Column) -> Column:
    """Convert minor currency units to major units; null if the exponent is null."""
    return amount * F.pow(lit(10.0), -exponent.cast("double"))


def dollars_at_rate() -> Column:
    """Convert ``amount`` to USD using ``usd_per_unit`` and ``exponent``; null if either is null."""
    return to_major_units(col("amount") * col("usd_per_unit"), col("exponent"))
