"""Helpers for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trunc, when

from tillwatch.functions.numbers import integer_divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(timestamp.cast("date"), "month")


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds.

    ``timestamp_diff`` would interpret both in the session time zone and be off by an hour across a
    daylight saving transition. Direct subtraction avoids the time zone conversion.
    """
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def mean_gap_hours(total_micros: Column, event_count: Column) -> Column:
    """Return the mean interval between events, floored to hours; null for a single event."""
    mean_micros = integer_divide(total_micros, event_count - 1)
    return when(event_count > 1, integer_divide(mean_micros, MICROS_PER_HOUR))
