"""Text and array column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK = 256
_FRACTION_BITS = 53


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def hash_fraction(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return (
        shiftrightunsigned(xxhash64(*cols), 64 - _FRACTION_BITS) / 2.0**_FRACTION_BITS
    )


def digest(value: Column | str) -> Column:
    """Return a 128-bit hash. A 64-bit hash would risk collisions across billions of rows."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, so Spark does not recompute it per array element."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of an array of non-negative integers.

    Appending to an array copies it, so long arrays are processed in blocks.
    """

    def last_or_zero(array: Column) -> Column:
        return coalesce(try_element_at(array, lit(-1)), lit(0))

    def scan_block(scanned: Column, start: Column) -> Column:
        block = aggregate(
            F.slice(values, start, _SCAN_BLOCK),
            F.array(last_or_zero(scanned)),
            lambda acc, x: concat(acc, F.array(combine(last_or_zero(acc), x))),
        )
        return concat(scanned, F.slice(block, 2, _SCAN_BLOCK))

    block_starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_SCAN_BLOCK))
    return aggregate(block_starts, F.array().cast("array<int>"), scan_block)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
