"""Detect skewed groups that are too large for one task, and range-partition them into slices.

Sums and counts do not need this, because Spark partially aggregates them before the shuffle. Joins
and windows shuffle whole rows, so a user with a third of all payments would put a third of the work
on one task. Skewed groups and slice boundaries are chosen from a sample. The sample only decides
which task handles a row: every row is processed, and results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    get,
    rand,
    sort_array,
    struct,
    when,
)

from tillwatch.runtime.frames import estimate_size_bytes, create_local_dataframe
from tillwatch.runtime.scratch import materialise
from tillwatch.runtime.settings import SLICE_ROWS

SLICE = "_slice"
SLICE_COUNT = "_slice_count"

# The slice budget for one operator. Larger inputs get larger slices rather than more of them,
# which bounds everything that is collected or broadcast here to a small multiple of this number.
MAX_SLICES = 10_000

_SAMPLES_PER_SLICE = 50
_MIN_BYTES_PER_ROW = 4
_SAMPLE_SEED = 1


@dataclass(frozen=True)
class SkewedGroups:
    """The groups of a table that are too large for one task.

    Attributes:
        slice_counts: each group's keys and ``SLICE_COUNT``, the number of tasks to split it across.
        slice_rows: the approximate number of rows per slice.
        slices: the total number of slices.
        sample: the sampled rows, if slice boundaries are to be computed.
    """

    keys: Sequence[str]
    slice_counts: DataFrame
    slice_rows: float
    slices: int
    sample: DataFrame | None = None

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COUNT``, which is null for rows in non-skewed groups."""
        return broadcast_join_bounded(rows, self.slice_counts, self.keys)

    def cuts(self, order: Sequence[str]) -> SliceBoundaries:
        """Pick evenly spaced boundaries from the sample, materialised to be stable across passes."""
        sort_key = struct(*self.keys, *order)
        sample = self.mark(self.sample.select(*self.keys, sort_key.alias("_position")))
        percent_rank = F.percent_rank().over(
            Window.partitionBy(*self.keys).orderBy("_position")
        )
        boundaries = (
            sample.filter(col(SLICE_COUNT).isNotNull())
            .withColumn(SLICE, floor(percent_rank * col(SLICE_COUNT)))
            .filter(col(SLICE) < col(SLICE_COUNT) - 1)
            .groupBy(*self.keys, SLICE)
            .agg(F.max("_position").alias("_cut"))
            .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        )
        # A scalar subquery sends the array to each task once instead of copying it into every row.
        return SliceBoundaries(self, sort_key, materialise(boundaries, "cuts").scalar())


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries of skewed groups: the sort key (``position``) of each slice's last row."""

    groups: SkewedGroups
    position: Column
    positions: Column

    def apply(self, rows: DataFrame, only_heavy: bool = False) -> DataFrame:
        """Add ``SLICE``, which increases with the sort key in skewed groups and is null in others."""
        how = "inner" if only_heavy else "left"
        marked = broadcast_join_bounded(
            rows, self.groups.slice_counts, self.groups.keys, how
        )
        boundaries = when(col(SLICE_COUNT).isNotNull(), self.positions)
        max_boundaries = self.groups.slices
        bucketed = with_bucket_index(
            marked, SLICE, self.position, boundaries, max_boundaries, strictly=True
        )
        return bucketed.drop(SLICE_COUNT)

    def before_slice(self) -> Column:
        """Return the sort key of the group's last row before ``SLICE``, or null if it has none."""
        boundary = get(self.positions, col(SLICE) - 1)
        keys = self.groups.keys
        return when(
            struct(*[boundary[key].alias(key) for key in keys]) == struct(*keys),
            boundary,
        )


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> SkewedGroups | None:
    """Return the groups that exceed ``spark.tillwatch.sliceRows``, or None if there are none.

    This scans the rows once. If more than ``MAX_SLICES`` groups qualify, the largest are selected.
    Each remaining group then holds under 1/``MAX_SLICES`` of the table, and is not split.

    Args:
        order: the sort columns used to split groups. They are materialised with the sample, so
            choosing slice boundaries needs no further scan.
    """
    if not keys:
        raise ValueError("Groups need at least one key column")
    spark = rows.sparkSession
    if estimate_size_bytes(rows) <= SLICE_ROWS.value(spark) * _MIN_BYTES_PER_ROW:
        return None
    sample = rows.select(*keys, *order).sample(_sample_rate(spark), _SAMPLE_SEED)
    if order:
        sample = materialise(sample, "sample")
    skewed = skewed_groups_from_sample(
        sample.groupBy(*keys).agg(F.count("*").alias("frequency"))
    )
    return skewed and replace(skewed, sample=sample)


def is_sampled(spark: SparkSession) -> Column:
    """Return a predicate that samples rows for ``skewed_groups_from_sample`` in an existing scan."""
    return rand(_SAMPLE_SEED) < _sample_rate(spark)


def skewed_groups_from_sample(sample_counts: DataFrame) -> SkewedGroups | None:
    """Find the skewed groups, given each group's keys and its ``frequency`` among sampled rows."""
    spark = sample_counts.sparkSession
    keys = sample_counts.columns[:-1]
    min_rows = SLICE_ROWS.value(spark)
    estimated_rows = ceil(col("frequency") / _sample_rate(spark))
    sizes = sample_counts.select(*keys, estimated_rows.alias("_rows"))
    largest = (
        sizes.filter(col("_rows") > min_rows).orderBy(desc("_rows")).take(MAX_SLICES)
    )
    if not largest:
        return None
    slice_rows = max(min_rows, sum(size for *_, size in largest) / MAX_SLICES)
    counts = [(*key, math.ceil(size / slice_rows)) for *key, size in largest]
    slice_counts = create_local_dataframe(
        spark, counts, sizes.withColumnRenamed("_rows", SLICE_COUNT).schema
    )
    return SkewedGroups(
        keys, slice_counts, slice_rows, slices=sum(count for *_, count in counts)
    )


def broadcast_join_bounded(
    rows: DataFrame, bounded_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast a table whose size is bounded by construction, and join it on ``keys``.

    The join is null-safe: null keys match, as they do in ``groupBy``. For a table that can grow
    with the data, use ``joins.lookup_join``.
    """
    key_aliases = {key: f"_bounded_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined = rows.join(
        broadcast(bounded_df.withColumnsRenamed(key_aliases)), join_conditions, how
    )
    return joined.drop(*key_aliases.values())


def with_bucket_index(
    rows: DataFrame,
    name: str,
    value: Column,
    boundaries: Column,
    max_boundaries: int,
    strictly: bool = False,
) -> DataFrame:
    """Add ``name``: the number of entries in the sorted ``boundaries`` that are at most ``value``.

    This is a binary search, unrolled into one projection per step. Null ``boundaries`` give null.
    Do not filter on the result: Spark would push the filter down and inline all steps into it.

    Args:
        strictly: count only the entries that are strictly below ``value``.
    """
    index = col(name)
    rows = rows.withColumn(name, when(boundaries.isNotNull(), 0))
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        boundary = get(boundaries, index + (step - 1))
        should_advance = boundary < value if strictly else boundary <= value
        rows = rows.withColumn(name, index + when(should_advance, step).otherwise(0))
    return rows


def _sample_rate(spark: SparkSession) -> float:
    return min(1.0, _SAMPLES_PER_SLICE / SLICE_ROWS.value(spark))
