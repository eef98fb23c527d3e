"""Compute global prefix sums without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from tillwatch.runtime.scratch import materialise
from tillwatch.runtime.settings import get_shuffle_partitions

_PARTITION_COLUMN = "_part"


def with_prefix_sums(
    df: DataFrame,
    order: Sequence[str],
    amounts: Mapping[str, Column],
    tie_order: Sequence[str] = (),
) -> DataFrame:
    """Add prefix sum columns for each amount, in ascending ``order`` with nulls first.

    Rows are range-partitioned. Each partition computes local prefix sums and adds an offset from
    the totals of the preceding partitions. The partitions are materialised so that both steps see
    the same partitioning, even if an executor is lost in between.

    Rows with equal ``order`` values form a *run*, which stays in one task, sorted by ``tie_order``.

    Returns:
        The input with the sums ``<name>_before`` (all preceding rows), ``<name>_before_run`` (all
        preceding runs) and ``<name>_after_run`` (all preceding runs plus the current run).
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(num_partitions, *order).withColumn(
        _PARTITION_COLUMN, spark_partition_id()
    )
    partitioned = materialise(partitioned, "ranges")

    def frame_up_to(end: int) -> tuple[int, int]:
        return Window.unboundedPreceding, end

    def sum_over(amount: Column | str, window: Window) -> Column:
        return coalesce(F.sum(amount).over(window), lit(0))

    offset_cols = {f"_{name}_carried": amount for name, amount in amounts.items()}
    totals = partitioned.groupBy(_PARTITION_COLUMN).agg(
        *[F.sum(x).alias(name) for name, x in offset_cols.items()]
    )
    preceding_partitions = Window.orderBy(_PARTITION_COLUMN).rowsBetween(
        *frame_up_to(-1)
    )
    offsets = totals.withColumns(
        {name: sum_over(name, preceding_partitions) for name in offset_cols}
    )

    partition_window = Window.partitionBy(_PARTITION_COLUMN)
    preceding_rows = partition_window.orderBy(*order, *tie_order).rowsBetween(
        *frame_up_to(-1)
    )
    through_current_run = partition_window.orderBy(*order).rangeBetween(
        *frame_up_to(Window.currentRow)
    )
    current_run = Window.partitionBy(_PARTITION_COLUMN, *order)
    sums = {}
    for name, (offset_col, amount) in zip(amounts, offset_cols.items()):
        sums[f"{name}_before"] = col(offset_col) + sum_over(amount, preceding_rows)
        sums[f"{name}_after_run"] = col(offset_col) + sum_over(
            amount, through_current_run
        )
        sums[f"{name}_before_run"] = sums[f"{name}_after_run"] - sum_over(
            amount, current_run
        )
    joined = partitioned.repartitionById(num_partitions, _PARTITION_COLUMN).join(
        broadcast(offsets), _PARTITION_COLUMN
    )
    return joined.withColumns(sums).drop(_PARTITION_COLUMN, *offset_cols)
