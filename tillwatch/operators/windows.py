"""Exact window functions that never sort a skewed group in a single task.

Skewed groups are range-partitioned into slices. The window runs within each slice, and a small
table of per-slice summaries propagates results across slice boundaries. These functions read their
input several times, so pass a scan or a materialised table. The ``order_by`` columns are sorted
ascending with nulls first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, row_number, struct, when

from tillwatch.operators.skew import SLICE, find_skewed_groups, broadcast_join_bounded
from tillwatch.runtime.scratch import materialise

# Constant partition key that ``materialise_for_windows`` adds to put all rows in one group.
GLOBAL_WINDOW_KEY = "_whole_table"


def materialise_for_windows(df: DataFrame, purpose: str) -> DataFrame:
    """Add ``GLOBAL_WINDOW_KEY`` and materialise, so Spark cannot optimise the literal away."""
    return materialise(df.withColumn(GLOBAL_WINDOW_KEY, lit(True)), purpose)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a running total ``<name>_so_far`` and group total ``<name>_total`` for each amount.

    Running totals include the current row. Amounts must be non-null.
    """
    skewed_groups = find_skewed_groups(df, keys, order_by)
    if skewed_groups is None:
        return with_unsliced_running_totals(df, keys, order_by, amounts)

    boundaries = skewed_groups.cuts(order_by)
    sliced = boundaries.apply(df)
    skewed_rows = boundaries.apply(df, only_heavy=True)
    slice_sums = skewed_rows.groupBy(*keys, SLICE).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    prefix_sums = with_unsliced_running_totals(
        slice_sums, keys, [SLICE], {n: col(n) for n in amounts}
    )
    offset_exprs, adjusted_exprs = {}, {}
    for name in amounts:
        running_col = f"{name}_so_far"
        total_col = f"{name}_total"
        offset_col = f"_{name}_before"
        group_total_col = f"_{name}_overall"
        offset_exprs[offset_col] = col(running_col) - col(name)
        offset_exprs[group_total_col] = col(total_col)
        adjusted_exprs[running_col] = col(running_col) + coalesce(offset_col, lit(0))
        adjusted_exprs[total_col] = coalesce(group_total_col, total_col)
    offsets = prefix_sums.withColumns(offset_exprs).select(*keys, SLICE, *offset_exprs)
    partial_totals = with_unsliced_running_totals(
        sliced, [*keys, SLICE], order_by, amounts
    )
    joined = broadcast_join_bounded(partial_totals, offsets, [*keys, SLICE])
    return joined.withColumns(adjusted_exprs).drop(SLICE, *offset_exprs)


def with_unsliced_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the same columns as ``with_running_totals``, for groups known not to be skewed."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(amount).over(frame)
            for name, amount in amounts.items()
            for suffix, frame in frames.items()
        }
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``row_no``, the one-based row number within each group, and ``group_size``."""
    numbered = with_running_totals(df, keys, order_by, {"_rows": lit(1)})
    return numbered.withColumnsRenamed(
        {"_rows_so_far": "row_no", "_rows_total": "group_size"}
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order_by`` and ``carry`` columns.

    It is null for a group's first row. ``order_by`` must uniquely identify rows within a group.
    """
    columns = [*order_by, *carry]
    skewed_groups = find_skewed_groups(df, keys, columns)
    if skewed_groups is None:
        return df.withColumn("previous", _lag_struct(columns, keys, order_by))

    # The row preceding a slice is the boundary itself, so no extra scan is needed to find it.
    boundaries = skewed_groups.cuts(columns)
    boundary_row = boundaries.before_slice().dropFields(*keys)
    previous = coalesce(_lag_struct(columns, [*keys, SLICE], order_by), boundary_row)
    return boundaries.apply(df).withColumn("previous", previous).drop(SLICE)


def _lag_struct(
    columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Lag each column separately and combine the results into a struct.

    Building the struct first would shuffle both the struct and its source columns.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    lagged = [lag(column).over(window).alias(column) for column in columns]
    return when(row_number().over(window) > 1, struct(*lagged))
