"""One-hot encoding of payment categories, with an index for every observed value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat_ws,
    lit,
)

from tillwatch.operators.categories import unpivot_non_null_values
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.vocabulary import CATEGORY_COLUMNS
from tillwatch.operators.windows import (
    GLOBAL_WINDOW_KEY,
    materialise_for_windows,
    with_row_numbers,
)


def build_one_hot_index(
    payments: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Assign every value, however rare, a vector index (``place``) and a feature ``name``.

    Indices start at 0 and follow the given column order, then the values' code point order.
    """
    values = unpivot_non_null_values(payments, columns).distinct()
    column_no = array_position(lit(list(columns)), col("column_name"))
    values = materialise_for_windows(
        values.withColumn("column_no", column_no), "distinct-values"
    )
    numbered = with_row_numbers(values, [GLOBAL_WINDOW_KEY], ["column_no", "value"])
    return numbered.select(
        (col("row_no") - 1).cast("int").alias("place"),
        concat_ws("_", "column_name", "value").alias("name"),
        "column_name",
        "value",
    )


def with_one_hot(
    payments: DataFrame,
    one_hot_index: DataFrame,
    columns: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Add a sparse one-hot vector as its size (``width``) and non-zero indices (``ones``).

    ``one_hot_index`` comes from ``build_one_hot_index`` and is read once per column, so
    materialise it first.
    """
    encoded = payments
    for column in columns:
        lookup = one_hot_index.filter(col("column_name") == column).select(
            "value", "place"
        )
        encoded = lookup_join(encoded, lookup.toDF(column, f"_place_{column}"), column)
    active_indices = array_compact(array(*[f"_place_{column}" for column in columns]))
    width = lit(one_hot_index.count()).cast("int")
    return encoded.select(
        *payments.columns, width.alias("width"), active_indices.alias("ones")
    )
