"""DataFrame helpers for size estimation, plan inspection and creation from local data."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    map_entries,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_RELATIONS = ("LogicalRelation", "LocalRelation")
_SLOT_BYTES = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, based on file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_source_size_bytes(df: DataFrame) -> float:
    """Return the total size of the file and local sources of ``df``; infinity for any other."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaf.stats().sizeInBytes()) if leaf.nodeName() in _RELATIONS else math.inf
        for leaf in map(leaves.apply, range(leaves.size()))
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a projection of one table, with no filter, join or aggregation."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() in _RELATIONS


def measure_size_bytes(df: DataFrame) -> int:
    """Run a job that sums the in-memory size of all values, including strings and arrays."""
    return df.agg(F.sum(_build_size_expr(struct("*"), df.schema))).collect()[0][0] or 0


def _build_size_expr(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        payload_size = octet_length(column)
    elif isinstance(data_type, StructType):
        payload_size = sum(
            (
                _build_size_expr(column[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        zero = lit(0).cast("long")
        payload_size = aggregate(
            column,
            zero,
            lambda acc, x: acc + _build_size_expr(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        payload_size = _build_size_expr(map_entries(column), ArrayType(entry_type))
    else:
        return lit(_SLOT_BYTES)
    return coalesce(payload_size.cast("long"), lit(0)) + _SLOT_BYTES


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from a bounded list of tuples, such as a job's summary.

    Converting via Arrow embeds the rows in the plan as a local relation, so Spark knows their size
    and executors do not need a Python worker to read them.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
