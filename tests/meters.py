"""Helpers for measuring the I/O of a block of code, including any preparatory Spark jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import udf


@contextmanager
def rows_read(spark: SparkSession, path_part: str) -> Iterator[Accumulator]:
    """Count the rows returned by all Parquet scans whose path contains ``path_part``."""
    row_count = spark.sparkContext.accumulator(0)
    original_read = DataFrameReader.parquet

    def count_row() -> bool:
        row_count.add(1)
        return True

    def read_and_count(reader: DataFrameReader, *paths: str, **options: object):
        df = original_read(reader, *paths, **options)
        count_udf = udf(count_row, "boolean").asNondeterministic()
        return (
            df.filter(count_udf()) if any(path_part in path for path in paths) else df
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", read_and_count)
        yield row_count


@contextmanager
def recorded_writes() -> Iterator[list[tuple[str, list[str]]]]:
    """Record the path and columns of every Parquet write."""
    writes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str, **options: object) -> None:
        writes.append((path, writer._df.columns))
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield writes


def create_metered_session(spark: SparkSession) -> SparkSession:
    """Create a session for ``count_shuffled_rows`` that won't auto-broadcast a few hundred keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1000)
    return session


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written.

    The DataFrame must belong to a session from ``create_metered_session``.
    """

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
