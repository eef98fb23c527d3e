"""Shared streaming helpers for reading file sources and processing micro-batches.

No job uses a watermark, because late rows must never be dropped. Per-payment or per-message state
would therefore grow unbounded in Spark's state store, so it is kept in stored tables instead.
Every write is either idempotent or committed with its batch ID.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillwatch.runtime import files
from tillwatch.runtime.scratch import scratch_scope
from tillwatch.schema import TableSpec


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader with an optional limit on new files per micro-batch."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession, path: str, table: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files, or a single Parquet file, as a stream.

    Raises:
        FileNotFoundError: ``path`` does not exist, so the stream would never produce rows.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    # Spark can stream a single file only if its path is a glob pattern.
    parent, name = posixpath.split(path.rstrip("/"))
    glob_pattern = posixpath.join(parent, f"{{{name}}}")
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(table.schema)
        .parquet(glob_pattern)
    )


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store_location: str,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or changed rows and ID to ``process_batch``.

    The checkpoint is kept inside the output store, so the two stay together.

    Args:
        interval: processing-time trigger interval, such as "1 minute". If omitted, the query
            processes all available data and then stops.
    """

    def process_batch_in_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch_in_scope)
        .outputMode("update")
        .option("checkpointLocation", posixpath.join(store_location, "_progress", name))
        .trigger(**trigger)
        .start()
    )
