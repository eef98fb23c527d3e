"""Helpers for running this package's NumPy and Arrow code on Spark executors."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.runtime import files
from tillwatch.runtime.scratch import create_scratch_dir

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``transform`` to the Arrow batches of each partition."""
    prepare_executors(df.sparkSession)
    return df.mapInArrow(transform, schema)


def prepare_executors(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship the library to the executors.

    Spark's default batch limit suits short rows. With long texts, each task would hold several
    copies of a 64 MB batch off-heap, so the limit is lowered unless the session already sets it.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship the library once per SparkContext, so executors do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    # A library imported from an archive has already been distributed with ``--py-files``.
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    scratch_dir = create_scratch_dir(spark, "code", lasting=True)
    path = posixpath.join(scratch_dir, f"{package_dir.name}-{uuid4().hex}.zip")
    files.create_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_library.add(sc)
