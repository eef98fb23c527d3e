"""Scratch directories on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwatch.runtime import files
from tillwatch.runtime.session import shared_folder

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def create_scratch_dir(spark: SparkSession, purpose: str, lasting: bool = False) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    The folder is removed when the enclosing ``scratch_scope`` ends, or else when the application
    does. Its name is random, so it never holds anything but this run's own files.

    Args:
        lasting: keep the folder until the application ends, even inside a scope.
    """
    scratch_dir = posixpath.join(
        shared_folder(spark), f"tillwatch-{purpose}-{uuid4().hex}"
    )
    file_system, hadoop_path = files.resolve(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    scoped_dirs = _scoped_scratch_dirs.get()
    if scoped_dirs is None or lasting:
        file_system.deleteOnExit(hadoop_path)
    else:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in long runs."""
    scoped_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            file_system, hadoop_path = files.resolve(spark, scratch_dir)
            file_system.delete(hadoop_path, True)


def materialise(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage like ``checkpoint()``. It also enables column pruning in later scans
    and gives Spark the table's actual size for join planning.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, purpose)
    rows.write.mode("append").parquet(scratch_dir, compression=compression)
    return spark.read.schema(rows.schema).parquet(scratch_dir)
