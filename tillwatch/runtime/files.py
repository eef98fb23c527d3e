"""Small-file operations on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

import posixpath
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified Hadoop path for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its scheme."""
    return resolve(spark, path)[1].toString()


def uri_without_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI authority and absolute path, percent-encoded as Spark reports file names."""
    uri = resolve(spark, path)[1].toUri()
    return (uri.getRawAuthority() or "") + uri.getRawPath()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the path that sorts last among those matching a glob pattern, or None."""
    file_system, hadoop_path = resolve(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing a temporary file and renaming it.

    Raises:
        FileExistsError: the file already exists. It is not overwritten.
    """
    file_system, target_path = resolve(spark, path)
    _, temp_path = resolve(
        spark, posixpath.join(posixpath.dirname(path), f".{uuid4().hex}.draft")
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)
