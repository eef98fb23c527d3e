"""Spark session setup for the jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from statistics import median_low
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_OPTIONS = {
    "spark.ui.enabled": "false",
    # Only codes and ids are upper- or lower-cased, and loading ICU takes seconds in every JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile methods larger than this, so have Spark avoid them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep streaming state on disk so it does not have to fit in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The jobs have many stages, and streaming queries rerun theirs in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "tillwatch",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to the cluster configuration."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, used for intermediate results.

    If none is configured, a local session falls back to a temporary directory that is deleted
    when the process exits.

    Raises:
        RuntimeError: the session runs on a cluster and has no checkpoint directory configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, so MLlib can truncate long lineages."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return the estimated total storage memory of the running executors."""
    memory_status = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    )
    capacities = [memory_status.apply(i)._1() for i in range(memory_status.size())]
    # The driver is listed too, but only runs tasks in local mode.
    return median_low(capacities) * max(len(capacities) - 1, 1)


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="tillwatch-", ignore_cleanup_errors=True)
