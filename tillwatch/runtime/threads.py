"""Submit independent Spark jobs concurrently, so small jobs can use idle executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_PARALLELISM = 8


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    The threads inherit the caller's job group and scratch scope. On failure, pending calls are
    cancelled and the error is raised once the running calls have finished.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables with the same semantics as ``map_concurrently``."""
    return map_concurrently(spark, lambda func: func(), funcs)
