"""Run independent Spark jobs concurrently, so that one can use the cores another leaves idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENCY = 8


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a function to all items concurrently and return the results in input order.

    Each call inherits the caller's job group, tags and scratch scope. All calls finish before an error is raised,
    so none is still writing when the caller retries.
    """
    with ThreadPoolExecutor(MAX_CONCURRENCY) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument functions concurrently, with the same guarantees as :func:`parallel_map`."""
    return parallel_map(spark, lambda func: func(), funcs)
