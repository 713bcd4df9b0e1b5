"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Argument = TypeVar("Argument")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Argument], Result],
    arguments: Iterable[Argument],
) -> list[Result]:
    """Apply ``action`` to each argument concurrently so small jobs don't leave the cluster idle.

    Results are returned in input order. Jobs inherit the caller's job group and tags. If any
    call fails, the first exception in input order is raised after all calls have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), argument)
            for argument in arguments
        ]
    return [future.result() for future in futures]
