"""Helpers for submitting independent Spark jobs concurrently, so that one job can use task slots another leaves idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``work`` to every item in threads that inherit the caller's job group and scratch scope.

    Results are returned in input order. All items are attempted even if one fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrapping once per item gives each thread its own copy of the job properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def once_per_item(work: Callable[[Item], Result]) -> Callable[[Item], Result]:
    """Memoize ``work`` with a lock per item, so concurrent calls for the same item wait instead of recomputing it."""
    cached_func, locks = cache(work), {}

    def get_or_compute(item: Item) -> Result:
        with locks.setdefault(item, Lock()):
            return cached_func(item)

    return get_or_compute
