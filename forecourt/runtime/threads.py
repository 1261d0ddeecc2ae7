"""Submit independent Spark jobs concurrently so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")


def try_map_concurrently(
    spark: SparkSession, func: Callable[[Name], Result], names: Iterable[Name]
) -> dict[Name, Future[Result]]:
    """Apply `func` to each name concurrently and return completed futures, including failures."""
    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), name
            )
            for name in names
        }


def map_concurrently(
    spark: SparkSession, func: Callable[[Name], Result], names: Iterable[Name]
) -> dict[Name, Result]:
    """Apply `func` to each name concurrently and return the results, or raise the first error."""
    return {
        name: future.result()
        for name, future in try_map_concurrently(spark, func, names).items()
    }


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return results in order, or raise the first error."""
    return list(map_concurrently(spark, lambda step: step(), steps).values())
