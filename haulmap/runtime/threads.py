"""Run independent Spark jobs concurrently, so that one job's small stages don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run ``jobs`` in threads and return their results in order. All jobs finish before the first error is raised."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
