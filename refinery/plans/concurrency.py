"""Submitting independent Spark jobs together."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def in_parallel(spark: SparkSession, steps: Mapping[str, Callable[[], object]], workers: int = 4) -> dict[str, object]:
    """Run independent steps as concurrent Spark jobs and return their results.

    Small jobs leave most of a cluster idle; submitting independent ones
    together overlaps them. Each thread inherits the caller's job group, tags
    and properties, so cancelling the caller's jobs also stops these.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(steps)))) as pool:
        futures = {name: pool.submit(inheritable_thread_target(spark)(step)) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}
