"""Run independent Spark jobs concurrently so the cluster does not sit idle between stages."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_JOBS_SETTING = "spark.demandcast.maxParallelJobs"
_MAX_PARALLEL_JOBS = 8


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run jobs concurrently and return their results in order. They inherit the caller's job group and scheduler pool."""
    max_workers = int(
        spark.conf.get(MAX_PARALLEL_JOBS_SETTING, str(_MAX_PARALLEL_JOBS))
    )
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
