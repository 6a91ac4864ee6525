"""Spark session setup and concurrent job execution. The library works with any session."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    # Joins and writes rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# With narrow rows, this gives a hash table of 100 to 200 MB per task.
ROWS_PER_TASK = 1_000_000


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    settings = SESSION_DEFAULTS | (conf or {})
    builder = SparkSession.builder.appName("straphanger").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def get_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses every core, with at most ``ROWS_PER_TASK`` rows each."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def run_jobs_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle.

    Jobs inherit the caller's job group and scheduler pool. A failure is raised after all finish.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
