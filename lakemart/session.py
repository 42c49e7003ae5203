"""Spark session configuration and concurrent execution of independent jobs."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 12

_defaults_in_use: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources are configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("lakemart")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults to unset config keys until the last thread using them exits the context."""
    with _defaults_lock:
        applied_keys = [
            key
            for key in defaults
            if _defaults_in_use[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _defaults_in_use[spark, key] += 1
            spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _defaults_in_use[spark, key] -= 1
                if not _defaults_in_use[spark, key]:
                    spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def default_task_count(spark: SparkSession) -> int:
    """Return one task per core, or at least Spark's default 200 on a cluster, as it may scale up."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, 200)


def parallelism_defaults(spark: SparkSession) -> dict[str, str]:
    """Return parallelism settings for work that adaptive query execution does not tune.

    This covers file listing, which would otherwise use one task per directory, and shuffles whose
    partitions are retained in a cache or in streaming state.
    """
    num_tasks = str(default_task_count(spark))
    return {
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks,
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    }


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run ``job`` on the inputs concurrently, so small jobs use task slots large ones leave idle.

    Jobs inherit the caller's job group and scheduler pool. All jobs finish before the first
    failure is raised, so none is left writing in the background.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in inputs
        ]
    return [future.result() for future in futures]
