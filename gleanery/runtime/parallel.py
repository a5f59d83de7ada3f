"""Concurrent job execution and partition sizing to improve cluster utilization."""

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, NamedTuple, TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from gleanery.functions.hashing import row_hash
from gleanery.runtime.frames import estimate_size_bytes

MAX_CONCURRENT_JOBS = 12
# Never fit a model on a single partition.
MIN_TASKS = 2
MIN_BYTES_PER_TASK = 128 * 2**10
DRAW, TASK = "_draw", "_task"

Item = TypeVar("Item")
Result = TypeVar("Result")

_n_concurrent_jobs: ContextVar[int] = ContextVar("jobs that share the cores", default=1)


def available_cores(spark: SparkSession) -> int:
    """Return the caller's share of the cores, given the number of concurrent jobs."""
    return max(1, spark.sparkContext.defaultParallelism // _n_concurrent_jobs.get())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before adaptive query execution coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_partition_count(n_rows: int, min_rows: int, max_rows: int) -> int:
    """Compute a partition count from the row count alone, so seeded fits are reproducible.

    Partition count and size grow at the same rate from ``min_rows`` rows per partition, until the
    size reaches ``max_rows``.
    """
    return max(MIN_TASKS, math.isqrt(n_rows // min_rows), math.ceil(n_rows / max_rows))


def repartition_if_small(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique ``key`` if it would leave over half of the cores idle.

    Spark's minimum file split size is 4 MB, which for compressed text is a lot for one task to
    parse. An input that is large enough to occupy the cores is not shuffled.
    """
    n_tasks = min(
        available_cores(scan.sparkSession),
        estimate_size_bytes(scan) // MIN_BYTES_PER_TASK,
    )
    if n_tasks > 2 and n_tasks > 2 * scan.rdd.getNumPartitions():
        return scan.repartition(n_tasks, key)
    return scan


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Sequence[Item],
    tasks_per_job: int = 1,
) -> list[Result]:
    """Run ``job`` on each item concurrently and return the results in input order.

    Intended for independent Spark jobs, such as the fits of a hyperparameter search. Jobs run
    sequentially if ``tasks_per_job`` is at least twice the cluster's parallelism, because running
    them together would only cause memory contention.
    """
    target_concurrency = math.ceil(
        2 * spark.sparkContext.defaultParallelism / tasks_per_job
    )
    n_workers = max(1, min(len(items), target_concurrency, MAX_CONCURRENT_JOBS))
    total_concurrency = _n_concurrent_jobs.get() * n_workers

    def run_job(item: Item) -> Result:
        _n_concurrent_jobs.set(total_concurrency)
        return job(item)

    with ThreadPoolExecutor(n_workers) as pool:
        # Each wrapper holds one copy of the caller's job properties, which threads must not share.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_job), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)


class CachedRows(NamedTuple):
    """A DataFrame cached for model fitting, and its partition count."""

    rows: DataFrame
    n_tasks: int


def repartition_evenly(
    rows: DataFrame, n_tasks: int, *columns: Column | str
) -> DataFrame:
    """Repartition ``columns`` evenly, adding a row hash (``DRAW``) and partition id (``TASK``).

    Both are derived from the whole row, including its id, so they are independent of the input
    partitioning and many rows with identical features don't cause skew.
    """
    hashed = rows.select(*columns, row_hash(rows).alias(DRAW))
    with_partition_id = hashed.withColumn(TASK, pmod(DRAW, lit(n_tasks)).cast("int"))
    return with_partition_id.repartitionById(n_tasks, TASK)


@contextmanager
def cached_for_fitting(rows: DataFrame, n_tasks: int) -> Iterator[CachedRows]:
    """Persist ``rows`` in memory or on disk for one or more model fits, and unpersist on exit.

    The cache is serialized, and therefore compressed, to leave memory for the fits' own copies.
    """
    cached = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield CachedRows(cached, n_tasks)
    finally:
        cached.unpersist()
