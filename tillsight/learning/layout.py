"""Partitioning of training data and limits on concurrent fits.

By default the task count depends only on the row count, so that a fit produces the same model on every cluster.
Set the session config ``spark.tillsight.trainingTasks`` to override it, for example with the number of cores.
"""

import math
from threading import Semaphore

from pyspark.sql import DataFrame, SparkSession

from tillsight.concurrency import MAX_CONCURRENT_JOBS
from tillsight.sources.workspace import checkpoint_df

TASKS_SETTING = "spark.tillsight.trainingTasks"
_MAX_ROWS_PER_TASK = 200_000
_CACHED_ROWS_PER_CORE = 1_000_000
_MAX_BINNED_ROWS_PER_TASK = 4_000_000


def tree_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for tree learners, whose passes have a high per-row cost."""
    return _task_count(spark, row_count, worth_a_task=5_000, small_fit_tasks=8)


def light_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for linear models and clustering, which make many passes with a low per-row cost."""
    return _task_count(spark, row_count, worth_a_task=40_000, small_fit_tasks=4)


def histogram_task_count(
    spark: SparkSession, row_count: int, worth_a_task: int = _MAX_ROWS_PER_TASK
) -> int:
    """Return the task count for passes over binned rows. They use no randomness, so it can scale with core count."""
    single_wave_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / worth_a_task)
    )
    return max(1, single_wave_tasks, math.ceil(row_count / _MAX_BINNED_ROWS_PER_TASK))


def repartition_deterministically(
    df: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Hash-partition ``df`` by its unique ``key``, sort within partitions and checkpoint the result.

    MLlib seeds its sampling per partition, so deterministic partitioning makes a fit reproducible regardless of the
    input file layout or the cluster, and rows are recovered unchanged after an executor is lost.
    """
    return checkpoint_df(df.repartition(num_partitions, key).sortWithinPartitions(key))


def make_fit_semaphore(spark: SparkSession, row_count: int) -> Semaphore:
    """Create a semaphore limiting concurrent fits. Each caches its own copy of the data, so large inputs get fewer."""
    max_copies = (
        spark.sparkContext.defaultParallelism
        * _CACHED_ROWS_PER_CORE
        // max(row_count, 1)
    )
    return Semaphore(min(max(max_copies, 1), MAX_CONCURRENT_JOBS))


def _task_count(
    spark: SparkSession, row_count: int, worth_a_task: int, small_fit_tasks: int
) -> int:
    """Choose a task count, keeping it low for small inputs because iterative fits incur task overhead on every pass."""
    if configured_tasks := spark.conf.get(TASKS_SETTING, None):
        return int(configured_tasks)
    min_tasks = min(small_fit_tasks, math.ceil(row_count / worth_a_task))
    return max(1, min_tasks, math.ceil(row_count / _MAX_ROWS_PER_TASK))
