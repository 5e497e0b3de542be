"""Tests for recomputation after executor loss and failure isolation between concurrent tasks."""

import time

import pytest

from tests.support import assert_same_rows
from tillsight.concurrency import map_concurrently, once_per_item
from tillsight.plans.order_summaries import order_statistics
from tillsight.plans.order_value import order_value_tree
from tillsight.plans.recommendations import product_audiences


def simulate_executor_loss(spark):
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("job", [order_statistics, order_value_tree, product_audiences])
def test_result_is_unchanged_after_executor_loss(spark, odd_dir, job):
    result_df = job(spark, odd_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.toArrow(), expected)


def test_task_failure_does_not_cancel_concurrent_tasks(spark):
    completed = []

    def task(divisor):
        completed.append(10 // divisor)

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, task, [0, 1, 2])
    assert sorted(completed) == [5, 10]


def test_once_per_item_deduplicates_concurrent_calls(spark):
    calls = []

    @once_per_item
    def task(item):
        calls.append(item)
        time.sleep(0.2)
        return item.upper()

    assert map_concurrently(spark, task, "abab") == list("ABAB")
    assert sorted(calls) == ["a", "b"]
