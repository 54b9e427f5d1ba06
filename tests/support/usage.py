"""Measure the resource usage of Spark jobs using stage metrics from the status store."""

from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import functions as F


def _iter_stages(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    any_status = spark._jvm.java.util.ArrayList()
    stages = context.statusStore().stageList(
        any_status, False, False, quantiles, any_status
    )
    stages_newest_first = stages.iterator()
    while stages_newest_first.hasNext():
        yield stages_newest_first.next()


@contextmanager
def measured(spark):
    """Yield metrics for the Spark jobs run inside the block, populated on exit.

    All values are in bytes: `shuffled` is the total shuffle write, `to_driver` is the total result
    size, and `task_memory` is the highest per-stage mean of peak execution memory per task.
    """
    last_stage_id = next((stage.stageId() for stage in _iter_stages(spark)), -1)
    metrics = SimpleNamespace(shuffled=0, to_driver=0, task_memory=0)
    yield metrics
    for stage in _iter_stages(spark):
        if stage.stageId() <= last_stage_id:
            break
        metrics.shuffled += stage.shuffleWriteBytes()
        metrics.to_driver += stage.resultSize()
        mean_task_memory = stage.peakExecutionMemory() / max(
            stage.numCompleteTasks(), 1
        )
        metrics.task_memory = max(metrics.task_memory, mean_task_memory)


def count_rows_per_partition(df):
    """Return the row count of each non-empty partition."""
    arrow_table = df.withColumn("task", F.spark_partition_id()).toArrow()
    return arrow_table["task"].value_counts().field("counts").to_pylist()
