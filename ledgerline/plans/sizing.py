"""Scale shuffle partition counts with the input size to keep the data per task bounded.

Adaptive query execution coalesces small partitions, but never splits those of an aggregate or sort.
"""

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.joins import estimate_row_bytes

TASK_BYTES_SETTING = "spark.ledgerline.taskBytes"
DEFAULT_TASK_BYTES = 64 * 1024 * 1024
# A task may process up to this multiple of its target size if that makes the shuffle cheaper.
_STRETCH = 4
# Above this partition count, Spark by default buffers a task's whole output in memory to sort it.
_SHUFFLE_BYPASS_MERGE_THRESHOLD = 200
# Approximate upper bound on the ratio of in-memory size to Parquet size for string data.
_MEMORY_EXPANSION_FACTOR = 32
_SAMPLED_BYTES_PER_TASK = 64 * 1024


class LoadEstimate(NamedTuple):
    """The required number of `tasks`, and the hot keys (`heavy`) that would each fill a task."""

    tasks: int
    heavy: list[int]


def get_task_count(spark: SparkSession, size_bytes: float) -> int:
    """Return the task count for `size_bytes` of in-memory data, or 1 if it fits in one task."""
    target_tasks = ceil(size_bytes / _get_task_bytes(spark))
    if target_tasks <= _STRETCH:
        return 1
    task_cap = max(_SHUFFLE_BYPASS_MERGE_THRESHOLD, ceil(target_tasks / _STRETCH))
    return max(min(target_tasks, task_cap), spark.sparkContext.defaultParallelism)


def estimate_load(df: DataFrame, key: Column | None = None) -> LoadEstimate:
    """Estimate the task count and hot keys from a sample grouped by an integer key.

    Triggers a Spark job unless the input is small. The number of hot keys never exceeds the total
    size divided by the target task size.
    """
    spark = df.sparkSession
    plan_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if plan_bytes * _MEMORY_EXPANSION_FACTOR <= _STRETCH * _get_task_bytes(spark):
        return LoadEstimate(1, [])
    fraction = min(1.0, _SAMPLED_BYTES_PER_TASK / _get_task_bytes(spark))
    key_sizes_df = (
        df.sample(fraction, seed=0)
        .groupBy((F.lit(None).cast("long") if key is None else key).alias("key"))
        .agg((F.sum(estimate_row_bytes(df)) / fraction).alias("size"))
    )
    hot_key = F.when(F.col("size") > _get_task_bytes(spark), F.col("key"))
    total_bytes, hot_keys = key_sizes_df.agg(
        F.sum("size"), F.collect_list(hot_key)
    ).first()
    return LoadEstimate(get_task_count(spark, total_bytes or 0), hot_keys)


def _get_task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
