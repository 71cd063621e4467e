"""Deduplicate order lines across batches, no matter how late a duplicate arrives.

Streaming state would have to hold every line ever seen on the executors, and `dropDuplicates` sends
all duplicates of a line to one task. The target table serves as the state instead. Duplicates share
an order timestamp, so the table is partitioned by it and a batch reads only the periods it touches.
"""

from collections import Counter
from collections.abc import Callable
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import digest
from ledgerline.functions.times import SECONDS_PER_DAY, parse_instant
from ledgerline.operators.normalize import row_hash
from ledgerline.plans.sizing import estimate_load, get_task_count
from ledgerline.sources.incremental import IncrementalTable
from ledgerline.sources.warehouse import Warehouse

LINE_KEY = "_line_key"
_PERIOD = "_period"
_PARTITION_ID = "_task"
_STORED = "_stored"
_COPY = "_copy"
# Parseable order timestamps span 585 years, giving at most 7,700 four-week periods.
_PERIOD_SECONDS = 28 * SECONDS_PER_DAY
# Approximate in-memory size of a keyed line, and the minimum line count that justifies a task.
_LINE_BYTES = 320
_MIN_LINES_PER_TASK = 10_000


def with_line_key(lines: DataFrame) -> DataFrame:
    """Add a deduplication key to normalised lines by hashing all their columns."""
    return lines.withColumn(LINE_KEY, digest(F.to_json(F.struct("*"))))


def distinct_lines_table(warehouse: Warehouse, name: str) -> IncrementalTable:
    """Return a period-partitioned target table for `append_new_lines`."""
    return warehouse.incremental(name, partition_by=_PERIOD, arranged=True)


def append_new_lines(
    table: IncrementalTable,
    lines: DataFrame,
    batch_id: int,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append distinct normalised lines not yet in the table, adding the key before `transform`.

    A single shuffle co-locates each line with its duplicates and its stored key, if any. It also
    leaves each task with only a few periods, so the output is ready to write.
    """
    if table.holds(batch_id):
        return
    spark = lines.sparkSession
    epoch_seconds = F.unix_seconds(parse_instant(F.col("order_ts")))
    period = F.coalesce(F.floor(epoch_seconds / _PERIOD_SECONDS), F.lit(0))
    period_counts, max_duplicates = _collect_line_stats(lines, period)
    if get_task_count(spark, max_duplicates * _LINE_BYTES) > 1:
        lines = _deduplicate_hot_keys(lines)
    incoming = with_line_key(lines).withColumn(_PERIOD, period)
    existing_keys = table.read(
        incoming.select(_PERIOD, "order_id", LINE_KEY).schema, set(period_counts)
    )
    period_counts += Counter(dict(existing_keys.groupBy(_PERIOD).count().collect()))

    min_tasks = min(
        spark.sparkContext.defaultParallelism,
        ceil(period_counts.total() / _MIN_LINES_PER_TASK),
    )
    num_tasks = max(
        min_tasks, get_task_count(spark, period_counts.total() * _LINE_BYTES)
    )
    combined = incoming.unionByName(
        existing_keys.withColumn(_STORED, F.lit(True)), allowMissingColumns=True
    )
    repartitioned = combined.withColumn(
        _PARTITION_ID, _balanced_partition_id(period_counts, num_tasks)
    ).repartitionById(num_tasks, _PARTITION_ID)
    # The key alone identifies a line, but sorting by order ID first produces smaller files.
    dedup_window = Window.partitionBy(
        _PERIOD, _PARTITION_ID, "order_id", LINE_KEY
    ).orderBy(F.desc(_STORED))
    deduplicated = repartitioned.withColumn(
        _COPY, F.row_number().over(dedup_window)
    ).filter(F.col(_COPY) == 1)
    table.merge(
        batch_id,
        transform(
            deduplicated.filter(F.isnull(_STORED)).drop(_PARTITION_ID, _STORED, _COPY)
        ),
    )


def _collect_line_stats(lines: DataFrame, period: Column) -> tuple[Counter[int], int]:
    """Run a job to collect line counts per period and an upper bound on occurrences of any line."""
    buckets = lines.groupBy(
        period.alias(_PERIOD), F.pmod(F.xxhash64("order_id", "order_ts"), 1024)
    )
    period_stats = (
        buckets.count().groupBy(_PERIOD).agg(F.sum("count"), F.max("count")).collect()
    )
    period_counts = Counter({period_id: count for period_id, count, _ in period_stats})
    return period_counts, max(
        (max_count for _, _, max_count in period_stats), default=0
    )


def _deduplicate_hot_keys(lines: DataFrame) -> DataFrame:
    """Deduplicate lines frequent enough to fill a task, using map-side aggregation."""
    hot_keys = estimate_load(lines, row_hash(lines)).heavy
    if not hot_keys:
        return lines
    is_hot_key = row_hash(lines).isin(hot_keys)
    return lines.filter(~is_hot_key).union(lines.filter(is_hot_key).distinct())


def _balanced_partition_id(period_counts: Counter[int], num_tasks: int) -> Column:
    """Assign lines to equal-sized range partitions by period, then by key hash within a period."""
    min_period = min(period_counts, default=0)
    max_period = max(period_counts, default=0)
    end_offsets = accumulate(
        period_counts[period] for period in range(min_period, max_period + 1)
    )
    bounds = F.expr(f"array(0L, {', '.join(f'{end}L' for end in end_offsets)})")
    index = (F.col(_PERIOD) - min_period).cast("int")
    start = F.get(bounds, index)
    end = F.get(bounds, index + 1)
    offset = start + F.pmod(F.xxhash64(LINE_KEY), end - start)
    return F.floor(offset * num_tasks / max(1, period_counts.total())).cast("int")
