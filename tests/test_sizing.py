"""Tests that task size stays bounded as the input grows. All lines are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.normalize import deduplicate_with_counts
from ledgerline.plans.sizing import TASK_BYTES_SETTING, get_task_count
from tests.support import count_rows_by_value


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure({TASK_BYTES_SETTING: 100_000})


@pytest.mark.parametrize("together", [None, "order_id"])
@pytest.mark.parametrize("size", [20_000, 80_000])
def test_deduplication_keeps_partition_size_bounded(spark, size, together):
    lines_df = spark.range(size, numPartitions=1).selectExpr(
        "if(id % 3 = 0, NULL, string(id DIV 4)) AS order_id", "string(id) AS sku"
    )
    deduplicated_df = deduplicate_with_counts(lines_df, together=together)
    rows_per_partition = count_rows_by_value(
        deduplicated_df.select(F.spark_partition_id())
    )
    assert (
        rows_per_partition.total() == size and max(rows_per_partition.values()) < 4000
    )


def test_distinct_rows_skip_map_side_aggregation(spark, capsys):
    deduplicate_with_counts(
        spark.range(50_000).selectExpr("string(id) AS sku")
    ).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan


@pytest.mark.parametrize("together", [None, "order_id"])
def test_skewed_duplicates_use_map_side_aggregation(spark, capsys, together):
    numbers_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, NULL, id DIV 2) AS number"
    )
    lines_df = numbers_df.selectExpr("string(number DIV 4) AS order_id", "number")
    deduplicated_df = deduplicate_with_counts(lines_df, together=together)
    assert count_rows_by_value(deduplicated_df) == Counter(
        (*row, count) for row, count in count_rows_by_value(lines_df).items()
    )
    deduplicated_df.explain()
    assert "partial_count" in capsys.readouterr().out.split("Exchange")[-1]


def test_task_count_has_no_upper_bound(spark):
    assert get_task_count(spark, 0) == 1
    assert all(
        10**exponent / get_task_count(spark, 10**exponent) <= 400_000
        for exponent in range(12)
    )
