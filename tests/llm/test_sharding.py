"""Tests for exact shard sizes and hypergeometric sampling."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.sharding import (
    communication_matrix,
    hypergeometric,
    shuffle_into_shards,
)
from tests.support import count_rows_by_value, make_df


def chi_square(observed: Counter, expected: dict) -> float:
    return sum((observed[key] - mean) ** 2 / mean for key, mean in expected.items())


def test_shards_have_exact_sizes_contiguous_slots_and_uniformly_shuffled_rows(
    spark, as_if_large
):
    sharded_df = shuffle_into_shards(spark.range(0, 5000, numPartitions=5), 3, seed=7)
    rows = sorted(count_rows_by_value(sharded_df).elements())
    assert [row_id for row_id, _, _ in rows] == list(range(5000))
    slots = {
        (shard, slot)
        for shard, size in enumerate([1667, 1667, 1666])
        for slot in range(size)
    }
    assert {row[1:] for row in rows} == slots
    # Chi-square over 300 source/destination cells has mean 261 and standard deviation 23.
    observed = Counter(
        (row_id // 500, shard, slot * 10 // 1667) for row_id, shard, slot in rows
    )
    assert (
        170
        < chi_square(observed, dict.fromkeys(np.ndindex(10, 3, 10), 5000 / 300))
        < 360
    )
    assert sorted(count_rows_by_value(sharded_df)) == rows
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "ExistingRDD"))
    assert (
        len(re.findall("- Exchange .*run#", plan.split("== Initial Plan ==")[0])) == 1
    )


def test_seed_determines_shuffle_order(spark):
    df = spark.range(0, 50, numPartitions=2)
    baseline, same_seed, other_seed = (
        count_rows_by_value(shuffle_into_shards(df, 2, seed)) for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed


@pytest.mark.parametrize("good, bad, draws", [(5, 7, 4), (300, 900, 400), (9, 2, 10)])
def test_samples_follow_hypergeometric_distribution(spark, good, bad, draws):
    param_cols = (F.lit(value).cast("long") for value in (good, bad, draws))
    samples_df = spark.range(4000).select(hypergeometric(*param_cols, F.col("id")))
    observed = Counter(
        {
            count: frequency
            for (count,), frequency in count_rows_by_value(samples_df).items()
        }
    )
    combinations = {
        k: math.comb(good, k) * math.comb(bad, draws - k) for k in range(draws + 1)
    }
    expected = {
        k: 4000 * count / math.comb(good + bad, draws)
        for k, count in combinations.items()
    }
    frequent_bins = {k: mean for k, mean in expected.items() if mean > 5}
    assert all(combinations[k] for k in observed)
    assert chi_square(observed, frequent_bins) < len(frequent_bins) + 5 * math.sqrt(
        2 * len(frequent_bins)
    )


def test_communication_matrix_has_requested_row_and_column_sums(spark):
    source_sizes = [0, 10**9, *range(1, 140)]
    target_sizes = [10**9 - 1, 0, 1, sum(range(140))]
    counts_by_source = dict(
        communication_matrix(spark, source_sizes, target_sizes, seed=3).collect()
    )
    matrix = np.array(
        [counts_by_source[source] for source in range(len(counts_by_source))]
    )
    assert matrix.min() == 0
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        source_sizes,
        target_sizes,
    )


def test_preserves_edge_case_rows_and_replaces_conflicting_columns(spark):
    rows = [(None, None, None), ("", 1, 1), ("", 1, 1), ("long " * 500_000, 2, 2)]
    df = make_df(spark, rows, "source string, `a.b` long, Shard long")
    sharded_df = shuffle_into_shards(df, 8)
    assert sharded_df.columns == ["source", "a.b", "shard", "slot"]
    assert count_rows_by_value(sharded_df, "source", "`a.b`") == Counter(
        row[:2] for row in rows
    )
    assert count_rows_by_value(sharded_df, "shard", "slot") == {
        (shard, 0): 1 for shard in range(4)
    }
    assert shuffle_into_shards(df.limit(0), 8).isEmpty()
