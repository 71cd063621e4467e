"""Tests comparing exact top-k search with brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.search import (
    ColumnarVectors,
    SearchRules,
    quantize,
    prune_candidate_pairs,
    top_k,
)
from tests.support import count_rows_by_value, make_df

INTEGER_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, candidates, k) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_hits = sorted(hit for hit in scored if hit[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_hits, 1)
        ]
    return sorted(results)


def test_top_k_matches_brute_force_with_many_blocks_ties_and_ragged_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.integers(-9, 10, 20).tolist() for _ in range(400)]
    vectors += [vectors[0]] * 200 + [[], [5], [0] * 20, [3] * 300, [-(2**25)] * 20]
    rows = list(enumerate(vectors))
    queries = rows[::25] + rows[-4:]
    rules = SearchRules(k=4, dimensions_per_step=3, block_components=600)
    result_df = top_k(
        make_df(spark, queries, INTEGER_EMBEDDING_SCHEMA),
        make_df(spark, rows, INTEGER_EMBEDDING_SCHEMA),
        rules,
    )
    assert sorted(count_rows_by_value(result_df).elements()) == brute_force_top_k(
        queries, rows, 4
    )


def test_pruning_keeps_exactly_the_pairs_that_meet_the_threshold():
    vectors = np.random.default_rng(2).integers(-100, 100, (2000, 64))
    queries = ColumnarVectors(np.arange(10), pa.array(vectors[:10].tolist()), 8)
    candidates = ColumnarVectors(np.arange(2000), pa.array(vectors.tolist()), 8)
    scores = vectors[:10] @ vectors.T
    thresholds = np.sort(scores)[:, -5].astype(float)
    query_idx, candidate_idx, _ = prune_candidate_pairs(queries, candidates, thresholds)
    assert set(zip(query_idx, candidate_idx)) == set(
        zip(*np.nonzero(scores >= thresholds[:, None]))
    )


def test_ignores_invalid_rows_and_conflicting_columns(spark):
    vectors = [
        [0.5, -0.001],
        [1.0, 1.0],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector) for vec_id, vector in enumerate(vectors)] + [
        (None, [9.0, 9.0])
    ]
    df = make_df(spark, rows + [rows[1]], "vec_id long, embedding array<float>")
    df = df.withColumns(
        {"embedding": quantize(F.col("embedding"), 256), "score": F.lit("x")}
    )
    assert count_rows_by_value(top_k(df, df)) == {
        (0, 1, 1, 32512): 1,
        (0, 2, 1, 32512): 1,
        (1, 1, 0, 32512): 1,
    }
    assert top_k(df, df.limit(0)).isEmpty() and top_k(df.limit(0), df).isEmpty()


def test_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(spark):
    large = 2**30 + 1
    queries_df = make_df(spark, [(0, [large, 1])], INTEGER_EMBEDDING_SCHEMA)
    candidates_df = make_df(
        spark,
        [(1, [large, 0]), (2, [large, 1]), (3, [2**60, 0])],
        INTEGER_EMBEDDING_SCHEMA,
    )
    expected = {(1, 3, 2**63 - 1), (2, 2, large * large + 1), (3, 1, large * large)}
    assert (
        set(
            count_rows_by_value(
                top_k(queries_df, candidates_df), "rank", "vec_id", "score"
            )
        )
        == expected
    )


def test_float_vectors_return_double_scores_with_self_matches_enabled(spark):
    df = make_df(
        spark,
        [(1, [0.5, 0.25]), (2, [0.25, 0.0])],
        "vec_id long, embedding array<float>",
    )
    result_df = top_k(df, df, SearchRules(k=1), skip_own=False)
    assert set(count_rows_by_value(result_df)) == {(1, 1, 1, 0.3125), (2, 1, 1, 0.125)}


def test_rejects_invalid_search_rules():
    with pytest.raises(ValueError):
        SearchRules(k=0)
