"""Exact top-k inner-product search using columnar branch and bound.

See de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002), and Kuffo et al.,
"PDX: A Data Layout for Vector Similarity Search" (2025). Vectors are stored in dimension-major
order, and scores are accumulated one block of dimensions at a time. The contribution of the
remaining dimensions is bounded by the product of the two residual norms. Pairs whose upper bound is
below their query's k-th best score are pruned, and the rest are compacted before the next block.

Queries and candidates are both partitioned into blocks of bounded size, and each task searches one
candidate block for one query block. Nothing is broadcast or collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerline.functions.text import column_named
from ledgerline.llm import arrays
from ledgerline.llm.tasks import get_block_count, ship_library

_MAX_LONG = 2**63 - 1
_QUERIES_AT_ONCE = 128
_FIRST_CANDIDATES = 32
_CANDIDATES_AT_ONCE = 2048
# While more than this fraction of pairs remains, a dense matrix product beats sparse scoring.
_DENSE_SHARE = 0.05
# Fraction of the full norm added to every residual norm to absorb rounding errors.
_PRUNING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SearchRules:
    """Search settings: hits per query, dimensions per pruning step, and components per block."""

    k: int = 5
    dimensions_per_step: int = 8
    block_components: int = 1 << 21

    def __post_init__(self):
        if min(self.k, self.dimensions_per_step, self.block_components) < 1:
            raise ValueError("k and the sizes must be positive")


def quantize(vector: Column, scale: int) -> Column:
    """Return `floor(scale * x)` for each component, or null if any is null or non-finite."""
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(_is_finite_vector(vector), quantized)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    rules: SearchRules = SearchRules(),
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own: bool = True,
) -> DataFrame:
    """Return the top `k` candidates for each query by inner product.

    The output columns are `query_id`, a 1-based `rank`, the integer key, and `score`. Ties are
    broken by ascending key, and `skip_own` excludes candidates with the query's key. Integer
    vectors give exact long scores that saturate on overflow; other vectors give doubles.

    Rows with a null key, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Candidates are not deduplicated; queries are deduplicated by key,
    keeping the greatest vector. If there are fewer than `k` candidates, all are returned; if there
    are none, the result is empty. Other columns are ignored.
    """
    spark = candidates.sparkSession
    ship_library(spark)
    element_types = (
        df.schema[vector].dataType.elementType for df in (queries, candidates)
    )
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )

    def select_valid(df: DataFrame) -> DataFrame:
        vector_col = column_named(vector).cast(f"array<{dtype}>").alias("vector")
        df = df.select(column_named(key).cast("long").alias("id"), vector_col)
        return df.filter(F.isnotnull("id") & _is_finite_vector(F.col("vector")))

    def count_blocks(df: DataFrame) -> int:
        num_components = df.agg(F.sum(F.array_size(column_named(vector)) + 1)).first()[
            0
        ]
        return get_block_count(num_components or 0, rules.block_components)

    grid_rows = count_blocks(queries)
    grid_cols = max(
        count_blocks(candidates),
        get_block_count(spark.sparkContext.defaultParallelism, grid_rows),
    )
    unique_queries = (
        select_valid(queries).groupBy("id").agg(F.max("vector").alias("vector"))
    )
    tiles = _group_by_tile(
        unique_queries, "down", grid_rows, "across", grid_cols
    ).cogroup(
        _group_by_tile(select_valid(candidates), "across", grid_cols, "down", grid_rows)
    )
    hits = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, rules, skip_own),
        f"query_id long, id long, score {dtype}",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = hits.withColumn("rank", rank).filter(F.col("rank") <= rules.k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def _is_finite_vector(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def _group_by_tile(
    df: DataFrame, block_col: str, num_blocks: int, replica_col: str, replicas: int
):
    """Hash rows into blocks, replicate them for each block of the other side, and group by tile."""
    block_id = F.pmod(F.xxhash64("id", F.spark_partition_id()), F.lit(num_blocks)).cast(
        "int"
    )
    replica = F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
    return (
        df.withColumn(block_col, block_id)
        .withColumn(replica_col, replica)
        .groupBy("down", "across")
    )


class ColumnarVectors:
    """A batch of vectors in dimension-major layout, with their residual norms after each step."""

    def __init__(self, ids: np.ndarray, vectors: pa.ListArray, step_size: int):
        lengths = vectors.value_lengths().to_numpy()
        components = vectors.flatten().to_numpy()
        num_steps = get_block_count(int(lengths.max()), step_size)
        self.ids = ids
        self.exact = np.zeros((num_steps * step_size, len(ids)), components.dtype)
        self.exact[
            arrays.concat_ranges(0 * lengths, lengths), arrays.segment_ids(lengths)
        ] = components
        self.blocks = self.exact.astype(np.float64).reshape(
            num_steps, step_size, len(ids)
        )
        tail_norms = np.sqrt(
            np.cumsum(np.square(self.blocks).sum(axis=1)[::-1], axis=0)
        )[::-1]
        self.remaining = (
            np.pad(tail_norms[1:], ((0, 1), (0, 0)))
            + _PRUNING_TOLERANCE * tail_norms[0]
        )


def prune_candidate_pairs(
    queries: ColumnarVectors, candidates: ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prune pairs whose score cannot reach their query's threshold.

    Return the query indices, candidate indices and approximate scores of the remaining pairs.
    """
    steps = iter(range(min(len(queries.blocks), len(candidates.blocks))))
    scores = np.zeros((len(queries.ids), len(candidates.ids)))
    for step in steps:
        scores += queries.blocks[step].T @ candidates.blocks[step]
        upper_bounds = scores + np.outer(
            queries.remaining[step], candidates.remaining[step]
        )
        keep_mask = ~(upper_bounds < thresholds[:, None])
        if np.count_nonzero(keep_mask) < _DENSE_SHARE * keep_mask.size:
            break
    q_idx, c_idx = np.nonzero(keep_mask)
    scores = scores[keep_mask]
    for step in steps:
        scores += (
            queries.blocks[step][:, q_idx] * candidates.blocks[step][:, c_idx]
        ).sum(0)
        upper_bounds = (
            scores + queries.remaining[step][q_idx] * candidates.remaining[step][c_idx]
        )
        keep_mask = ~(upper_bounds < thresholds[q_idx])
        q_idx = q_idx[keep_mask]
        c_idx = c_idx[keep_mask]
        scores = scores[keep_mask]
    return q_idx, c_idx, scores


def _columnar_batches(
    table: pa.Table, initial_size: int, max_size: int, step_size: int
) -> Iterator[ColumnarVectors]:
    """Yield batches that double in size, bucketing vectors by length to limit padding."""
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks()
    length_buckets = np.frexp(vectors.value_lengths().to_numpy())[1]
    for bucket in np.unique(length_buckets):
        pending = np.flatnonzero(length_buckets == bucket)
        size = initial_size
        while len(pending):
            yield ColumnarVectors(
                ids[pending[:size]], vectors.take(pending[:size]), step_size
            )
            pending = pending[size:]
            size = min(2 * size, max_size)


def _exact_scores(
    left: np.ndarray, right: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Compute dot products in a fixed order. Integer wraparound is harmless if the total fits."""
    scores = np.cumsum(left[: len(right)] * right[: len(left)], axis=0)[-1]
    if scores.dtype.kind == "i":
        overflow_mask = np.abs(estimates) >= _MAX_LONG
        scores[overflow_mask] = np.where(
            estimates[overflow_mask] > 0, _MAX_LONG, -_MAX_LONG
        )
    return scores


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, rules: SearchRules, skip_own: bool
) -> pa.Table:
    step_size = rules.dimensions_per_step
    dtype = query_table.schema.field("vector").type.value_type.to_pandas_dtype()
    empty_hits = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype))
    batches = list(
        _columnar_batches(
            candidate_table, _FIRST_CANDIDATES, _CANDIDATES_AT_ONCE, step_size
        )
    )
    hits = [empty_hits]
    for queries in _columnar_batches(
        query_table, _QUERIES_AT_ONCE, _QUERIES_AT_ONCE, step_size
    ):
        top_hits = empty_hits
        thresholds = np.full(len(queries.ids), -np.inf)
        for candidates in batches:
            q_idx, c_idx, estimates = prune_candidate_pairs(
                queries, candidates, thresholds
            )
            scores = _exact_scores(
                queries.exact[:, q_idx], candidates.exact[:, c_idx], estimates
            )
            eligible = (queries.ids[q_idx] != candidates.ids[c_idx]) | (not skip_own)
            new_hits = (
                q_idx[eligible],
                candidates.ids[c_idx[eligible]],
                scores[eligible],
            )
            q_idx, ids, scores = map(np.concatenate, zip(top_hits, new_hits))
            order = np.lexsort((ids, -scores, q_idx))
            ranks = np.arange(len(order)) - np.searchsorted(q_idx[order], q_idx[order])
            top_idx = order[ranks < rules.k]
            kth_idx = order[ranks == rules.k - 1]
            top_hits = (q_idx[top_idx], ids[top_idx], scores[top_idx])
            thresholds[q_idx[kth_idx]] = scores[kth_idx]
        hits.append((queries.ids[top_hits[0]], *top_hits[1:]))
    return pa.table(list(map(np.concatenate, zip(*hits))), ["query_id", "id", "score"])
