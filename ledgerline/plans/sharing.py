"""Helpers for reusing computation across plan branches and running actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def add_optimizer_barrier(rows: DataFrame) -> DataFrame:
    """Add a no-op that blocks predicate pushdown, column pruning and partitioning propagation.

    Without it, the optimizer specializes the upstream plan for each consumer: it inlines expensive
    parsing into every filter and gives each branch its own shuffle. With the barrier, values are
    computed once and branches reuse the last shuffle.
    """
    return rows.selectExpr("inline(array(struct(*)))")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave executors idle.

    Returns the results in order. If an action fails, its error is raised after the others finish.

    Actions may share stored tables, but not a caller-supplied DataFrame: the optimizer itself
    evaluates expressions over in-memory rows, and loses rows if two threads do so at once.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
