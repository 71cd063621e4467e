"""Join a large, possibly skewed DataFrame to a lookup table with one row per key.

A lookup is broadcast only if its size has a known upper bound within the broadcast limit. Otherwise
it is shuffled, and adaptive query execution (AQE) splits the skewed partitions. AQE skips this when
the next step could reuse the join's partitioning, so add an optimizer barrier before grouping the
result by the join keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import column_named
from ledgerline.plans.scratch import materialize
from ledgerline.plans.sharing import add_optimizer_barrier
from ledgerline.schemas import TEXT

BROADCAST_LIMIT_SETTING = "spark.ledgerline.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
BYTES_PER_CELL = 16


def can_broadcast(spark: SparkSession, max_bytes: int | None) -> bool:
    """Return whether `max_bytes` is known and within the session's broadcast limit."""
    limit = int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))
    return max_bytes is not None and max_bytes <= limit


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    max_bytes: int | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join `df` to a lookup, keeping its column order and appending the lookup's values.

    `max_bytes` is an upper bound on the lookup's size. With `null_safe`, null keys match.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    lookup_df = lookup_df.withColumnsRenamed(aliases)
    # AQE handles skew only if both sides read directly from a shuffle, which the barrier ensures.
    right_df = (
        F.broadcast(lookup_df)
        if can_broadcast(df.sparkSession, max_bytes)
        else add_optimizer_barrier(lookup_df)
    )

    def build_join_condition(key: str) -> Column:
        left_key = F.col(key)
        right_key = F.col(aliases[key])
        return left_key.eqNullSafe(right_key) if null_safe else left_key == right_key

    return df.join(
        right_df, [build_join_condition(key) for key in join_keys], how
    ).drop(*aliases.values())


def join_with_size_estimate(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Materialize and size the lookup before joining, to avoid a shuffle if it can be broadcast."""
    materialized_df = materialize(lookup_df, "lookup")
    return join_lookup(
        df,
        materialized_df,
        join_keys,
        how,
        max_bytes=estimate_size_bytes(materialized_df),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame with a flat schema. Triggers a Spark job."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression estimating each row's in-memory size. Assumes a flat schema."""
    row_bytes = F.lit(BYTES_PER_CELL * len(df.columns)).cast("long")
    for field in df.schema:
        if field.dataType == TEXT:
            row_bytes += F.zeroifnull(F.octet_length(column_named(field.name)))
    return row_bytes
