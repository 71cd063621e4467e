"""Split a stored table into batches to backfill its history through an incremental job."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_range_batches(
    df: DataFrame, key: Column, num_batches: int
) -> dict[str, DataFrame]:
    """Split rows into ranges at quantiles of a non-null integer key, named by their bounds."""
    fractions = [i / num_batches for i in range(num_batches)]
    quantiles_expr = F.percentile_approx(key, fractions)
    min_key, quantiles, max_key = df.agg(F.min(key), quantiles_expr, F.max(key)).first()
    if min_key is None:
        return {}
    bounds = sorted({min_key - 1, *quantiles[1:], max_key})
    ranges = [(prev_high + 1, high) for prev_high, high in pairwise(bounds)]
    return {
        f"{low}_to_{high}": df.filter(key.between(low, high)) for low, high in ranges
    }


def split_into_hash_batches(df: DataFrame, num_batches: int) -> dict[str, DataFrame]:
    """Split rows into exactly `num_batches` batches by hashing all columns."""
    bucket = F.pmod(F.xxhash64("*"), F.lit(num_batches))
    return {
        f"{i + 1}_of_{num_batches}": df.filter(bucket == i) for i in range(num_batches)
    }
