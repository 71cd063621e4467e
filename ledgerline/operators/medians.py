"""Exact medians of decimals for groups of any size.

Spark's `median` collects all distinct values of a group in one task's memory and returns a double.
This module counts values first, sums the counts into narrow buckets, and sorts only the one or two
buckets that contain a group's middle values.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.sharing import add_optimizer_barrier

# Buckets are 0.001 wide on a log scale, so 12 integer digits need fewer than 28,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1000


def compute_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Compute the `median` and value counts of a decimal column per group with non-null keys.

    `values` and `nulls` are the non-null and null counts. The two middle values are averaged and
    rounded half-up to the column's scale. Each row is counted `weight` times, once by default.
    """
    decimal_type = df.schema[value_col].dataType
    as_double = F.col(value_col).cast("double")
    counts = add_optimizer_barrier(
        df.dropna(subset=list(keys))
        .groupBy(*keys, value_col)
        .agg(F.sum(F.lit(1) if weight is None else weight).alias("_count"))
    ).withColumn(
        "_band",
        F.floor(
            F.signum(as_double) * F.log1p(F.abs(as_double)) * _BUCKETS_PER_LOG_UNIT
        ),
    )

    window = Window.partitionBy(*keys)
    running_window = window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidates = (
        _find_median_buckets(counts, keys)
        .join(counts, [*keys, "_band"], "left")
        .withColumn(
            "_through",
            F.min("_before").over(running_window)
            + F.sum("_count").over(running_window),
        )
    )
    middle = F.when(
        _contains_median(F.col("_through"), F.col("_count")), F.col(value_col)
    )
    median = F.round(
        (F.min(middle) + F.max(middle)) * Decimal("0.5"), decimal_type.scale
    )
    return candidates.groupBy(*keys).agg(
        median.cast(decimal_type).alias("median"),
        F.max("values").alias("values"),
        F.max("nulls").alias("nulls"),
    )


def _find_median_buckets(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the buckets with each group's middle values, or the null bucket if all are null."""
    window = Window.partitionBy(*keys).orderBy("_band")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = F.when(F.col("_band").isNotNull(), F.col("_cells")).otherwise(0)
    return (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_cells"))
        .withColumns(
            {
                "_through": F.sum(size).over(running_window),
                "values": F.sum(size).over(full_window),
                "nulls": F.sum(F.col("_cells") - size).over(full_window),
            }
        )
        .filter(_contains_median(F.col("_through"), size))
        .select(
            *keys,
            "_band",
            "values",
            "nulls",
            (F.col("_through") - size).alias("_before")
        )
    )


def _contains_median(end_rank: Column, size: Column) -> Column:
    """Return whether a run of `size` sorted values ending at `end_rank` includes a middle value."""
    return F.col("values").between(2 * (end_rank - size), 2 * end_rank)
