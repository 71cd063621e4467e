"""Skew-tolerant running totals, ranks and as-of joins.

A plain window sorts all rows of a key in a single task. Here the rows are split into range buckets
and sorted only within each bucket. A second window over the per-bucket aggregates propagates the
result across buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.joins import join_lookup, join_with_size_estimate
from ledgerline.plans.scratch import materialize
from ledgerline.schemas import INT

RANGE_BUCKET = "_band"


def assign_range_buckets(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a `RANGE_BUCKET` column that splits the rows into ordered buckets of similar size.

    Buckets are Spark range partitions. Their boundaries are sampled, so the result is materialized
    to fix the assignment before any aggregation. The input partition id acts as a salt, which
    spreads even heavily repeated sort keys over several buckets.
    """
    salted_df = df.withColumn(RANGE_BUCKET, F.spark_partition_id())
    bucketed_df = salted_df.repartitionByRange(*order_by, RANGE_BUCKET).withColumn(
        RANGE_BUCKET, F.spark_partition_id()
    )
    return materialize(bucketed_df, "bands")


def with_preceding_aggregates(
    bucketed_df: DataFrame,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add sums and maxima over the preceding rows of each non-null key.

    On a key's first row, sums are 0 and maxima are null. The input needs a `RANGE_BUCKET` column
    that is non-decreasing in `order_by` order. To get the previous row's value, take the maximum
    of a struct that starts with the sort columns.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregations = {name: (F.sum, value) for name, value in sums.items()}
    aggregations |= {name: (F.max, value) for name, value in maxima.items()}
    preceding_frame = (Window.unboundedPreceding, -1)
    cross_bucket_window = (
        Window.partitionBy(*keys).orderBy(RANGE_BUCKET).rowsBetween(*preceding_frame)
    )
    in_bucket_window = (
        Window.partitionBy(*keys, RANGE_BUCKET)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )

    prefix_aggs_df = bucketed_df.groupBy(*keys, RANGE_BUCKET).agg(
        *(
            agg_fn(agg_fn(value)).over(cross_bucket_window).alias(name)
            for name, (agg_fn, value) in aggregations.items()
        )
    )
    result_cols = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(value).over(in_bucket_window))
        for name, value in sums.items()
    }
    result_cols |= {
        name: F.greatest(name, F.max(value).over(in_bucket_window))
        for name, value in maxima.items()
    }
    prefix_aggs_df = prefix_aggs_df.dropna("all", subset=list(aggregations))
    return _join_buckets(bucketed_df, prefix_aggs_df, keys).withColumns(result_cols)


def _join_buckets(
    bucketed_df: DataFrame, prefix_aggs_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to the aggregates of the preceding buckets.

    Integer buckets of a global ordering are assigned to partitions round-robin by id, because hash
    collisions would put several buckets in the same task.
    """
    if keys or bucketed_df.schema[RANGE_BUCKET].dataType != INT:
        return join_lookup(bucketed_df, prefix_aggs_df, [*keys, RANGE_BUCKET])
    num_partitions = int(
        bucketed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left_df, right_df = (
        df.repartitionById(num_partitions, F.col(RANGE_BUCKET))
        for df in (bucketed_df, prefix_aggs_df)
    )
    return left_df.join(right_df, RANGE_BUCKET, "left")


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add global running totals that include the current row. Summing 1 gives the rank.

    An existing `RANGE_BUCKET` column, such as the index of a sorted file, is reused.
    """
    bucketed_df = (
        df if RANGE_BUCKET in df.columns else assign_range_buckets(df, order_by)
    )
    inclusive_totals = {
        name: F.col(name) + F.zeroifnull(value) for name, value in totals.items()
    }
    return (
        with_preceding_aggregates(bucketed_df, order_by, sums=totals)
        .withColumns(inclusive_totals)
        .drop(RANGE_BUCKET)
    )


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    Unmatched rows get nulls. Ties on time go to the right row with the greatest remaining columns.
    The left rows are unioned with the right rows that share their keys and sorted by key and time,
    so each left row's match is the last preceding right row. This avoids join fan-out, regardless
    of how many rows a key has.
    """
    value_cols = [
        right_time,
        *(name for name in right_df.columns if name not in (*join_keys, right_time)),
    ]
    filtered_right_df = join_with_size_estimate(
        right_df, left_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    candidates_df = filtered_right_df.dropna(subset=[right_time]).select(
        *join_keys,
        F.col(right_time).alias(left_time),
        F.struct(*value_cols).alias("_values"),
    )
    order_by = [*join_keys, left_time, F.asc_nulls_last("_values")]
    bucketed_df = assign_range_buckets(
        left_df.unionByName(candidates_df, allowMissingColumns=True), order_by
    )

    key = F.struct(*join_keys)
    candidate = F.when(F.isnotnull("_values"), F.struct(key.alias("key"), "_values"))
    latest = F.col("_latest")
    return (
        with_preceding_aggregates(bucketed_df, order_by, maxima={"_latest": candidate})
        .filter(F.isnull("_values"))
        .withColumn("_match", F.when(latest["key"] == key, latest["_values"]))
        .select(*left_df.columns, "_match.*")
    )
