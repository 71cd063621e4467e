"""Sigma clipping: iteratively remove each group's outliers until none are left.

Clipping only removes values from the tails, so each pass summarises a group in one row of bounded
size: an array of its lowest and highest distinct values, and the moments of the core between them.
Iterations then run within that row until the group converges or a clipping bound reaches the core.
Only the values of unconverged groups are carried into the next pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.joins import join_lookup
from ledgerline.plans.scratch import materialize, release_materialized
from ledgerline.plans.sharing import add_optimizer_barrier

# For limits up to 1,000, Spark applies the window group limit within each task before the shuffle.
VALUES_PER_TAIL = 500


@dataclass(frozen=True)
class ClipRule:
    """Outlier threshold: more than `sigmas` standard deviations plus `slack` from the mean."""

    sigmas: float = 3.0
    slack: float = 0.0001


THREE_SIGMAS = ClipRule()


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rule: ClipRule = THREE_SIGMAS,
    values_per_tail: int = VALUES_PER_TAIL,
) -> DataFrame:
    """Apply sigma clipping to each group with non-null keys.

    `kept` and `removed` are row counts; `low`, `high` and `mean` describe the retained values.
    """
    grouped = df.dropna(subset=[*keys, value_col]).groupBy(
        *keys, F.col(value_col).alias("value")
    )
    counts = active = materialize(grouped.agg(F.count("*").alias("weight")), "values")
    converged, moments = [], F.col("sums")
    while active is not None:
        states = materialize(
            _clip_tails(_summarize_groups(active, keys, values_per_tail), rule),
            "clipping",
        )
        converged.append(states.filter("core_is_inside"))
        unconverged = states.filter("NOT core_is_inside")
        previous = active
        active = None
        if not unconverged.isEmpty():
            inliers = join_lookup(previous, unconverged, keys, "inner").filter(
                "value BETWEEN low AND high"
            )
            inliers = inliers.filter(_is_within_bounds(F.col("value"), moments, rule))
            active = materialize(inliers.select(counts.columns), "values")
        if previous is not counts:
            release_materialized(previous)

    group_sizes = counts.groupBy(*keys).agg(F.sum("weight").alias("rows"))
    return join_lookup(reduce(DataFrame.union, converged), group_sizes, keys).select(
        *keys,
        moments["count"].alias("kept"),
        (F.col("rows") - moments["count"]).alias("removed"),
        "low",
        "high",
        (moments["origin"] + moments["first"] / moments["count"]).alias("mean"),
    )


def _summarize_groups(
    counts: DataFrame, keys: Sequence[str], values_per_tail: int
) -> DataFrame:
    """Return each group's `tails`, plus `core` moments and `core_ends` for any values between."""

    def select_tail(order: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
        return counts.withColumn("rank", rank).filter(F.col("rank") <= values_per_tail)

    grouped = (
        select_tail(F.asc("value")).union(select_tail(F.desc("value"))).groupBy(*keys)
    )
    tails = add_optimizer_barrier(
        grouped.agg(
            F.sort_array(F.collect_set(F.struct("value", "weight"))).alias("tails")
        )
    )
    core_bounds = tails.filter(F.size("tails") == 2 * values_per_tail).select(
        *keys,
        F.get("tails.value", values_per_tail - 1).alias("origin"),
        F.get("tails.value", values_per_tail).alias("beyond"),
    )
    core_values = join_lookup(counts, core_bounds, keys, "inner").filter(
        "value > origin AND value < beyond"
    )
    weight = F.col("weight")
    offset = _offset(F.col("value"), F.col("origin"))
    moments = (F.sum(weight), F.sum(weight * offset), F.sum(weight * offset * offset))
    core_stats = (
        add_optimizer_barrier(core_values)
        .groupBy(*keys)
        .agg(
            _build_moments(F.min("origin"), *moments).alias("core"),
            F.array(F.min("origin"), F.max("value")).alias("core_ends"),
        )
    )
    return join_lookup(tails, core_stats, keys)


def _clip_tails(summaries: DataFrame, rule: ClipRule) -> DataFrame:
    """Return each group's `sums`, `low` and `high` once clipping converges or reaches the core."""

    def build_state(tails: Column, is_finished: Column) -> Column:
        moments = _aggregate_moments(tails, F.col("core"))
        return F.struct(
            tails.alias("left"), moments.alias("sums"), is_finished.alias("finished")
        )

    def is_core_within_bounds(moments: Column) -> Column:
        in_bounds = F.forall(
            "core_ends", lambda end: _is_within_bounds(end, moments, rule)
        )
        return F.coalesce(in_bounds, F.lit(True))

    def clip_once(state: Column, _: Column) -> Column:
        before = state["left"]
        after = F.filter(
            before, lambda item: _is_within_bounds(item["value"], state["sums"], rule)
        )
        # Bind the filtered array to a lambda variable so that it is evaluated only once.
        clipped = F.transform(
            F.array(after),
            lambda inliers: build_state(inliers, F.size(inliers) == F.size(before)),
        )
        should_stop = state["finished"] | ~is_core_within_bounds(state["sums"])
        return F.when(should_stop, state).otherwise(F.get(clipped, 0))

    # Every iteration but the last removes a value, so one iteration per value is always enough.
    final_state = F.aggregate(
        "tails", build_state(F.col("tails"), F.lit(False)), clip_once
    )
    return (
        summaries.select("*", F.inline(F.array(final_state)))
        .withColumns(
            {
                "core_is_inside": is_core_within_bounds(F.col("sums")),
                "low": F.array_min("left.value"),
                "high": F.greatest(F.array_max("left.value"), F.array_max("core_ends")),
            }
        )
        .drop("tails", "core", "core_ends", "left", "finished")
    )


def _aggregate_moments(values: Column, core_moments: Column) -> Column:
    """Accumulate the moments of the weighted values, starting from the core's moments, if any."""

    def accumulate(acc: Column, item: Column) -> Column:
        weight = item["weight"]
        offset = _offset(item["value"], acc["origin"])
        return _build_moments(
            acc["origin"],
            acc["count"] + weight,
            acc["first"] + weight * offset,
            acc["second"] + weight * offset * offset,
        )

    zero_moments = _build_moments(
        F.get(values, 0)["value"], F.lit(0).cast("long"), F.lit(0.0), F.lit(0.0)
    )
    return F.aggregate(values, F.coalesce(core_moments, zero_moments), accumulate)


def _build_moments(
    origin: Column, count: Column, first: Column, second: Column
) -> Column:
    """Build a struct of the count, the sum of offsets from `origin` and the sum of their squares.

    `origin` is a retained value. Shifting by it keeps the variance precise for large, close values.
    """
    return F.struct(
        origin.alias("origin"),
        count.alias("count"),
        first.alias("first"),
        second.alias("second"),
    )


def _offset(value: Column, origin: Column) -> Column:
    return (value - origin).cast("double")


def _is_within_bounds(value: Column, moments: Column, rule: ClipRule) -> Column:
    mean = moments["first"] / moments["count"]
    stddev = F.sqrt(
        F.greatest(moments["second"] / moments["count"] - mean * mean, F.lit(0.0))
    )
    return (
        F.abs(_offset(value, moments["origin"]) - mean)
        <= stddev * rule.sigmas + rule.slack
    )
