"""Daily revenue forecasts by category, used to monitor actuals.

A forecast is the category's recent level times the shop-wide typical revenue for that weekday. Both
are recency-weighted medians over all earlier days, which makes them robust to spikes and outages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import total
from ledgerline.functions.times import day_literal, utc_day
from ledgerline.plans.joins import BYTES_PER_CELL, join_lookup
from ledgerline.plans.scratch import materialize
from ledgerline.schemas import TOTAL

_DAYS_PER_WEEK = 7
# Spark's percentile needs integer weights. They decay from this value on the latest day down to 1.
_MAX_RECENCY_WEIGHT = 10**9


def backtest_category_revenue(
    lines: DataFrame,
    horizon_days: int = 28,
    level_half_life_days: float = 14,
    weekday_half_life_days: float = 182,
) -> DataFrame:
    """Forecast the last `horizon_days` from earlier data, returned alongside actual net revenue.

    `baseline_eur` is a seasonal naive baseline that repeats the last week before the horizon. The
    half-lives set the exponential decay of daily weights in the level and the weekday profile.
    """
    daily_revenue = lines.groupBy(
        "category", utc_day("order_ts").alias("order_day")
    ).agg(total("net_amount_eur").alias("actual_eur"))
    daily_revenue = materialize(daily_revenue, "daily")
    last_day = daily_revenue.agg(F.max(F.unix_date("order_day"))).first()[0] or 0
    cutoff_day = last_day - horizon_days + 1
    day = F.col("order_day")
    is_training = F.col("order_day") < day_literal(cutoff_day)

    date_spine = F.sequence(
        F.least("first_day", day_literal(cutoff_day - _DAYS_PER_WEEK)),
        day_literal(last_day),
    )
    category_days = (
        daily_revenue.filter(is_training)
        .groupBy("category")
        .agg(F.min(day).alias("first_day"))
        .withColumn("order_day", F.explode(date_spine))
        .join(daily_revenue, ["category", "order_day"], "left")
        .withColumn("actual_eur", F.zeroifnull("actual_eur").cast(TOTAL))
        .withColumn("weekday", F.weekday(day))
    )
    profile = _build_weekday_profile(
        daily_revenue.filter(is_training), cutoff_day, weekday_half_life_days
    )
    category_days = join_lookup(
        category_days,
        profile,
        ["weekday"],
        max_bytes=_DAYS_PER_WEEK * 2 * BYTES_PER_CELL,
    )

    revenue_share = F.try_divide(F.col("actual_eur").cast("double"), F.col("usual_eur"))
    levels = (
        category_days.filter(is_training & (day >= F.col("first_day")))
        .groupBy("category")
        .agg(
            _recency_weighted_median(
                revenue_share, cutoff_day, level_half_life_days
            ).alias("level")
        )
    )
    baseline = category_days.filter(
        is_training & (day >= day_literal(cutoff_day - _DAYS_PER_WEEK))
    ).selectExpr("category", "weekday", "actual_eur AS baseline_eur")
    forecast = F.zeroifnull(F.col("level") * F.col("usual_eur")).alias("forecast_eur")
    return (
        category_days.filter(~is_training)
        .join(baseline.join(levels, "category"), ["category", "weekday"])
        .select("category", "order_day", "actual_eur", "baseline_eur", forecast)
    )


def _build_weekday_profile(
    daily_revenue: DataFrame, cutoff_day: int, half_life_days: float
) -> DataFrame:
    daily_totals = daily_revenue.groupBy("order_day").agg(
        F.sum("actual_eur").cast("double").alias("revenue")
    )
    by_weekday = daily_totals.groupBy(F.weekday("order_day").alias("weekday"))
    return by_weekday.agg(
        _recency_weighted_median("revenue", cutoff_day, half_life_days).alias(
            "usual_eur"
        )
    )


def _recency_weighted_median(
    value: Column | str, cutoff_day: int, half_life_days: float
) -> Column:
    age_days = cutoff_day - 1 - F.unix_date("order_day")
    return F.percentile(
        value,
        0.5,
        F.floor(_MAX_RECENCY_WEIGHT * F.pow(0.5, age_days / half_life_days)) + 1,
    )
