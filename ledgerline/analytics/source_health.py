"""Order source health metrics: request failures, fetch gaps, schema drift and late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json_text import (
    json_type,
    last_members,
    tagged_objects,
    untag,
)
from ledgerline.functions.text import digest
from ledgerline.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    parse_instant,
    utc_day,
    utc_month,
)
from ledgerline.operators.deliveries import has_order_id
from ledgerline.operators.ordered import RANGE_BUCKET, with_preceding_aggregates
from ledgerline.plans.scratch import materialize
from ledgerline.plans.sharing import add_optimizer_barrier
from ledgerline.schemas import ORDER_COLUMNS
from ledgerline.sources.payloads import (
    extract_payload_lines,
    record_count,
    request_succeeded,
)


def daily_health(payloads: DataFrame) -> DataFrame:
    """Summarize HTTP errors, invalid and duplicate bodies, lines and the max gap per fetch date."""
    with_counts = add_optimizer_barrier(payloads.withColumn("lines", record_count()))
    summary = with_counts.select(
        "fetched_at",
        utc_day("fetched_at").alias("fetch_day"),
        request_succeeded().alias("answered"),
        "lines",
        F.when(F.isnotnull("lines"), digest("body")).alias("body"),
    )
    summary = materialize(summary, "payloads")
    accepted = summary.filter(F.isnotnull("lines"))
    daily_counts = summary.groupBy("fetch_day").agg(
        F.count("*").alias("payloads"),
        F.count_if("answered").alias("answered"),
        F.count("lines").alias("accepted"),
        F.sum("lines").alias("lines"),
    )
    first_seen = accepted.groupBy("body").agg(F.min("fetch_day").alias("fetch_day"))
    new_bodies = first_seen.groupBy("fetch_day").agg(F.count("*").alias("new_bodies"))
    return (
        daily_counts.join(new_bodies, "fetch_day", "left")
        .join(_longest_gaps(accepted), "fetch_day", "left")
        .selectExpr(
            "fetch_day",
            "payloads",
            "payloads - answered AS http_errors",
            "answered - accepted AS bad_bodies",
            "zeroifnull(lines) AS lines",
            "accepted - zeroifnull(new_bodies) AS repeated_bodies",
            "longest_gap_seconds",
        )
    )


def field_types(payloads: DataFrame) -> DataFrame:
    """Count accepted records per top-level field and JSON type, with first and last seen times."""
    entries = (
        payloads.filter(request_succeeded())
        .select("fetched_at", F.explode(tagged_objects(F.col("body"))).alias("record"))
        .select("fetched_at", F.inline(last_members(F.col("record"))))
    )
    field_stats = entries.groupBy(
        "key", json_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("records"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    field = untag(F.col("key"))
    is_declared = field.isin(*ORDER_COLUMNS).alias("declared")
    return field_stats.select(field.alias("field"), "*", is_declared).drop("key")


def arrival_lags(payloads: DataFrame) -> DataFrame:
    """Count orders per month of first arrival, bucketed by lag from order time to arrival."""
    lines = extract_payload_lines(payloads, ["order_id", "order_ts"]).filter(
        has_order_id()
    )
    ordered_at = parse_instant(F.col("order_ts"))
    parsed = add_optimizer_barrier(
        lines.select("order_id", "fetched_at", ordered_at.alias("at"))
    )
    orders = (
        parsed.filter(F.isnotnull("at"))
        .groupBy("order_id")
        .agg(F.min("fetched_at").alias("arrived_at"), F.min("at").alias("ordered_at"))
    )
    lag = F.unix_micros("arrived_at") - F.unix_micros("ordered_at")
    day_micros = MICROS_PER_DAY
    week_micros = 7 * MICROS_PER_DAY
    return orders.groupBy(utc_month("arrived_at").alias("arrival_month")).agg(
        F.count("*").alias("orders"),
        F.count_if(lag < 0).alias("early"),
        F.count_if(lag.between(0, day_micros)).alias("within_day"),
        F.count_if((lag > day_micros) & (lag <= week_micros)).alias("within_week"),
        F.count_if(lag > week_micros).alias("later"),
    )


def _longest_gaps(accepted: DataFrame) -> DataFrame:
    """Return each day's longest gap between accepted fetches, in whole seconds.

    Fetches in the same second are less than a second apart, so they can be pre-aggregated, which
    limits each day to 86,400 rows.
    """
    micros = F.unix_micros("fetched_at")
    per_second = accepted.groupBy(
        F.col("fetch_day").alias(RANGE_BUCKET), F.unix_seconds("fetched_at")
    ).agg(
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
        F.count("*").alias("fetches"),
    )
    per_second = add_optimizer_barrier(
        per_second.select(RANGE_BUCKET, "first", "last", "fetches")
    )
    gap_from_previous = F.expr(f"(first - previous) DIV {MICROS_PER_SECOND}")
    gap_within_second = F.when(F.col("fetches") > 1, 0)
    return (
        with_preceding_aggregates(
            per_second, ["first"], maxima={"previous": F.col("last")}
        )
        .groupBy(F.col(RANGE_BUCKET).alias("fetch_day"))
        .agg(
            F.max(F.coalesce(gap_from_previous, gap_within_second)).alias(
                "longest_gap_seconds"
            )
        )
    )
