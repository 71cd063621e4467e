"""Column profiling for the raw feed: missing values, formats and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.free_form_times import (
    parse_free_form_day,
    parse_free_form_instant,
)
from ledgerline.functions.numbers import is_fractional, parse_whole
from ledgerline.functions.text import column_named, is_missing, strip_to_null
from ledgerline.functions.times import parse_day, parse_instant, utc_midnight
from ledgerline.operators.repair import extract_id_from_email
from ledgerline.plans.sharing import add_optimizer_barrier
from ledgerline.rules import DEFAULT_CLEANING, CleaningRules

TIME_COLUMNS = ("order_ts", "fx_reference_date")


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count `lines` per `field` and string `value` in a single pass, including nulls."""
    unpivoted = df.unpivot([], list(map(column_named, fields)), "field", "value")
    return unpivoted.groupBy("field", "value").agg(F.count("*").alias("lines"))


def column_profile(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Profile string columns: null, blank, padded and distinct counts, max length and top value."""
    value, lines = F.col("value"), F.col("lines")
    stripped = strip_to_null(value)
    # Add a zero-count null row per column so every column is reported even if the input is empty.
    placeholder_rows = df.sparkSession.range(1).select(
        F.explode(F.lit(list(fields))), F.lit(None).cast("string"), F.lit(0)
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-lines).alias("rarity"), value))
    )

    def count_rows_where(condition):
        return F.zeroifnull(F.sum(F.when(condition, lines)))

    return (
        value_counts(df, fields)
        .union(placeholder_rows)
        .groupBy(F.col("field").alias("column_name"))
        .agg(
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value.isNotNull() & stripped.isNull()).alias("blank_rows"),
            count_rows_where(stripped != value).alias("padded_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(-most_frequent["rarity"]).alias("top_rows"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find string values that occur in at least `min_share` of rows, without shuffling the rest.

    The first pass finds candidates with a bounded Misra-Gries summary per column; the second
    counts only those candidates.
    """
    candidates = df.stat.freqItems(list(fields), min_share / 2).first()
    candidate_exprs = {
        name: F.when(
            F.col(name).isin([v for v in values if v is not None]), F.col(name)
        )
        for name, values in zip(fields, candidates, strict=True)
    }
    counts = value_counts(df.withColumns(candidate_exprs), fields)
    total_lines = F.expr("sum(lines) OVER (PARTITION BY field)")
    return (
        counts.withColumn("share", F.col("lines") / total_lines)
        .filter(F.isnotnull("value") & (F.col("share") >= min_share))
        .selectExpr("field", "value AS hot_value", "lines AS estimated_lines")
    )


def parse_distinct_timestamps(raw_lines: DataFrame) -> DataFrame:
    """Parse each distinct string in the two time columns, leaving `parsed` null on failure."""
    text = F.col("value")
    parsed = F.when(F.col("field") == "order_ts", parse_instant(text)).otherwise(
        utc_midnight(parse_day(text))
    )
    distinct_values = value_counts(raw_lines, TIME_COLUMNS).filter(text.isNotNull())
    return distinct_values.select(
        "field", text.alias("raw_text"), parsed.alias("parsed"), "lines"
    )


def nonstandard_timestamps(raw_lines: DataFrame) -> DataFrame:
    """Find timestamps in nonstandard formats, flagged `rescued` if free-form parsing succeeds."""
    text = F.col("raw_text")
    parsed = F.when(
        F.col("field") == "order_ts", parse_free_form_instant(text)
    ).otherwise(utc_midnight(parse_free_form_day(text)))
    return (
        add_optimizer_barrier(parse_distinct_timestamps(raw_lines))
        .filter(F.isnull("parsed") & ~is_missing(text))
        .withColumn("parsed", parsed)
        .withColumn("rescued", F.isnotnull("parsed"))
    )


def customer_id_sources(
    raw_lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING
) -> DataFrame:
    """Return the cleaned customer id and its source for each raw (id, email) pair."""
    raw_id = F.col("raw_customer_id")
    parsed_id = parse_whole(raw_id)
    id_from_email = extract_id_from_email(F.col("customer_email"), rules)
    source = (
        F.when(parsed_id.isNotNull(), "given")
        .when(id_from_email.isNotNull(), "email")
        .otherwise("none")
    )
    pair_counts = raw_lines.groupBy(
        F.col("customer_id").alias("raw_customer_id"), "customer_email"
    ).count()
    return pair_counts.select(
        raw_id,
        "customer_email",
        F.coalesce(parsed_id, id_from_email).alias("customer_id"),
        source.alias("id_source"),
        (parsed_id.isNull() & is_fractional(raw_id)).alias("fractional"),
        F.col("count").alias("lines"),
    )
