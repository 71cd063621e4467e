"""Conversion of clean lines to EUR.

Every line is first enriched with its FX rate. Converted lines, unconverted lines, quality gates and
the audit are all views of the same enriched lines, so they always reconcile with the input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import gross_eur, signed, sum_or_zero
from ledgerline.operators.rates import (
    RateCalendar,
    build_calendar_for_lines,
    with_published_rate,
)
from ledgerline.rules import EUR, ConversionRules
from ledgerline.schemas import RATE, TEXT


def with_eur_amounts(lines: DataFrame, calendar: RateCalendar) -> DataFrame:
    """Add each line's FX rate and gross and net EUR amounts, or nulls if it has no rate.

    EUR lines use a rate of 1. Refunds are negative in the net amount only.
    """
    is_eur = F.col("currency") == EUR
    rate = F.when(is_eur, F.lit(1).cast(RATE)).otherwise(F.col("fx_rate_to_eur"))
    published_on = F.when(~is_eur, F.col("published_on"))
    return (
        with_published_rate(lines, calendar)
        .withColumns({"fx_rate_to_eur": rate, "published_on": published_on})
        .withColumn("line_total_eur", gross_eur(F.col("fx_rate_to_eur")))
        .withColumn("net_amount_eur", signed(F.col("line_total_eur")))
    )


def converted_lines(enriched: DataFrame) -> DataFrame:
    """Return the lines that have an FX rate."""
    return enriched.filter(F.isnotnull("fx_rate_to_eur")).drop("published_on")


def parked_lines(enriched: DataFrame, rules: ConversionRules) -> DataFrame:
    """Return the lines that have no FX rate, with their original columns and a `reason`."""
    reason = F.when(F.col("currency") == rules.currency, "missing_rate")
    return (
        enriched.filter(F.isnull("fx_rate_to_eur"))
        .drop("fx_rate_to_eur", "published_on", "line_total_eur", "net_amount_eur")
        .withColumn("reason", reason.otherwise("unsupported_currency"))
    )


def convert_to_eur(
    lines: DataFrame, published: DataFrame, rules: ConversionRules
) -> DataFrame:
    """Convert clean lines to EUR using the published rates, dropping lines without a rate."""
    return converted_lines(
        with_eur_amounts(lines, build_calendar_for_lines(lines, published, rules))
    )


def find_gate_violations(
    lines: DataFrame, calendar: RateCalendar, rules: ConversionRules
) -> DataFrame:
    """Summarise the lines that would fail a strict conversion, per quality `gate` and currency.

    An empty rate window means that the rate source is broken, so it affects even EUR lines.
    """
    violations = parked_lines(with_eur_amounts(lines, calendar), rules).select(
        F.col("reason").alias("gate"), "currency", "fx_reference_date"
    )
    if calendar.days.isEmpty():
        violations = violations.union(
            lines.select(
                F.lit("empty_rate_window"), F.lit(None).cast(TEXT), "fx_reference_date"
            )
        )
    return violations.groupBy("gate", "currency").agg(
        F.count("*").alias("lines"),
        F.min("fx_reference_date").alias("first_date"),
        F.max("fx_reference_date").alias("last_date"),
    )


def summarize_conversion(
    enriched: DataFrame, rules: ConversionRules, *extra_aggs: Column
) -> DataFrame:
    """Return one row with the FX date range, line counts by currency type, and EUR totals."""
    is_eur = F.col("currency") == EUR
    is_quote_currency = F.col("currency") == rules.currency
    return enriched.agg(
        F.min("fx_reference_date").alias("first_date"),
        F.max("fx_reference_date").alias("last_date"),
        F.count("*").alias("lines"),
        F.count_if(is_eur).alias("eur_lines"),
        F.count_if(is_quote_currency).alias(f"{rules.currency.lower()}_lines"),
        (F.count("*") - F.count_if(is_eur | is_quote_currency)).alias("other_lines"),
        F.count_if(is_quote_currency & F.isnull("fx_rate_to_eur")).alias(
            "missing_rates"
        ),
        sum_or_zero("line_total_eur").alias("gross_eur"),
        sum_or_zero("net_amount_eur").alias("net_eur"),
        *extra_aggs,
    )
