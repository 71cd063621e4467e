"""Impact of exchange rate selection and quality on EUR revenue."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import gross_eur, signed, total, sum_or_zero
from ledgerline.functions.times import day_literal, utc_day, utc_month
from ledgerline.operators.conversion import with_eur_amounts
from ledgerline.operators.rates import (
    RATE_KEY,
    RateCalendar,
    build_calendar_for_lines,
    build_calendar_until,
    final_rates,
    first_rates,
    filter_rates_by_currency,
    with_published_rate,
)
from ledgerline.rules import ConversionRules
from ledgerline.schemas import TOTAL


def revenue_by_rate_age(
    lines: DataFrame, published: DataFrame, rules: ConversionRules
) -> DataFrame:
    """Aggregate gross revenue by rate age, flagging future FX dates as `provisional`."""
    converted = with_eur_amounts(
        _filter_by_currency(lines, rules),
        build_calendar_for_lines(lines, published, rules),
    )
    return converted.groupBy(
        F.date_diff("fx_reference_date", "published_on").alias("rate_age_days"),
        (F.col("fx_reference_date") > day_literal(rules.today)).alias("provisional"),
    ).agg(
        F.count("*").alias("lines"),
        total("line_total_original").alias(f"gross_{rules.currency.lower()}"),
        total("line_total_eur").alias("gross_eur"),
    )


def correction_impact(
    lines: DataFrame, published: DataFrame, rules: ConversionRules
) -> DataFrame:
    """Compare net revenue at the first published and final rates, on days when the rates differ."""
    published = filter_rates_by_currency(published, rules.currency)
    lines_with_rates = _filter_by_currency(lines, rules)
    for rate_col, select_rates in {
        "first_rate": first_rates,
        "final_rate": final_rates,
    }.items():
        lines_with_rates = _with_rate(
            lines_with_rates,
            rate_col,
            build_calendar_until(select_rates(published), rules.today),
        )
    return (
        lines_with_rates.filter("NOT first_rate <=> final_rate")
        .groupBy("fx_reference_date", "first_rate", "final_rate")
        .agg(
            F.count("*").alias("lines"),
            total(_net_amount_at_rate("first_rate")).alias("first_net_eur"),
            total(_net_amount_at_rate("final_rate")).alias("final_net_eur"),
        )
    )


def date_choice_effect(
    lines: DataFrame, published: DataFrame, rules: ConversionRules
) -> DataFrame:
    """Compute the gain per order month from converting on the FX date instead of the order date."""
    calendar = build_calendar_until(
        final_rates(filter_rates_by_currency(published, rules.currency)), rules.today
    )
    lines_with_rates = _with_rate(
        _filter_by_currency(lines, rules), "fx_date_rate", calendar
    )
    lines_with_rates = _with_rate(
        lines_with_rates, "order_day_rate", calendar, utc_day("order_ts")
    )
    has_both_rates = F.isnotnull("fx_date_rate") & F.isnotnull("order_day_rate")
    fx_date_revenue = sum_or_zero(
        F.when(has_both_rates, _net_amount_at_rate("fx_date_rate"))
    )
    order_day_revenue = sum_or_zero(
        F.when(has_both_rates, _net_amount_at_rate("order_day_rate"))
    )
    return lines_with_rates.groupBy(utc_month("order_ts").alias("order_month")).agg(
        F.count("*").alias("lines"),
        F.count_if(~has_both_rates).alias("unrated_lines"),
        fx_date_revenue.alias("reference_net_eur"),
        order_day_revenue.alias("order_day_net_eur"),
        (fx_date_revenue - order_day_revenue).cast(TOTAL).alias("effect_eur"),
    )


def suspect_rates(
    lines: DataFrame,
    published: DataFrame,
    today: date,
    max_change_percent: int = 2,
    max_gap_days: int = 4,
) -> DataFrame:
    """Find rates that change sharply or go stale, with the number of `lines` using each."""
    rates = final_rates(
        published.filter(F.col("rate_date") <= day_literal(today))
    ).dropna()
    currency_window = Window.partitionBy("base_currency").orderBy("rate_date")
    previous_rate = F.lag("rate").over(currency_window)
    is_jump = (
        F.abs(F.col("rate") - previous_rate) * 100
        > F.abs(previous_rate) * max_change_percent
    )
    flagged_rates = rates.select(
        *RATE_KEY,
        "rate",
        previous_rate.alias("previous_rate"),
        F.date_diff(F.lead("rate_date").over(currency_window), "rate_date").alias(
            "days_to_next"
        ),
        F.coalesce(is_jump, F.lit(False)).alias("jump"),
    ).filter(F.col("jump") | (F.col("days_to_next") > max_gap_days))

    daily_counts = lines.groupBy("currency", "fx_reference_date").count()
    rate_usage = (
        with_published_rate(daily_counts, build_calendar_until(rates, today))
        .groupBy(
            F.col("currency").alias("base_currency"),
            F.col("published_on").alias("rate_date"),
        )
        .agg(F.sum("count").alias("lines"))
    )
    return flagged_rates.join(rate_usage, list(RATE_KEY), "left").withColumn(
        "lines", F.zeroifnull("lines")
    )


def revenue_by_source(
    lines: DataFrame, sources: Mapping[str, DataFrame], rules: ConversionRules
) -> DataFrame:
    """Compute net revenue per FX month at each source's rates, and the spread across sources.

    Revenue includes only lines that every source can convert, so the totals are comparable.
    """
    lines_with_rates = _filter_by_currency(lines, rules)
    for name, published in sources.items():
        rates = final_rates(filter_rates_by_currency(published, rules.currency))
        lines_with_rates = _with_rate(
            lines_with_rates, name, build_calendar_until(rates, rules.today)
        )
    has_all_rates = reduce(and_, map(F.isnotnull, sources))
    totals = {
        f"{name}_eur": sum_or_zero(F.when(has_all_rates, _net_amount_at_rate(name)))
        for name in sources
    }
    spread = F.greatest(*totals.values()) - F.least(*totals.values())
    return lines_with_rates.groupBy(
        F.trunc("fx_reference_date", "month").alias("fx_month")
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(~has_all_rates).alias("unrated_lines"),
        *(amount.alias(name) for name, amount in totals.items()),
        spread.cast(TOTAL).alias("spread_eur"),
    )


def _filter_by_currency(lines: DataFrame, rules: ConversionRules) -> DataFrame:
    return lines.filter(F.col("currency") == rules.currency)


def _with_rate(
    lines: DataFrame,
    rate_col: str,
    calendar: RateCalendar,
    date_col: Column | str = "fx_reference_date",
) -> DataFrame:
    lines_with_rates = with_published_rate(lines, calendar, date_col)
    return lines_with_rates.withColumnRenamed("fx_rate_to_eur", rate_col).drop(
        "published_on"
    )


def _net_amount_at_rate(rate_col: str) -> Column:
    return signed(gross_eur(F.col(rate_col)))
