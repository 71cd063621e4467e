"""Build a daily calendar of applicable exchange rates from the published rates.

Rates are published on business days only and corrected later. With a row for every day, finding
the latest rate on or before a date is an equi-join against a table whose size depends only on the
calendar, so order lines are never shuffled or sorted to look up their rate.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import day_literal, epoch_day
from ledgerline.plans.joins import BYTES_PER_CELL, join_lookup, estimate_size_bytes
from ledgerline.rules import ConversionRules

RATE_KEY = ("base_currency", "rate_date")


@dataclass(frozen=True)
class RateCalendar:
    """The applicable `fx_rate_to_eur` and its `published_on` date per `currency` and `day`.

    No rate is dated after `last_day` (an epoch day), so later lookups are clamped to that day.
    """

    days: DataFrame
    last_day: int
    max_bytes: int


@dataclass(frozen=True)
class RateWindow:
    """The range of rate dates a set of lines may use, and their latest FX date, in epoch days."""

    first_day: int
    last_day: int
    last_line_day: int


def filter_rates_by_currency(published: DataFrame, currency: str) -> DataFrame:
    """Filter rates to one currency. A feed without `base_currency` is assumed to quote only it."""
    if "base_currency" in published.columns:
        return published.filter(F.col("base_currency") == currency)
    return published.withColumn("base_currency", F.lit(currency))


def final_rates(published: DataFrame) -> DataFrame:
    """Return the latest publication per currency and date. A null rate marks a withdrawal."""
    grouped = published.dropna(subset=list(RATE_KEY)).groupBy(*RATE_KEY)
    return grouped.agg(F.max_by("rate", "seq").alias("rate"), F.max("seq").alias("seq"))


def first_rates(published: DataFrame) -> DataFrame:
    """Return the first publication per currency and date, before any correction."""
    grouped = published.dropna(subset=list(RATE_KEY)).groupBy(*RATE_KEY)
    return grouped.agg(F.min_by("rate", "seq").alias("rate"), F.min("seq").alias("seq"))


def forward_fill_rates(rates_df: DataFrame, last_day: int) -> DataFrame:
    """Expand one rate per date into daily rows, from each currency's first date to `last_day`.

    Rates are forward-filled without limit, including over null rates, and are never backfilled.
    """
    currency_window = Window.partitionBy("base_currency").orderBy("rate_date")
    end_date = day_literal(last_day)
    valid_through = F.coalesce(
        F.date_sub(F.lead("rate_date").over(currency_window), 1), end_date
    )
    intervals_df = rates_df.filter(F.col("rate_date") <= end_date).select(
        F.col("base_currency").alias("currency"),
        F.sequence("rate_date", valid_through).alias("day"),
        F.last("rate", ignorenulls=True).over(currency_window).alias("fx_rate_to_eur"),
        F.max(F.when(F.isnotnull("rate"), F.col("rate_date")))
        .over(currency_window)
        .alias("published_on"),
    )
    return intervals_df.withColumn("day", F.explode("day"))


def build_calendar_until(rates_df: DataFrame, last_day: date | int) -> RateCalendar:
    """Build the rate calendar through `last_day`. `rates_df` has one row per currency and date."""
    last_day = epoch_day(last_day) if isinstance(last_day, date) else last_day
    calendar_df = forward_fill_rates(rates_df, last_day)
    return RateCalendar(calendar_df, last_day, estimate_size_bytes(calendar_df))


def load_calendar(calendar_df: DataFrame) -> RateCalendar:
    """Rebuild a calendar from its stored daily rows."""
    last_day = calendar_df.agg(F.max(F.unix_date("day"))).first()[0] or 0
    return RateCalendar(calendar_df, last_day, estimate_size_bytes(calendar_df))


def compute_rate_window(lines: DataFrame, rules: ConversionRules) -> RateWindow:
    """Compute the rate window from the FX dates of all lines, regardless of currency.

    The window is empty if there are no lines.
    """
    fx_day = F.unix_date("fx_reference_date")
    today = epoch_day(rules.today)
    earliest, latest = lines.agg(F.min(fx_day), F.max(fx_day)).first()
    if earliest is None:
        return RateWindow(today + 1, today, today)
    return RateWindow(earliest - rules.lookback_days, min(latest, today), latest)


def get_rates_in_window(
    published: DataFrame, window: RateWindow, currency: str
) -> DataFrame:
    """Return one currency's final rates dated within the window."""
    in_window = F.col("rate_date").between(
        day_literal(window.first_day), day_literal(window.last_day)
    )
    return final_rates(filter_rates_by_currency(published, currency).filter(in_window))


def build_calendar_for_lines(
    lines: DataFrame, published: DataFrame, rules: ConversionRules
) -> RateCalendar:
    """Build the calendar needed to convert `lines`. The rate window's length bounds its size."""
    window = compute_rate_window(lines, rules)
    calendar_df = forward_fill_rates(
        get_rates_in_window(published, window, rules.currency), window.last_day
    )
    row_bytes = BYTES_PER_CELL * len(calendar_df.columns) + len(rules.currency)
    return RateCalendar(
        calendar_df,
        window.last_day,
        (window.last_day - window.first_day + 1) * row_bytes,
    )


def get_daily_rates(
    lines: DataFrame, published: DataFrame, rules: ConversionRules
) -> DataFrame:
    """Return each day's applicable rate, from the window's first rate to the last FX date."""
    window = compute_rate_window(lines, rules)
    calendar_df = forward_fill_rates(
        get_rates_in_window(published, window, rules.currency), window.last_line_day
    )
    return calendar_df.drop("currency").withColumnRenamed("day", "fx_reference_date")


def with_published_rate(
    lines: DataFrame,
    calendar: RateCalendar,
    date_col: Column | str = "fx_reference_date",
) -> DataFrame:
    """Add `fx_rate_to_eur` and `published_on` by currency and date. Unmatched lines get nulls."""
    calendar_df = calendar.days.withColumnRenamed("day", "_day")
    keyed_df = lines.withColumn(
        "_day",
        F.nvl2(date_col, F.least(date_col, day_literal(calendar.last_day)), date_col),
    )
    return join_lookup(
        keyed_df, calendar_df, ["currency", "_day"], max_bytes=calendar.max_bytes
    ).drop("_day")
