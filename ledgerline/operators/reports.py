"""Published reports over converted lines: customer spend, country ranking and booked rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import total
from ledgerline.rules import DEFAULT_REPORTS, EUR, RON, ReportRules
from ledgerline.schemas import CUSTOMER_KEY


def spend_sort_order() -> list[Column]:
    """Sort by spend descending, with the customer key as a deterministic tiebreaker."""
    return [F.desc("total_spend_eur"), *map(F.asc, CUSTOMER_KEY)]


def revenue_sort_order() -> list[Column]:
    """Sort by revenue descending, then by country with nulls first."""
    return [F.desc("revenue_eur"), F.asc_nulls_first("country")]


def customer_spend(lines: DataFrame) -> DataFrame:
    """Sum net EUR per customer id and email. An id with two emails produces two rows."""
    return lines.groupBy(*CUSTOMER_KEY).agg(
        total("net_amount_eur").alias("total_spend_eur")
    )


def get_top_spenders(
    spend_df: DataFrame, rules: ReportRules = DEFAULT_REPORTS
) -> DataFrame:
    """Return the top spenders with their `spend_rank`. Each task emits only its local top N."""
    top_df = spend_df.orderBy(*spend_sort_order()).limit(rules.top_customers)
    return top_df.select(
        F.row_number().over(Window.orderBy(*spend_sort_order())).alias("spend_rank"),
        "*",
    )


def aggregate_country_revenue(
    lines: DataFrame, rules: ReportRules = DEFAULT_REPORTS, *extra_group_cols: Column
) -> DataFrame:
    """Sum net EUR across the ranked categories, grouped by country and `extra_group_cols`."""
    return (
        lines.filter(F.col("category").isin(*rules.ranked_categories))
        .groupBy(*extra_group_cols, "country")
        .agg(total("net_amount_eur").alias("revenue_eur"))
    )


def rank_countries(
    revenue_df: DataFrame, rules: ReportRules = DEFAULT_REPORTS
) -> DataFrame:
    """Rank countries above the revenue threshold. The global window has one row per country."""
    rank = F.row_number().over(Window.orderBy(*revenue_sort_order()))
    above_threshold_df = revenue_df.filter(
        F.col("revenue_eur") > rules.revenue_threshold_eur
    )
    return above_threshold_df.select(
        rank.alias("revenue_rank"), "country", "revenue_eur"
    )


def country_ranking(
    lines: DataFrame, rules: ReportRules = DEFAULT_REPORTS
) -> DataFrame:
    """Build the country revenue ranking from converted lines."""
    return rank_countries(aggregate_country_revenue(lines, rules), rules)


def get_booked_rates(
    lines: DataFrame, currency: str = RON, rules: ReportRules = DEFAULT_REPORTS
) -> DataFrame:
    """Return the currency's line count and gross EUR per booked FX date and rate.

    The result is derived from the lines rather than the rate feed, so it includes forward-filled
    dates and excludes unused ones.
    """
    return (
        lines.filter(F.col("currency") == currency)
        .groupBy("fx_reference_date", F.col("fx_rate_to_eur").alias("rate_to_eur"))
        .agg(
            F.lit(currency).alias("base_currency"),
            F.lit(EUR).alias("quote_currency"),
            F.lit(rules.rate_provider).alias("provider"),
            F.count("*").alias("lines"),
            total("line_total_eur").alias("gross_eur"),
        )
    )


def get_earliest_booked_rates(
    lines: DataFrame, currency: str = RON, rules: ReportRules = DEFAULT_REPORTS
) -> DataFrame:
    """Return the earliest booked dates and rates, for spot checks against the provider's data."""
    rate_cols = ["fx_reference_date", "rate_to_eur"]
    rates_df = get_booked_rates(lines, currency, rules).select(*rate_cols)
    return rates_df.orderBy(*rate_cols).limit(rules.listed_rates)
