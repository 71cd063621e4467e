"""Queries for EUR conversion of staged lines, its quality gates and audits, and rate analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerline.analytics import exchange
from ledgerline.jobs.convert import convert_orders
from ledgerline.jobs.merge import RestatedLines
from ledgerline.operators.conversion import (
    summarize_conversion,
    find_gate_violations,
    parked_lines,
    with_eur_amounts,
)
from ledgerline.operators.rates import (
    build_calendar_for_lines,
    build_calendar_until,
    get_daily_rates,
    final_rates,
)
from ledgerline.queries import DEFAULT_TODAY
from ledgerline.rules import ConversionRules
from ledgerline.sources.rate_files import (
    to_rate_feed,
    get_latest_rates,
    parse_rate_records,
)
from ledgerline.sources.tables import read_input
from ledgerline.sources.warehouse import Warehouse


def convert_lines_to_eur(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Convert at the last known daily rate, negate refunds and quarantine lines with no rate."""
    lines, published, rules = _load_inputs(spark, data_dir, today)
    return convert_orders(lines, published, Warehouse.at(spark, out_dir), rules).rows


def daily_rate_calendar(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the applicable RON rate and its publication date for every day the lines span."""
    return get_daily_rates(*_load_inputs(spark, data_dir, today))


def conversion_gates(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """List the violations that would fail a strict conversion. An empty result means it passes."""
    lines, published, rules = _load_inputs(spark, data_dir, today)
    return find_gate_violations(
        lines, build_calendar_for_lines(lines, published, rules), rules
    )


def unconvertible_lines(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """List the lines that cannot be converted, with the reason."""
    lines, published, rules = _load_inputs(spark, data_dir, today)
    return parked_lines(
        with_eur_amounts(lines, build_calendar_for_lines(lines, published, rules)),
        rules,
    )


def conversion_audit(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Summarize a conversion in one row: date range, line counts by currency and EUR totals."""
    lines, published, rules = _load_inputs(spark, data_dir, today)
    return summarize_conversion(
        with_eur_amounts(lines, build_calendar_for_lines(lines, published, rules)),
        rules,
    )


def convert_any_currency(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Convert every currency that has published rates. Lines with no rate are kept unconverted."""
    calendar = build_calendar_until(
        final_rates(read_input(spark, data_dir, "currency_rates")), today
    )
    lines = read_input(spark, data_dir, "staged_lines").select(
        "order_id",
        "sku",
        "status",
        "currency",
        "fx_reference_date",
        "line_total_original",
    )
    return with_eur_amounts(lines, calendar).drop("line_total_eur")


def stale_rate_exposure(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Show how much RON revenue is converted at forward-filled rates, by rate age in days."""
    return exchange.revenue_by_rate_age(*_load_inputs(spark, data_dir, today))


def rate_correction_impact(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Show the impact of the provider's rate corrections on net revenue per FX date."""
    return exchange.correction_impact(*_load_inputs(spark, data_dir, today))


def fx_date_effect(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Show the monthly gain or loss from converting at the FX date instead of the order date."""
    return exchange.date_choice_effect(*_load_inputs(spark, data_dir, today))


def suspect_rate_usage(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Find rates that jump by over 2% or precede a gap, and count the lines that use each."""
    lines = read_input(spark, data_dir, "staged_lines")
    return exchange.suspect_rates(
        lines, read_input(spark, data_dir, "currency_rates"), today
    )


def rate_source_comparison(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Convert the RON lines with each of the three rate sources and compare the revenue."""
    file_rates_df = get_latest_rates(
        parse_rate_records(read_input(spark, data_dir, "rate_files"))
    )
    lines, published, rules = _load_inputs(spark, data_dir, today)
    sources = {
        "rate_feed": published,
        "currency_rates": read_input(spark, data_dir, "currency_rates"),
        "rate_files": to_rate_feed(file_rates_df),
    }
    return exchange.revenue_by_source(lines, sources, rules)


def restate_provisional_amounts(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_TODAY,
    restated_on: date = date(2025, 7, 31),
) -> DataFrame:
    """Store a conversion, restate it with later rates, and list the lines that changed."""
    lines, published, rules = _load_inputs(spark, data_dir, today)
    table = RestatedLines(Warehouse.at(spark, None))
    table.open(lines, published, rules)
    changed_df = table.restate(
        restated_on.isoformat(), lines, published, ConversionRules(restated_on)
    )
    return changed_df.selectExpr(
        "order_id",
        "customer_id",
        "sku",
        "fx_reference_date",
        "old_rate",
        "fx_rate_to_eur AS new_rate",
        "old_net_eur",
        "net_amount_eur AS new_net_eur",
    )


def _load_inputs(
    spark: SparkSession, data_dir: str, today: date
) -> tuple[DataFrame, DataFrame, ConversionRules]:
    lines = read_input(spark, data_dir, "staged_lines")
    return lines, read_input(spark, data_dir, "rate_feed"), ConversionRules(today)
