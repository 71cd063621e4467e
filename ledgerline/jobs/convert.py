"""Convert clean lines to EUR, producing a rate calendar, a converted export and a quarantine."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.jobs.results import (
    JobResult,
    as_records,
    finish_job,
    raise_on_violations,
)
from ledgerline.operators.conversion import (
    summarize_conversion,
    converted_lines,
    find_gate_violations,
    parked_lines,
    with_eur_amounts,
)
from ledgerline.operators.rates import build_calendar_for_lines, load_calendar
from ledgerline.operators.reports import get_earliest_booked_rates
from ledgerline.rules import DEFAULT_REPORTS, ConversionRules, ReportRules
from ledgerline.sources.warehouse import Warehouse

RATE_CALENDAR = "rate_calendar"
CONVERTED_LINES = "converted_lines"
PARKED_LINES = "parked_lines"

_MISSING_AMOUNT_CONDITION = "fx_rate_to_eur IS NOT NULL AND net_amount_eur IS NULL"


def convert_orders(
    clean_lines: DataFrame,
    published: DataFrame,
    warehouse: Warehouse,
    rules: ConversionRules,
    strict: bool = False,
    reports: ReportRules = DEFAULT_REPORTS,
) -> JobResult:
    """Store the rate calendar, export and return the converted lines, and quarantine the rest.

    The rate join needs no shuffle, so it is applied on read instead of storing the lines again.
    Converted lines whose amount is missing or overflows are counted in `lines_without_amount`. If
    `strict`, such lines, an empty rate window, an unsupported currency or a missing rate fail the
    job before it writes.
    """
    calendar = build_calendar_for_lines(clean_lines, published, rules)
    if strict:
        raise_on_violations(
            find_gate_violations(clean_lines, calendar, rules),
            "lines that cannot be converted",
        )
        missing_amounts = with_eur_amounts(clean_lines, calendar).filter(
            _MISSING_AMOUNT_CONDITION
        )
        raise_on_violations(
            missing_amounts.select("order_id", "sku"), "lines without a EUR amount"
        )
    calendar = replace(calendar, days=warehouse.replace(RATE_CALENDAR, calendar.days))
    with_rates = with_eur_amounts(clean_lines, calendar)
    converted = converted_lines(with_rates)
    warehouse.export_lines(CONVERTED_LINES, converted)
    warehouse.replace(PARKED_LINES, parked_lines(with_rates, rules))
    missing_amount_count = F.count_if(F.expr(_MISSING_AMOUNT_CONDITION)).alias(
        "lines_without_amount"
    )
    summary = summarize_conversion(with_rates, rules, missing_amount_count).first()
    earliest_rates = as_records(
        get_earliest_booked_rates(converted, rules.currency, reports)
    )
    return finish_job(
        "convert", converted, **summary.asDict(), earliest_rates=earliest_rates
    )


def convert_with_stored_rates(
    clean_lines: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Recompute the converted lines using the rate calendar stored by `convert_orders`."""
    return converted_lines(
        with_eur_amounts(clean_lines, load_calendar(warehouse.read(RATE_CALENDAR)))
    )
