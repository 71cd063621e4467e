"""Reconcile each customer's reported spend between two refreshes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import line_total, sum_or_zero
from ledgerline.operators.cleaning import (
    REJECT_REASON,
    normalize_lines,
    build_product_table,
    product_votes,
    repair_and_validate,
    parse_lines,
    undo_repairs,
    drop_raw_columns,
)
from ledgerline.operators.conversion import with_eur_amounts
from ledgerline.operators.rates import build_calendar_for_lines
from ledgerline.operators.repair import build_lookups_from_table
from ledgerline.plans.scratch import materialize
from ledgerline.rules import DEFAULT_CLEANING, CleaningRules, ConversionRules
from ledgerline.schemas import CUSTOMER_KEY, ORDER_COLUMNS


@dataclass(frozen=True)
class Run:
    """Inputs to one refresh: a `received` predicate selecting its lines, its rates and rules."""

    received: Column
    published: DataFrame
    conversion: ConversionRules


def spend_changes(
    lines: DataFrame,
    old_run: Run,
    new_run: Run,
    rules: CleaningRules = DEFAULT_CLEANING,
) -> DataFrame:
    """Return old and new spend per customer, with a breakdown of the difference.

    Only customers with a line booked in either run are included. A line booked only in the new run
    is `arrived` if it is new, or `admitted` if it was already present and a repair or rate has
    since become available. A line booked only in the old run is `dropped`, and one booked in both
    may be `restated`. Lines are deduplicated and parsed once and carry both amounts, which avoids
    a join between the runs.
    """
    flags = {"_old": old_run.received, "_new": new_run.received}
    flagged = lines.select(
        *ORDER_COLUMNS, *(flag.alias(name) for name, flag in flags.items())
    )
    grouped = normalize_lines(flagged, rules).groupBy(*ORDER_COLUMNS)
    parsed = parse_lines(
        grouped.agg(*(F.max(name).alias(name) for name in flags)), rules
    )
    unused_columns = {"order_id", "channel", "product_name", "country"} - set(
        rules.required_columns
    )
    with_amounts = parsed = materialize(
        drop_raw_columns(parsed).drop(*unused_columns), "typed"
    )

    for flag, run in zip(flags, (old_run, new_run)):
        run_lines = parsed.filter(F.col(flag))
        lookups = build_lookups_from_table(
            materialize(build_product_table(product_votes(run_lines)), "products")
        )
        valid_lines = repair_and_validate(run_lines, lookups, rules).filter(
            F.isnull(REJECT_REASON)
        )
        validated = repair_and_validate(with_amounts, lookups, rules)
        with_totals = validated.withColumn(
            "line_total_original", line_total(validated.qty, validated.unit_price)
        )
        with_rates = with_eur_amounts(
            with_totals,
            build_calendar_for_lines(valid_lines, run.published, run.conversion),
        )
        is_booked = (
            F.col(flag) & F.isnull(REJECT_REASON) & F.isnotnull("fx_rate_to_eur")
        )
        amount = F.when(is_booked, F.zeroifnull("net_amount_eur")).alias(f"{flag}_eur")
        with_amounts = undo_repairs(with_rates).select(*with_amounts.columns, amount)

    old_amount = F.col("_old_eur")
    new_amount = F.col("_new_eur")
    in_old_run = F.col("_old")
    amounts = {
        "old_spend_eur": old_amount,
        "arrived_eur": F.when(~in_old_run, new_amount),
        "admitted_eur": F.when(in_old_run & old_amount.isNull(), new_amount),
        "dropped_eur": F.when(new_amount.isNull(), old_amount),
        "restated_eur": new_amount - old_amount,
        "new_spend_eur": new_amount,
    }
    totals = with_amounts.groupBy(*CUSTOMER_KEY).agg(
        F.count(F.coalesce(old_amount, new_amount)).alias("_booked"),
        *(sum_or_zero(amount).alias(name) for name, amount in amounts.items()),
    )
    return totals.filter("_booked > 0").drop("_booked")
