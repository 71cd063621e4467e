"""Streaming FX jobs: convert new lines at stored rates, and reprice stored lines at new rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import gross_eur, signed, total
from ledgerline.functions.times import day_literal
from ledgerline.operators.conversion import (
    converted_lines,
    parked_lines,
    with_eur_amounts,
)
from ledgerline.operators.rates import (
    RATE_KEY,
    build_calendar_until,
    forward_fill_rates,
    final_rates,
    filter_rates_by_currency,
)
from ledgerline.plans.joins import BYTES_PER_CELL, join_lookup
from ledgerline.rules import RON, ConversionRules
from ledgerline.schemas import (
    CURRENCY_RATE_SCHEMA,
    DAY,
    LONG,
    RATE,
    TOTAL,
    build_schema,
)
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.job import (
    StreamingJob,
    append_to,
    merge_batch,
    read_appended,
    stream_writer,
)

_DAILY_REVENUE_SCHEMA = build_schema(
    fx_reference_date=DAY,
    lines=LONG,
    fx_rate_to_eur=RATE,
    published_on=DAY,
    net_eur=TOTAL,
)


def convert_arriving_lines(
    lines: DataFrame, warehouse: Warehouse, published: DataFrame, rules: ConversionRules
) -> StreamingJob:
    """Append converted lines to one table and unconverted lines, with the reason, to another.

    The earliest line is not known in advance, so all rates up to `today` are used. The job is
    stateless and requires no shuffle.
    """
    calendar = build_calendar_until(
        final_rates(filter_rates_by_currency(published, rules.currency)), rules.today
    )
    lines_with_eur = with_eur_amounts(lines, calendar)
    converted = converted_lines(lines_with_eur)
    writers = [
        append_to(converted, warehouse, "converted_lines"),
        append_to(parked_lines(lines_with_eur, rules), warehouse, "parked_lines"),
    ]
    return StreamingJob(
        writers, lambda: read_appended(warehouse, "converted_lines", converted.schema)
    )


def reprice_as_rates_arrive(
    published: DataFrame, warehouse: Warehouse, lines: DataFrame, currency: str = RON
) -> StreamingJob:
    """Maintain one rate per date and the net EUR revenue of the stored lines per FX date.

    Rounding is per line, so daily revenue cannot simply be scaled to a new rate. Instead, the first
    run counts the occurrences of each amount per day. Each batch revalues those counts, only for
    the days whose rate it changed.
    """
    rates = warehouse.incremental("live_rates", RATE_KEY)
    revenue = warehouse.incremental("repriced_revenue", ["fx_reference_date"])
    amounts = _load_amounts(lines.filter(F.col("currency") == currency), warehouse)
    null_fx_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in _DAILY_REVENUE_SCHEMA[2:]
    }
    revenue.merge("unrated", _aggregate_by_day(amounts).withColumns(null_fx_columns))
    last_day = amounts.agg(F.max(F.unix_date("fx_reference_date"))).first()[0] or 0

    def process_batch(changed_rates: DataFrame, batch_id: int) -> None:
        merge_batch(rates, changed_rates, batch_id)
        daily_rates = forward_fill_rates(rates.read(CURRENCY_RATE_SCHEMA), last_day)
        revalued = _revalue(
            amounts, _find_stale_days(revenue.read(_DAILY_REVENUE_SCHEMA), daily_rates)
        )
        if revalued is not None:
            revenue.merge(batch_id, revalued)

    latest_rates = final_rates(filter_rates_by_currency(published, currency))
    writer = stream_writer(
        latest_rates, warehouse, "live_rates", "update"
    ).foreachBatch(process_batch)
    return StreamingJob([writer], lambda: revenue.read(_DAILY_REVENUE_SCHEMA))


def _load_amounts(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    table = warehouse.incremental("amounts_to_reprice")
    counts = lines.groupBy("fx_reference_date", "status", "line_total_original").count()
    table.merge("opening", counts.sortWithinPartitions("fx_reference_date"))
    return table.read(counts.schema)


def _find_stale_days(revenue: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Return the days whose stored rate or publication date is outdated, with the new values."""
    rate_struct = F.struct("fx_rate_to_eur", "published_on")
    stored_rates = revenue.select(
        F.col("fx_reference_date").alias("day"), rate_struct.alias("used")
    )
    return (
        stored_rates.join(daily_rates, "day", "left")
        .filter(F.col("used") != rate_struct)
        .select(
            F.col("day").alias("fx_reference_date"), "fx_rate_to_eur", "published_on"
        )
    )


def _revalue(amounts: DataFrame, stale_days: DataFrame) -> DataFrame | None:
    """Recompute revenue for the stale days, if any. Their date range is pushed down to the scan."""
    day = F.col("fx_reference_date")
    date_stats = stale_days.agg(
        F.unix_date(F.min(day)), F.unix_date(F.max(day)), F.count("*")
    )
    first_day, last_day, num_days = date_stats.first()
    if not num_days:
        return None
    amounts_in_range = amounts.filter(
        day.between(day_literal(first_day), day_literal(last_day))
    )
    size_bytes = num_days * len(stale_days.columns) * BYTES_PER_CELL
    net_eur = signed(gross_eur(F.col("fx_rate_to_eur"))) * F.col("count").cast(
        "decimal(19,0)"
    )
    return _aggregate_by_day(
        join_lookup(
            amounts_in_range,
            stale_days,
            ["fx_reference_date"],
            "inner",
            max_bytes=size_bytes,
        ),
        F.max("fx_rate_to_eur").alias("fx_rate_to_eur"),
        F.max("published_on").alias("published_on"),
        total(net_eur).alias("net_eur"),
    )


def _aggregate_by_day(amounts: DataFrame, *aggregates: Column) -> DataFrame:
    return amounts.groupBy("fx_reference_date").agg(
        F.sum("count").alias("lines"), *aggregates
    )
