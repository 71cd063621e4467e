"""Entry points for the published tables, the two reports and the end-to-end pipeline runs."""

from datetime import date, timedelta
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.analytics.spend_changes import Run, spend_changes
from ledgerline.functions.times import day_literal, utc_day, utc_midnight
from ledgerline.jobs.clean import CLEAN_LINES
from ledgerline.jobs.convert import CONVERTED_LINES
from ledgerline.jobs.handover import convert_from_csv, load_from_csv
from ledgerline.jobs.merge import RunningSpend
from ledgerline.jobs.publish import filter_by_keys, publish_lines, publish_tables
from ledgerline.jobs.refresh import Input, Refresh, published_totals
from ledgerline.jobs.report import (
    read_exported_reports,
    rebuild_reports,
    store_country_ranking,
    store_customer_spend,
)
from ledgerline.jobs.scripts import run_scripts
from ledgerline.operators.audits import compute_control_totals
from ledgerline.operators.conversion import converted_lines, with_eur_amounts
from ledgerline.operators.rates import build_calendar_for_lines
from ledgerline.operators.reports import (
    get_booked_rates,
    customer_spend,
    get_earliest_booked_rates,
    get_top_spenders,
)
from ledgerline.plans.scratch import materialize
from ledgerline.queries import DEFAULT_TODAY
from ledgerline.rules import ConversionRules
from ledgerline.schemas import CLEAN_LINE_SCHEMA
from ledgerline.sources.batches import split_into_hash_batches
from ledgerline.sources.payloads import extract_payload_lines
from ledgerline.sources.rate_files import (
    to_rate_feed,
    get_latest_rates,
    parse_rate_records,
)
from ledgerline.sources.tables import input_path, read_input
from ledgerline.sources.warehouse import Warehouse

# SQL scripts for three reports, which also serve as templates for new ones.
REPORT_SCRIPTS = f"file:{Path(__file__).resolve().parent / 'reports'}"


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Build five tables and four exports from the landed responses and return both reports."""
    warehouse = Warehouse.at(spark, out_dir)
    orders, rates = (
        Input(input_path(data_dir, name)) for name in ("order_payloads", "rate_files")
    )
    Refresh(orders, rates, warehouse, ConversionRules(today)).run()
    return read_exported_reports(warehouse)


def resume_full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Simulate a recovery: stop a refresh mid-publish, resume it and return the table totals."""
    orders = Input(input_path(data_dir, "order_feed"), "table")
    rates = Input(input_path(data_dir, "rate_feed"), "table")
    refresh = Refresh(
        orders, rates, Warehouse.at(spark, out_dir), ConversionRules(today)
    )
    refresh.run(stop_after="publish_raw")
    refresh.run(resume=True)
    return published_totals(refresh.warehouse)


def publish_order_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw line, converted line and used rate tables and return a summary of each."""
    raw_df = read_input(spark, data_dir, "order_feed")
    converted_df = _booked(spark, data_dir)
    return publish_tables(raw_df, converted_df, Warehouse.at(spark, out_dir))


def customer_spend_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of net EUR spend per customer ID and email."""
    return store_customer_spend(_booked(spark, data_dir), Warehouse.at(spark, out_dir))


def country_category_revenue_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the ranking of countries with over 40,000 EUR in Books and Electronics combined."""
    return store_country_ranking(_booked(spark, data_dir), Warehouse.at(spark, out_dir))


def refresh_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite both report tables and their sorted CSV exports, and return the exported rows."""
    warehouse = Warehouse.at(spark, out_dir)
    rebuild_reports(_booked(spark, data_dir), warehouse)
    return read_exported_reports(warehouse)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 customers with the highest net spend."""
    return get_top_spenders(customer_spend(_booked(spark, data_dir)))


def rates_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each FX rate applied to booked RON lines and the amount converted at that rate."""
    return get_booked_rates(_booked(spark, data_dir))


def earliest_rates_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 dates and rates of RON lines, for reconciliation with the provider."""
    return get_earliest_booked_rates(_booked(spark, data_dir))


def stage_csv_handoff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export clean lines to CSV, read them back and return control totals for the result."""
    warehouse = Warehouse.at(spark, out_dir)
    lines = read_input(spark, data_dir, "staged_lines")
    warehouse.export_lines(CLEAN_LINES, lines.select(CLEAN_LINE_SCHEMA.names))
    return compute_control_totals(warehouse.read_export(CLEAN_LINES, CLEAN_LINE_SCHEMA))


def convert_and_load_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Run the conversion and load stages, passing lines between stages only as CSV exports."""
    warehouse = Warehouse.at(spark, out_dir)
    lines = read_input(spark, data_dir, "staged_lines")
    warehouse.export_lines(CLEAN_LINES, lines.select(CLEAN_LINE_SCHEMA.names))
    rates, raw_df = (
        read_input(spark, data_dir, name) for name in ("rate_feed", "order_feed")
    )
    convert_from_csv(
        warehouse.export_path(CLEAN_LINES), rates, warehouse, ConversionRules(today)
    )
    return load_from_csv(warehouse.export_path(CONVERTED_LINES), raw_df, warehouse).rows


def run_report_scripts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the lines, and rebuild the customer, country and channel reports from SQL files."""
    warehouse = Warehouse.at(spark, out_dir)
    publish_lines(_booked(spark, data_dir), warehouse)
    renames = dict.fromkeys(("total_spend_eur", "revenue_eur"), "amount_eur")
    reports = (
        warehouse.read(name)
        .withColumnsRenamed(renames)
        .withColumn("report", F.lit(name))
        for name in run_scripts(REPORT_SCRIPTS, warehouse)
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )
    keys = ("customer_id", "customer_email", "country", "channel")
    return combined_df.select("report", *keys, "revenue_rank", "amount_eur")


def explain_spend_changes(
    spark: SparkSession,
    data_dir: str,
    last_run: date = date(2024, 12, 31),
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Break down the change in each customer's spend since the last run into its four causes."""
    responses = read_input(spark, data_dir, "rate_files")

    def build_run(is_received: Column, run_date: date) -> Run:
        rates = get_latest_rates(parse_rate_records(responses.filter(is_received)))
        return Run(
            is_received,
            materialize(to_rate_feed(rates), "rates"),
            ConversionRules(run_date),
        )

    before_cutoff = F.col("fetched_at") < utc_midnight(
        day_literal(last_run + timedelta(days=1))
    )
    lines = extract_payload_lines(read_input(spark, data_dir, "order_payloads"))
    return spend_changes(
        lines, build_run(before_cutoff, last_run), build_run(F.lit(True), today)
    )


def stored_line_lookups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str = "DE",
    category: str = "Books",
) -> DataFrame:
    """Publish lines, then query by the last day's customers and orders, and by country/category."""
    stored_df = publish_lines(
        _booked(spark, data_dir), Warehouse.at(spark, out_dir)
    ).rows
    last_day = stored_df.agg(F.unix_date(utc_day(F.max("order_ts")))).first()[0] or 0
    recent_df = stored_df.filter(
        F.col("order_ts") >= utc_midnight(day_literal(last_day))
    )
    recent_df = materialize(
        recent_df.select("customer_id", "order_id").distinct(), "recent"
    )
    lookups = {
        "customer": filter_by_keys(stored_df, recent_df.select("customer_id")),
        "order": filter_by_keys(stored_df, recent_df.select("order_id")),
        "country_category": stored_df.filter(
            (F.col("country") == country) & (F.col("category") == category)
        ),
    }
    columns = (
        "order_id",
        "customer_id",
        "order_ts",
        "sku",
        "country",
        "category",
        "net_amount_eur",
    )
    labelled_dfs = (
        df.select(F.lit(name).alias("lookup"), *columns) for name, df in lookups.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def incremental_customer_spend(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY, batches: int = 3
) -> DataFrame:
    """Initialise spend from the booked lines, then convert and merge the staged lines in batches.

    The last batch is submitted twice to simulate a scheduler retrying after an unknown outcome.
    """
    spend = RunningSpend(Warehouse.at(spark, None))
    spend.open(_booked(spark, data_dir))
    staged_df = read_input(spark, data_dir, "staged_lines")
    rates = read_input(spark, data_dir, "rate_feed")
    calendar = build_calendar_for_lines(staged_df, rates, ConversionRules(today))
    named_batches = list(split_into_hash_batches(staged_df, batches).items())
    for batch_id, batch_df in named_batches + named_batches[-1:]:
        spend.merge(batch_id, converted_lines(with_eur_amounts(batch_df, calendar)))
    return spend.read()


def _booked(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "booked_lines")
