"""Streaming job entry points. Each replays a full input table with one stop and restart."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.queries import DEFAULT_TODAY
from ledgerline.rules import ConversionRules
from ledgerline.sources.tables import INPUT_TABLES, input_path, read_input
from ledgerline.streaming import totals
from ledgerline.streaming.cleaning import clean_arriving_lines
from ledgerline.streaming.conversion import (
    convert_arriving_lines,
    reprice_as_rates_arrive,
)
from ledgerline.streaming.ingestion import ingest_distinct_lines, watch_missing_values
from ledgerline.streaming.replay import replay


def stream_ingest_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines from incoming responses and append only the new ones."""
    return _replay_input_table(spark, data_dir, "order_payloads", ingest_distinct_lines)


def stream_missing_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per day and field in incoming responses, and alert above 5%."""
    return _replay_input_table(spark, data_dir, "order_payloads", watch_missing_values)


def stream_clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the clean lines as raw lines arrive, revising earlier repairs."""
    return _replay_input_table(spark, data_dir, "order_feed", clean_arriving_lines)


def stream_convert_to_eur(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Convert incoming clean lines at the stored rates, and quarantine those without a rate."""
    rates = read_input(spark, data_dir, "rate_feed")
    job = partial(convert_arriving_lines, published=rates, rules=ConversionRules(today))
    return _replay_input_table(spark, data_dir, "staged_lines", job)


def stream_rate_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice the stored RON revenue per day as new, late and corrected rates arrive."""
    job = partial(
        reprice_as_rates_arrive, lines=read_input(spark, data_dir, "staged_lines")
    )
    return _replay_input_table(spark, data_dir, "rate_feed", job)


def stream_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's net spend as converted lines arrive."""
    columns = ["customer_id", "customer_email", "order_ts", "net_amount_eur"]
    return _replay_input_table(
        spark, data_dir, "booked_lines", totals.keep_customer_spend, columns
    )


def stream_country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the country ranking as purchases and refunds move revenue across the threshold."""
    columns = ["country", "category", "net_amount_eur"]
    return _replay_input_table(
        spark, data_dir, "booked_lines", totals.keep_country_ranking, columns
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update revenue per day, country and category, including arbitrarily late data."""
    columns = ["order_ts", "country", "category", "line_total_eur", "net_amount_eur"]
    return _replay_input_table(
        spark, data_dir, "booked_lines", totals.keep_daily_revenue, columns
    )


def _replay_input_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    build_job: Callable,
    columns: Sequence[str] = (),
) -> DataFrame:
    table_schema = INPUT_TABLES[table]
    schema = StructType([table_schema[name] for name in columns or table_schema.names])
    return replay(spark, input_path(data_dir, table), schema, build_job)
