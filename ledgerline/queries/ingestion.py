"""Queries that ingest landed responses into tables and monitor the source's health."""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.analytics.source_health import arrival_lags, daily_health, field_types
from ledgerline.jobs.ingest import ingest_orders, ingest_rates
from ledgerline.jobs.merge import CurrentOrders
from ledgerline.operators.deliveries import VERSIONED_COLUMNS, build_order_versions
from ledgerline.sources.batches import split_into_range_batches
from ledgerline.sources.payloads import extract_payload_lines, validate_payloads
from ledgerline.sources.tables import read_input
from ledgerline.sources.warehouse import Warehouse


def ingest_order_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store records from valid JSON responses as raw text, and quarantine invalid responses."""
    payloads_df = read_input(spark, data_dir, "order_payloads")
    return ingest_orders(payloads_df, Warehouse.at(spark, out_dir)).rows


def ingest_rate_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the most recently delivered RON rate for each date from the CSV responses."""
    responses_df = read_input(spark, data_dir, "rate_files")
    return ingest_rates(responses_df, Warehouse.at(spark, out_dir)).rows


def payload_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each order response is a list of records, and report the reason if not."""
    validated_df = validate_payloads(read_input(spark, data_dir, "order_payloads"))
    return validated_df.select("payload_id", "verdict", "elements")


def daily_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily order feed health: errors, invalid and duplicate payloads, lines and gaps."""
    return daily_health(read_input(spark, data_dir, "order_payloads"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed fields and JSON types to detect drift from the declared schema."""
    return field_types(read_input(spark, data_dir, "order_payloads"))


def order_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by month and first-arrival lag, to help size the refresh lookback window."""
    return arrival_lags(read_input(spark, data_dir, "order_payloads"))


def upsert_redelivered_orders(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert the responses in batches into a table holding each order's latest delivery.

    The last batch is submitted twice to simulate a scheduler retrying an unacknowledged batch.
    """
    orders = CurrentOrders(Warehouse.at(spark, None))
    payloads_df = read_input(spark, data_dir, "order_payloads")
    named_batches = list(
        split_into_range_batches(
            payloads_df, payloads_df["payload_id"], batches
        ).items()
    )
    for batch_name, batch_df in named_batches + named_batches[-1:]:
        orders.merge(batch_name, batch_df)
    return orders.read()


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's change history across deliveries, with each version's validity period."""
    payloads_df = read_input(spark, data_dir, "order_payloads")
    return build_order_versions(
        extract_payload_lines(payloads_df, ["order_id", *VERSIONED_COLUMNS])
    )
