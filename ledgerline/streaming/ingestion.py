"""Streaming ingestion and data quality monitoring for order responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import is_missing
from ledgerline.functions.times import utc_day
from ledgerline.operators.cleaning import normalize_lines
from ledgerline.plans.sharing import cached
from ledgerline.rules import DEFAULT_CLEANING, CleaningRules
from ledgerline.schemas import ORDER_COLUMNS, RAW_LINE_SCHEMA
from ledgerline.sources.payloads import (
    explode_records,
    parse_payloads,
    extract_payload_lines,
    get_rejected_payloads,
)
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.distinct import append_new_lines, distinct_lines_table
from ledgerline.streaming.job import StreamingJob, upsert_to_table, stream_writer


def ingest_distinct_lines(
    payloads: DataFrame, warehouse: Warehouse, rules: CleaningRules = DEFAULT_CLEANING
) -> StreamingJob:
    """Append normalised, deduplicated lines and quarantine rejected payloads."""
    table = distinct_lines_table(warehouse, "distinct_lines")
    quarantine = warehouse.incremental("refused_payloads")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(parse_payloads(batch)) as parsed:
            lines = normalize_lines(
                explode_records(parsed).select(*ORDER_COLUMNS), rules
            )
            append_new_lines(table, lines, batch_id)
            quarantine.merge(batch_id, get_rejected_payloads(parsed))

    writer = stream_writer(payloads, warehouse, "distinct_lines").foreachBatch(
        process_batch
    )
    return StreamingJob([writer], lambda: table.read(RAW_LINE_SCHEMA))


def watch_missing_values(
    payloads: DataFrame, warehouse: Warehouse, tolerated_percent: int = 5
) -> StreamingJob:
    """Count missing values per fetch day and field, setting `alert` above `tolerated_percent`."""
    counters = (
        F.struct(
            F.lit(name).alias("field"),
            F.count("*").alias("lines"),
            F.count_if(is_missing(F.col(name))).alias("missing_lines"),
        )
        for name in ORDER_COLUMNS
    )
    field_stats = (
        extract_payload_lines(payloads)
        .groupBy(utc_day("fetched_at").alias("fetch_day"))
        .agg(F.array(*counters).alias("counters"))
        .select("fetch_day", F.inline("counters"))
        .withColumn(
            "alert", F.col("missing_lines") * 100 > F.col("lines") * tolerated_percent
        )
    )
    return upsert_to_table(field_stats, warehouse, "missing_values", ["fetch_day"])
