"""Queries that clean and profile the raw feed, and expose the derived lookups and audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerline.analytics import lookups, profiling
from ledgerline.analytics.rule_mining import suggest_rules
from ledgerline.jobs.clean import clean_orders, quarantine_rejects
from ledgerline.jobs.readmit import QuarantineReprocessor
from ledgerline.operators import audits
from ledgerline.operators.cleaning import clean_and_validate_lines, normalize_lines
from ledgerline.operators.normalize import deduplicate_with_counts
from ledgerline.schemas import ORDER_COLUMNS
from ledgerline.sources.payloads import extract_payload_lines
from ledgerline.sources.tables import read_input
from ledgerline.sources.warehouse import Warehouse


def clean_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize, deduplicate, repair and filter the feed, export the result and log the audit."""
    return clean_orders(
        _read_order_feed(spark, data_dir), Warehouse.at(spark, out_dir)
    ).rows


def dedup_normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, ignoring case and surrounding whitespace, and count their occurrences."""
    return deduplicate_with_counts(
        normalize_lines(_read_order_feed(spark, data_dir)), together="order_id"
    )


def parse_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct timestamp string to UTC and show which ones fail."""
    return profiling.parse_distinct_timestamps(_read_order_feed(spark, data_dir))


def rescue_free_form_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse timestamps that fail the standard formats, allowing month names and AM/PM."""
    return profiling.nonstandard_timestamps(_read_order_feed(spark, data_dir))


def recover_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw customer id, falling back to the email, and report the id's source."""
    return profiling.customer_id_sources(_read_order_feed(spark, data_dir))


def sku_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the category imputed for each SKU, or the reason there is none."""
    return lookups.category_lookup(_read_order_feed(spark, data_dir))


def sku_price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exact median used to replace invalid prices for each SKU and currency."""
    return lookups.price_lookup(_read_order_feed(spark, data_dir))


def repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the before and after values of every repair made during cleaning."""
    return audits.get_repaired_values(
        clean_and_validate_lines(_read_order_feed(spark, data_dir))
    )


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected lines with their raw values and first rejection reason."""
    validated = clean_and_validate_lines(_read_order_feed(spark, data_dir))
    return quarantine_rejects(validated, Warehouse.at(spark, out_dir)).rows


def readmit_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed, then reprocess quarantined lines with parseable free-form timestamps."""
    reprocessor = QuarantineReprocessor(Warehouse.at(spark, None))
    reprocessor.open(_read_order_feed(spark, data_dir))
    return reprocessor.readmit("free-form-times").rows


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cleaning step removed or repaired, reconciling raw and clean counts."""
    return audits.count_cleaning_steps(
        clean_and_validate_lines(_read_order_feed(spark, data_dir))
    )


def partly_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders that had some or all of their lines rejected during cleaning."""
    return audits.find_incomplete_orders(
        clean_and_validate_lines(_read_order_feed(spark, data_dir))
    )


def rejected_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the monetary value of rejected lines to prioritize data quality fixes."""
    return audits.summarize_rejected_amounts(
        clean_and_validate_lines(_read_order_feed(spark, data_dir))
    )


def fractional_value_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fractional ids and quantities that would fail strict cleaning."""
    return audits.count_fractional_values(
        clean_and_validate_lines(_read_order_feed(spark, data_dir))
    )


def repair_drift(
    spark: SparkSession, data_dir: str, last_run_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Show which repairs from an earlier run would change given the lines received since."""
    lines = extract_payload_lines(read_input(spark, data_dir, "order_payloads"))
    return lookups.changed_repairs(lines, last_run_before)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing values, padding, cardinality, longest value and mode."""
    return profiling.column_profile(_read_order_feed(spark, data_dir), ORDER_COLUMNS)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer ids, emails and SKUs that appear in at least 1% of the raw lines."""
    return profiling.find_heavy_hitters(
        _read_order_feed(spark, data_dir), ["customer_id", "customer_email", "sku"]
    )


def suggest_cleaning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the feed for placeholder values, spelling variants and functional dependencies."""
    return suggest_rules(_read_order_feed(spark, data_dir))


def _read_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "order_feed")
