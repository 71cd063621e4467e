"""Data quality checks for defects that remain after cleaning."""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.analytics import orders, prices, products, revenue
from ledgerline.operators.audits import find_arithmetic_errors, count_residual_defects
from ledgerline.sources.tables import read_input


def clean_output_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, invalid prices and malformed SKUs left in the staged lines."""
    return count_residual_defects(read_input(spark, data_dir, "staged_lines"))


def booked_amount_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every booked line's totals and sign, and count the mismatches by month."""
    return find_arithmetic_errors(read_input(spark, data_dir, "booked_lines"))


def malformed_sku_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely correction for each malformed SKU, to add to the known fixes."""
    return products.sku_corrections(read_input(spark, data_dir, "staged_lines"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced over 5x or under 1/5 of their median, e.g. misplaced decimal points."""
    return prices.find_price_outliers(read_input(spark, data_dir, "staged_lines"))


def clipped_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's plausible price range by removing outliers until none remain."""
    return prices.plausible_ranges(read_input(spark, data_dir, "staged_lines"))


def approx_price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median price in a single pass with bounded memory."""
    return prices.approx_median_prices(read_input(spark, data_dir, "staged_lines"))


def monthly_price_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose median price changed by 10% or more, making a global median unreliable."""
    return prices.median_price_changes(read_input(spark, data_dir, "staged_lines"))


def inconsistent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines have conflicting customer, currency, country or FX date values."""
    return orders.contradictory_orders(read_input(spark, data_dir, "staged_lines"))


def surviving_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booked lines that became duplicates only after repair, and the overstated revenue."""
    return orders.repeated_lines(read_input(spark, data_dir, "booked_lines"))


def match_refunds_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its preceding purchase to identify unmatched refunds."""
    return orders.refunds_with_purchases(read_input(spark, data_dir, "booked_lines"))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with over three times, or under a third of, a channel's recent volume."""
    return revenue.volume_anomalies(read_input(spark, data_dir, "booked_lines"))
