"""Queries that train models on the tables and return predictions alongside the ground truth."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerline.models.forecast import backtest_category_revenue
from ledgerline.models.products import estimate_prices, predict_categories
from ledgerline.models.refunds import score_refund_risk
from ledgerline.models.segments import segment_customers
from ledgerline.sources.tables import read_input


def predict_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each SKU's category from its names, to resolve missing or conflicting categories."""
    return predict_categories(read_input(spark, data_dir, "order_feed"))


def estimate_unresolved_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's price from its names and category, to cover SKUs with no valid price."""
    return estimate_prices(read_input(spark, data_dir, "order_feed"))


def refund_risk_scores(
    spark: SparkSession, data_dir: str, learn_before: date = date(2023, 1, 1)
) -> DataFrame:
    """Score the refund risk of later lines using the refund rate of similar earlier lines."""
    scored_df = score_refund_risk(
        read_input(spark, data_dir, "booked_lines"), learn_before
    )
    return scored_df.select(
        "order_id", "customer_id", "order_ts", "sku", "is_refund", "refund_probability"
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and net spend (RFM)."""
    return segment_customers(read_input(spark, data_dir, "booked_lines"))


def forecast_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each category's daily revenue forecast, holding out the last four weeks."""
    return backtest_category_revenue(read_input(spark, data_dir, "booked_lines"))
