"""Order-level analytics: totals, refunds, and conflicting or duplicate lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import is_refund, refunded_total, total, sum_or_zero
from ledgerline.functions.times import utc_day
from ledgerline.operators.normalize import deduplicate_with_counts
from ledgerline.operators.ordered import asof_join
from ledgerline.schemas import TOTAL

# Columns that should be constant within an order, keyed by the alias of their distinct count.
_ORDER_LEVEL_COLUMNS = {
    "customers": "customer_id",
    "currencies": "currency",
    "countries": "country",
    "fx_dates": "fx_reference_date",
}


def order_summaries(lines: DataFrame) -> DataFrame:
    """Return one row per order with its totals and refund state (`none`, `partial` or `full`)."""
    first_line = F.min(F.struct("order_ts", "customer_id"))
    purchased = sum_or_zero(F.when(~is_refund(), F.col("line_total_eur")))
    refunded = refunded_total()
    refund_state = F.when(~F.bool_or(is_refund()), "none").when(
        refunded >= purchased, "full"
    )
    return (
        lines.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            first_line["customer_id"].alias("customer_id"),
            first_line["order_ts"].alias("ordered_at"),
            F.count("*").alias("lines"),
            F.count_distinct("sku").alias("skus"),
            purchased.alias("purchased_eur"),
            refunded.alias("refunded_eur"),
            total("net_amount_eur").alias("net_eur"),
            refund_state.otherwise("partial").alias("refund_state"),
        )
    )


def contradictory_orders(lines: DataFrame) -> DataFrame:
    """Find orders whose lines have more than one customer, currency, country or FX date.

    Lines are pre-aggregated, so the four distinct counts process about one row per order.
    """
    lines_with_id = lines.filter(F.isnotnull("order_id"))
    grouped = lines_with_id.groupBy("order_id", *_ORDER_LEVEL_COLUMNS.values())
    distinct_counts = (
        F.count_distinct(column).alias(name)
        for name, column in _ORDER_LEVEL_COLUMNS.items()
    )
    orders = (
        grouped.count()
        .groupBy("order_id")
        .agg(F.sum("count").alias("lines"), *distinct_counts)
    )
    return orders.filter(F.greatest(*_ORDER_LEVEL_COLUMNS) > 1)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Find duplicate lines and the amount by which they overstate revenue."""
    extra_copies = (F.col("copies") - 1).cast("decimal(19,0)")
    return (
        deduplicate_with_counts(lines)
        .filter("copies > 1")
        .select(
            "order_id", "customer_id", "order_ts", "sku", "net_amount_eur", "copies"
        )
        .withColumn(
            "overstated_eur", (F.col("net_amount_eur") * extra_copies).cast(TOTAL)
        )
    )


def refunds_with_purchases(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """As-of join each refund to the customer's latest purchase of the SKU (nulls if unmatched)."""
    join_keys = ["customer_id", "sku"]
    refunds = lines.filter(is_refund()).selectExpr(
        "order_id",
        *join_keys,
        *extra_cols,
        "order_ts AS refund_ts",
        "line_total_eur AS refund_eur"
    )
    purchases = lines.filter(~is_refund()).selectExpr(
        *join_keys, "order_ts AS purchase_ts", "line_total_eur AS purchase_eur"
    )
    return asof_join(refunds, purchases, join_keys, "refund_ts", "purchase_ts")


def refund_timing(
    lines: DataFrame, quick_days: int = 14, late_days: int = 60
) -> DataFrame:
    """Summarize UTC days from purchase to refund per category, and report unmatched refunds."""
    days_to_refund = F.date_diff(utc_day("refund_ts"), utc_day("purchase_ts"))
    is_unmatched = F.isnull("purchase_ts")
    return (
        refunds_with_purchases(lines, "category")
        .groupBy("category")
        .agg(
            F.count("*").alias("refunds"),
            F.count_if(days_to_refund <= quick_days).alias("quick"),
            F.count_if(days_to_refund > late_days).alias("late"),
            F.avg(days_to_refund).alias("mean_days"),
            F.count_if(is_unmatched).alias("unmatched"),
            sum_or_zero(F.when(is_unmatched, F.col("refund_eur"))).alias(
                "unmatched_eur"
            ),
        )
    )
