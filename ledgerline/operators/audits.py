"""Audit reports for the cleaning steps and data quality checks on their output."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import gross_eur, line_total, signed, sum_or_zero
from ledgerline.functions.numbers import is_fractional
from ledgerline.functions.text import column_named, matches, strip
from ledgerline.functions.times import utc_month
from ledgerline.operators.cleaning import (
    CATEGORY_MISSING,
    COPY_COUNT,
    ID_MISSING,
    REJECT_REASON,
    FILTER_REASON,
    SKU_FIXED,
    get_raw_column,
    needs_price_imputation,
    get_defect_reason,
)
from ledgerline.rules import DEFAULT_CLEANING, EUR, CleaningRules


def count_cleaning_steps(validated: DataFrame) -> DataFrame:
    """Return one row of repair and removal counts per step, reconciling raw and clean rows."""
    reason = F.col(REJECT_REASON)
    conditions = {
        "skus_fixed": F.col(SKU_FIXED),
        "ids_missing": F.col(ID_MISSING),
        "categories_missing": F.col(CATEGORY_MISSING),
        "test_rows": reason == "test",
        "null_status": reason == "null_status",
        "invalid_qty": reason == "invalid_qty",
        "invalid_prices": needs_price_imputation(),
        "prices_repaired": needs_price_imputation() & F.isnotnull("unit_price"),
        "prices_unresolved": reason == "unresolved_price",
        "invalid_dates": reason == "invalid_date",
        "incomplete": reason == "incomplete",
        "clean_rows": F.isnull(reason),
    }
    raw_count = F.zeroifnull(F.sum(COPY_COUNT))
    return validated.agg(
        raw_count.alias("raw_rows"),
        (raw_count - F.count("*")).alias("duplicates"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def get_repaired_values(validated: DataFrame) -> DataFrame:
    """Return one row per repair with the old and new text, even if the line is rejected later."""
    needs_repair = {
        "sku": F.col(SKU_FIXED),
        "customer_id": F.col(ID_MISSING),
        "category": F.col(CATEGORY_MISSING),
        "unit_price": needs_price_imputation(),
    }

    def build_entry(field: str) -> Column:
        entry = F.struct(
            F.lit(field).alias("field"),
            get_raw_column(field).alias("old_value"),
            F.col(field).cast("string").alias("new_value"),
        )
        return F.when(needs_repair[field] & F.isnotnull(field), entry)

    entries = validated.select(
        "order_id", "sku", F.inline(F.array(*map(build_entry, needs_repair)))
    )
    return entries.filter(F.isnotnull("field"))


def find_incomplete_orders(validated: DataFrame) -> DataFrame:
    """Return line counts for orders that lost lines other than duplicates and test lines."""
    order_counts = (
        validated.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.sum(COPY_COUNT).alias("raw_lines"),
            F.count("*").alias("distinct_lines"),
            F.count_if(F.col(REJECT_REASON) == "test").alias("test_lines"),
            F.count_if(F.isnull(REJECT_REASON)).alias("clean_lines"),
        )
    )
    outcome = F.when(F.col("clean_lines") == 0, "lost").otherwise("partial")
    incomplete_orders = order_counts.filter("distinct_lines > test_lines + clean_lines")
    return incomplete_orders.withColumn("outcome", outcome)


def summarize_rejected_amounts(validated: DataFrame) -> DataFrame:
    """Count rejected lines per reason and currency, and sum the amounts that can be computed."""
    qty = F.col("qty")
    amount = F.when(qty > 0, line_total(qty, F.col("unit_price")))
    return (
        validated.filter(F.isnotnull(REJECT_REASON))
        .groupBy(F.col(REJECT_REASON).alias("reason"), "currency")
        .agg(
            F.count("*").alias("lines"),
            F.count(amount).alias("valued_lines"),
            sum_or_zero(amount).alias("total_original"),
        )
    )


def count_fractional_values(
    validated: DataFrame, rules: CleaningRules = DEFAULT_CLEANING
) -> DataFrame:
    """Count fractional customer IDs and lines rejected only for a fractional quantity, in one row.

    Either suggests that a source column has changed meaning, so strict cleaning fails on them.
    """
    qty = get_raw_column("qty")
    is_positive_fraction = is_fractional(qty) & ~strip(qty).startswith("-")
    only_qty_fails = (F.col(FILTER_REASON) == "invalid_qty") & F.isnull(
        get_defect_reason(rules)
    )
    return validated.agg(
        F.count_if(
            F.col(ID_MISSING) & is_fractional(get_raw_column("customer_id"))
        ).alias("fractional_customer_ids"),
        F.count_if(only_qty_fails & is_positive_fraction).alias(
            "fractional_quantities"
        ),
    )


def null_cells(df: DataFrame) -> Column:
    """Return an aggregate expression that counts nulls across all columns."""
    non_null_count = reduce(add, (F.count(column_named(name)) for name in df.columns))
    return (F.count("*") * len(df.columns) - non_null_count).alias("null_cells")


def count_residual_defects(
    clean: DataFrame, rules: CleaningRules = DEFAULT_CLEANING
) -> DataFrame:
    """Return one row counting the defects left in clean lines, without removing any lines."""
    price = F.col("unit_price")
    return clean.agg(
        F.count("*").alias("lines"),
        null_cells(clean),
        F.count_if(price.isin(*rules.placeholder_prices)).alias("sentinel_prices"),
        F.count_if(price <= 0).alias("nonpositive_prices"),
        F.count_if(~matches("sku", rules.sku_pattern)).alias("malformed_skus"),
    )


def compute_control_totals(clean: DataFrame) -> DataFrame:
    """Compute totals per country and currency to detect data loss or corruption between stages."""
    return clean.groupBy("country", "currency").agg(
        F.count("*").alias("lines"),
        null_cells(clean),
        F.zeroifnull(F.sum(F.length("product_name"))).alias("name_chars"),
        F.sum("qty").alias("total_qty"),
        F.sum("line_total_original").alias("total_original"),
        F.max("order_ts").alias("last_order_ts"),
    )


def find_arithmetic_errors(converted: DataFrame) -> DataFrame:
    """Count lines per order month whose stored amounts differ from the recomputed values."""
    checks = {
        "wrong_line_totals": (
            "line_total_original",
            line_total(F.col("qty"), F.col("unit_price")),
        ),
        "wrong_eur_totals": ("line_total_eur", gross_eur(F.col("fx_rate_to_eur"))),
        "wrong_net_amounts": ("net_amount_eur", signed(F.col("line_total_eur"))),
    }
    error_counts = (
        F.count_if(~F.col(stored_col).eqNullSafe(expected)).alias(name)
        for name, (stored_col, expected) in checks.items()
    )
    bad_eur_rate = (F.col("currency") == EUR) & (F.col("fx_rate_to_eur") != 1)
    return converted.groupBy(utc_month("order_ts").alias("order_month")).agg(
        F.count("*").alias("lines"),
        *error_counts,
        F.count_if(bad_eur_rate).alias("wrong_eur_rates"),
    )
