"""Product lookups used for imputation, and how they change as new lines arrive."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.times import day_literal, utc_day
from ledgerline.operators.cleaning import (
    fix_skus,
    build_lookups_from_counts,
    needs_price_imputation,
    normalize_columns,
    normalize_lines,
    compute_price_medians,
    product_votes,
    parse_lines,
)
from ledgerline.operators.repair import impute_categories, impute_prices
from ledgerline.plans.scratch import materialize
from ledgerline.rules import DEFAULT_CLEANING, CleaningRules
from ledgerline.schemas import ORDER_COLUMNS, PRICE_KEY


def category_lookup(
    raw_lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING
) -> DataFrame:
    """Label each SKU's category `stable`, `conflict` or `unknown`, and count missing values."""
    pair_counts = fix_skus(
        normalize_columns(raw_lines.groupBy("sku", "category").count(), rules), rules
    )
    category_count = F.count_distinct("category")
    status = (
        F.when(category_count == 0, "unknown")
        .when(category_count == 1, "stable")
        .otherwise("conflict")
    )
    missing_count = F.when(F.isnull("category"), F.col("count")).otherwise(0)
    return (
        pair_counts.groupBy("sku")
        .agg(
            F.when(category_count == 1, F.max("category")).alias("category"),
            status.alias("verdict"),
            category_count.alias("categories"),
            F.sum("count").alias("lines"),
            F.sum(missing_count).alias("missing_lines"),
        )
        .dropna(subset=["sku"])
    )


def price_lookup(
    raw_lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING
) -> DataFrame:
    """Return the imputation median and the valid and invalid price counts per SKU and currency."""
    medians = compute_price_medians(
        parse_lines(normalize_lines(raw_lines, rules).distinct(), rules)
    )
    return medians.withColumnsRenamed(
        {"median": "median_price", "values": "valid_prices", "nulls": "invalid_prices"}
    )


def changed_repairs(
    lines: DataFrame, cutoff_date: date, rules: CleaningRules = DEFAULT_CLEANING
) -> DataFrame:
    """Find imputed values that newer data changes, for lines fetched before a UTC cutoff date.

    The old and new lookups share the same deduplicated lines, which are shuffled and parsed once.
    """
    is_old = (utc_day("fetched_at") < day_literal(cutoff_date)).alias("old")
    deduplicated = (
        normalize_lines(lines.select(*ORDER_COLUMNS, is_old), rules)
        .groupBy(*ORDER_COLUMNS)
        .agg(F.max("old").alias("old"))
    )
    parsed = parse_lines(deduplicated, rules)
    product_counts = product_votes(
        parsed, "old", needs_price_imputation().alias("lacks_unit_price")
    )
    product_counts = materialize(product_counts, "votes")

    incomplete = product_counts.withColumn("lacks_category", F.isnull("category"))
    incomplete = incomplete.filter("old AND (lacks_category OR lacks_unit_price)")
    for run, run_counts in {
        "old": product_counts.filter("old"),
        "new": product_counts,
    }.items():
        lookups = build_lookups_from_counts(run_counts)
        cleared = incomplete.withColumns(
            dict.fromkeys(("category", "unit_price"), F.lit(None))
        )
        imputed = impute_prices(impute_categories(cleared, lookups), lookups, rules)
        incomplete = imputed.withColumn(
            f"{run}_run", F.struct("category", "unit_price")
        )

    def diff_field(field: str) -> Column:
        old, new = (F.col(run)[field].cast("string") for run in ("old_run", "new_run"))
        entry = F.struct(
            F.lit(field).alias("field"), old.alias("old_value"), new.alias("new_value")
        )
        return F.when(F.col(f"lacks_{field}") & ~old.eqNullSafe(new), entry)

    return (
        incomplete.withColumn(
            "changes", F.array(diff_field("category"), diff_field("unit_price"))
        )
        .select(*PRICE_KEY, "lines", F.inline("changes"))
        .filter(F.isnotnull("field"))
        .groupBy("field", *PRICE_KEY, "old_value", "new_value")
        .agg(F.sum("lines").alias("lines"))
    )
