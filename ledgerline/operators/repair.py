"""Impute missing values from the line itself or from other lines for the same product."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import is_valid_price
from ledgerline.plans.joins import join_lookup, estimate_size_bytes
from ledgerline.rules import CleaningRules
from ledgerline.schemas import PRICE_KEY


@dataclass(frozen=True)
class RepairLookups:
    """Imputation lookup tables: a `category` per SKU and a `median` price per SKU and currency.

    `max_bytes` is an upper bound on the size of either lookup, if known.
    """

    categories: DataFrame
    medians: DataFrame
    max_bytes: int | None = None


def build_lookups_from_table(products_df: DataFrame) -> RepairLookups:
    """Build the lookups from a stored product table and estimate their size.

    The table has a `category` and a `median` per SKU and currency.
    """
    categories_df = products_df.select("sku", "category").distinct()
    return RepairLookups(categories_df, products_df, estimate_size_bytes(products_df))


def extract_id_from_email(email: Column, rules: CleaningRules) -> Column:
    """Extract the customer id from the first pattern match, or null on no match or overflow."""
    digits = F.regexp_extract(email, rules.email_id_pattern, 1)
    return F.when(digits != "", digits.try_cast("long"))


def get_unambiguous_mapping(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the keys that have exactly one distinct non-null value, along with that value.

    Keys with conflicting values are dropped, even if one value has a majority.
    """
    min_max_df = df.groupBy(key_col).agg(
        F.min(value_col).alias(value_col), F.max(value_col).alias("_last")
    )
    return min_max_df.filter(
        F.isnotnull(key_col) & (F.col(value_col) == F.col("_last"))
    ).drop("_last")


def impute_missing_values(
    lines: DataFrame, lookups: RepairLookups, rules: CleaningRules
) -> DataFrame:
    """Impute missing categories and prices."""
    return impute_prices(impute_categories(lines, lookups), lookups, rules)


def impute_categories(lines: DataFrame, lookups: RepairLookups) -> DataFrame:
    """Fill null categories from the SKU lookup. Existing categories are never overwritten."""
    lookup_df = lookups.categories.select("sku", F.col("category").alias("_learned"))
    return (
        join_lookup(lines, lookup_df, ["sku"], max_bytes=lookups.max_bytes)
        .withColumn("category", F.coalesce("category", "_learned"))
        .drop("_learned")
    )


def impute_prices(
    lines: DataFrame, lookups: RepairLookups, rules: CleaningRules
) -> DataFrame:
    """Fill null prices with the median for the SKU and currency, if it is a valid price."""
    median = F.col("median")
    valid_median = F.when(is_valid_price(median, rules.placeholder_prices), median)
    lookup_df = lookups.medians.select(*PRICE_KEY, valid_median.alias("_learned"))
    return (
        join_lookup(lines, lookup_df, PRICE_KEY, max_bytes=lookups.max_bytes)
        .withColumn("unit_price", F.coalesce("unit_price", "_learned"))
        .drop("_learned")
    )
