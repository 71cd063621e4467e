"""Suggestions for new cleaning rules, mined from the raw feed.

Each row contains the `rule` type, the `field` and `value` it applies to, the `suggestion`, the
number of affected `lines`, a `confidence` from 0 to 1, and an `already_known` flag.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.analytics.profiling import value_counts
from ledgerline.functions.numbers import parse_decimal, parse_whole
from ledgerline.functions.text import matches, strip
from ledgerline.functions.times import parse_day, parse_instant
from ledgerline.operators.cleaning import normalize_lines
from ledgerline.operators.medians import compute_group_medians
from ledgerline.plans.joins import join_lookup
from ledgerline.plans.sharing import add_optimizer_barrier
from ledgerline.rules import DEFAULT_CLEANING, CleaningRules
from ledgerline.schemas import PRICE, PRICE_KEY

# Categorical code columns, identifier columns, and attributes that may depend on an identifier.
CODE_COLUMNS = ("sku", "category", "status", "channel", "currency", "country")
IDENTIFYING_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_email",
    "sku",
    "product_name",
)
DESCRIPTIVE_COLUMNS = (*CODE_COLUMNS, "customer_id", "customer_email", "product_name")

_TREAT_AS_MISSING = "treat as missing"
_PARSERS = {
    "customer_id": parse_whole,
    "qty": parse_whole,
    "unit_price": lambda text: parse_decimal(text, PRICE),
    "order_ts": parse_instant,
    "fx_reference_date": parse_day,
}


@dataclass(frozen=True)
class SuggestionThresholds:
    """Thresholds a pattern must meet to be suggested as a rule."""

    # Minimum number of lines (or products, for prices) in which a placeholder must occur.
    min_occurrences: int = 3
    # Minimum share of a column's unparseable values that a text placeholder or format must cover.
    min_unreadable_share: float = 0.05
    # A price is an outlier if it is at least this many times above or below its product's median.
    price_factor: int = 20
    # Minimum share of products or keys for which a price placeholder or mapping must hold.
    min_confidence: float = 0.9


DEFAULT_THRESHOLDS = SuggestionThresholds()


def suggest_rules(
    raw_lines: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING,
    thresholds: SuggestionThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return all suggested placeholders, formats, spelling fixes and mappings."""
    lines = normalize_lines(raw_lines, rules)
    suggestions = (
        find_unparseable_values(lines, thresholds),
        find_price_placeholders(lines, rules, thresholds),
        find_spelling_variants(lines, rules),
        find_functional_dependencies(lines, thresholds),
    )
    return reduce(DataFrame.unionByName, suggestions)


def find_unparseable_values(
    lines: DataFrame, thresholds: SuggestionThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find recurring unparseable values in numeric, date and timestamp columns.

    Several values with the same pattern, such as `12,50` and `9,99`, suggest a `format` to support.
    A single recurring value, such as `n/a`, is reported as a `placeholder`.
    """
    unparseable_exprs = {
        name: F.when(F.isnull(parser(F.col(name))), strip(name))
        for name, parser in _PARSERS.items()
    }
    value_pattern = F.regexp_replace(
        F.regexp_replace("value", r"\p{L}+", "a"), r"\d+", "9"
    )
    unparseable = add_optimizer_barrier(
        value_counts(lines.withColumns(unparseable_exprs), list(_PARSERS))
    )
    unparseable = unparseable.dropna().withColumn("shape", value_pattern)
    formats = (
        unparseable.filter(F.col("shape").contains("9"))
        .groupBy("field", "shape")
        .agg(
            F.count("*").alias("values"),
            F.sum("lines").alias("lines"),
            F.max(F.struct("lines", "value"))["value"].alias("example"),
        )
        .filter(F.col("values") >= thresholds.min_occurrences)
    )
    placeholders = join_lookup(unparseable, formats, ["field", "shape"], "left_anti")
    candidates = placeholders.unionByName(formats, allowMissingColumns=True)
    field_totals = unparseable.groupBy("field").agg(F.sum("lines").alias("unreadable"))
    share = F.col("lines") / F.col("unreadable")
    recurring = join_lookup(candidates, field_totals, ["field"]).filter(
        (F.col("lines") >= thresholds.min_occurrences)
        & (share >= thresholds.min_unreadable_share)
    )
    return _format_suggestions(
        recurring.withColumn("value", F.coalesce("value", "shape")),
        F.when(F.isnull("example"), "placeholder").otherwise("format"),
        F.coalesce(
            F.concat(F.lit("read values like "), "example"), F.lit(_TREAT_AS_MISSING)
        ),
        share,
        F.lit(False),
    )


def find_price_placeholders(
    lines: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING,
    thresholds: SuggestionThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find positive prices that are shared by many products and are outliers for nearly all."""
    price = F.col("price")
    grouped = lines.groupBy(
        *PRICE_KEY, parse_decimal(F.col("unit_price"), PRICE).alias("price")
    )
    price_counts = add_optimizer_barrier(
        grouped.agg(F.count("*").alias("lines"))
    ).filter(price > 0)
    medians = compute_group_medians(
        price_counts, PRICE_KEY, "price", weight=F.col("lines")
    )
    median = F.col("median")
    is_outlier = (
        F.greatest(price, median) >= F.least(price, median) * thresholds.price_factor
    )
    price_stats = (
        join_lookup(price_counts, medians, PRICE_KEY, "inner")
        # Skip prices on at least half of a product's lines: they bias the median used to test them.
        .filter(F.col("lines") * 2 < F.col("values"))
        .groupBy(F.lit("unit_price").alias("field"), price.alias("value"))
        .agg(
            F.sum("lines").alias("lines"),
            F.count_if(is_outlier).alias("misfits"),
            F.count("*").alias("products"),
        )
    )
    confidence = F.col("misfits") / F.col("products")
    candidates = price_stats.filter(
        (F.col("misfits") >= thresholds.min_occurrences)
        & (confidence >= thresholds.min_confidence)
    )
    is_known = F.col("value").isin(*rules.placeholder_prices)
    return _format_suggestions(
        candidates, "placeholder", F.lit(_TREAT_AS_MISSING), confidence, is_known
    )


def find_spelling_variants(
    lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING
) -> DataFrame:
    """Find codes that differ from a more frequent one only in case, punctuation, O/0 or I/1.

    A well-formed SKU is never reported as a variant and takes precedence over any malformed one.
    """
    field, value = F.col("field"), F.col("value")
    normalized = F.upper(F.regexp_replace(value, r"[^\p{L}\p{N}]+", ""))
    is_valid_sku = (field == "sku") & matches(value, rules.sku_pattern)
    codes = (
        add_optimizer_barrier(value_counts(lines, CODE_COLUMNS))
        .withColumn("skeleton", F.translate(normalized, "OI", "01"))
        .filter(F.col("skeleton") != "")
    )
    canonical_codes = codes.groupBy("field", "skeleton").agg(
        F.max(F.struct(is_valid_sku, "lines", "value")).alias("usual")
    )
    canonical = F.col("usual")
    variants = join_lookup(
        codes.filter(~is_valid_sku), canonical_codes, ["field", "skeleton"]
    )
    return _format_suggestions(
        variants.filter(value != canonical["value"]),
        "spelling",
        canonical["value"],
        canonical["lines"] / (canonical["lines"] + F.col("lines")),
        (field == "sku") & value.isin(*rules.sku_fixes),
    )


def find_functional_dependencies(
    lines: DataFrame,
    thresholds: SuggestionThresholds = DEFAULT_THRESHOLDS,
    source_cols: Sequence[str] = IDENTIFYING_COLUMNS,
    target_cols: Sequence[str] = DESCRIPTIVE_COLUMNS,
) -> DataFrame:
    """Find approximate functional dependencies and count the nulls each could fill.

    Agreement is measured only on keys with two or more non-null values, which are compared by hash.
    """
    column_names = dict.fromkeys((*source_cols, *target_cols))
    hashed = lines.select(
        *(
            F.when(F.isnotnull(name), F.xxhash64(name)).alias(name)
            for name in column_names
        )
    )
    keys = F.array(
        *(
            F.struct(F.lit(name).alias("value"), F.col(name).alias("key"))
            for name in source_cols
        )
    )
    target_stats = (
        F.struct(
            F.lit(name).alias("field"),
            (F.min(name) == F.max(name)).alias("agrees"),
            F.count(name).alias("filled"),
            (F.count("*") - F.count(name)).alias("gaps"),
        )
        for name in target_cols
    )
    mappings = (
        hashed.select(F.inline(keys), *target_cols)
        .filter(F.isnotnull("key"))
        .groupBy("value", "key")
        .agg(F.array(*target_stats).alias("findings"))
        .select("value", F.inline("findings"))
        .filter("field != value")
        .groupBy("field", "value")
        .agg(
            F.expr("zeroifnull(sum(gaps) FILTER (WHERE agrees)) AS lines"),
            F.expr("avg(int(agrees)) FILTER (WHERE filled > 1) AS agreement"),
            F.expr("count_if(filled > 1) AS keys"),
        )
    )
    agreement = F.col("agreement")
    return _format_suggestions(
        mappings.filter(
            (agreement >= thresholds.min_confidence)
            & (F.col("keys") >= thresholds.min_occurrences)
        ),
        "mapping",
        F.format_string("fill %s from %s", "field", "value"),
        agreement,
        F.expr("field = 'category' AND value = 'sku'"),
    )


def _format_suggestions(
    candidates: DataFrame,
    rule: Column | str,
    suggestion: Column,
    confidence: Column,
    is_known: Column,
) -> DataFrame:
    return candidates.select(
        F.lit(rule).alias("rule"),
        "field",
        F.col("value").cast("string"),
        suggestion.alias("suggestion"),
        "lines",
        confidence.alias("confidence"),
        is_known.alias("already_known"),
    )
