"""Cleaning of raw order lines: normalise, deduplicate, type, repair, judge.

No line is filtered on the way. Each distinct line keeps its text as received and gets the first
reason to reject it, so the clean table, the quarantine, the repair log and the audit are all views
of the same judged lines and cannot disagree.

The order of the steps is part of the result:

- Copies are merged before SKUs are fixed and values are parsed, so lines that spell a SKU or a
  time differently both survive.
- Every line votes on its SKU's category, even a test line.
- A line votes on the median price if its status and quantity pass, even if it is rejected later.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.free_form_times import (
    parse_free_form_day,
    parse_free_form_instant,
)
from ledgerline.functions.money import is_valid_price, line_total
from ledgerline.functions.numbers import parse_decimal, parse_whole
from ledgerline.functions.text import column_named, remap
from ledgerline.functions.times import parse_day, parse_instant
from ledgerline.operators.medians import compute_group_medians
from ledgerline.operators.normalize import deduplicate_with_counts, normalize_text
from ledgerline.operators.repair import (
    RepairLookups,
    impute_missing_values,
    extract_id_from_email,
    get_unambiguous_mapping,
)
from ledgerline.plans.joins import estimate_size_bytes
from ledgerline.plans.sharing import add_optimizer_barrier
from ledgerline.rules import DEFAULT_CLEANING, CleaningRules
from ledgerline.schemas import PRICE, PRICE_KEY, RAW_LINE_SCHEMA, conform_to_schema

# Working columns of judged lines. The underscore keeps them apart from the feed's own columns.
COPY_COUNT = "_copies"
SKU_FIXED = "_sku_fixed"
ID_MISSING = "_id_missing"
CATEGORY_MISSING = "_category_missing"
PRICE_INVALID = "_price_invalid"
FILTER_REASON = "_screened_out"
REJECT_REASON = "_reason"
_QUALITY_FLAGS = (SKU_FIXED, ID_MISSING, CATEGORY_MISSING, PRICE_INVALID)
_PARSED_COLUMNS = ("customer_id", "order_ts", "qty", "unit_price", "fx_reference_date")
_RAW_COLUMN_NAMES = {
    name: f"_received_{name}" for name in ("sku", "category", *_PARSED_COLUMNS)
}
_WORKING_COLUMNS = (
    COPY_COUNT,
    *_QUALITY_FLAGS,
    FILTER_REASON,
    REJECT_REASON,
    *_RAW_COLUMN_NAMES.values(),
)


def clean_lines(raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Raw order lines in, clean order lines out."""
    return get_valid_lines(clean_and_validate_lines(raw, rules))


def clean_and_validate_lines(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING
) -> DataFrame:
    """Every distinct line of the feed, typed, repaired and judged.

    Intact lines are shuffled once, for deduplication; the medians and the lines with a gap read
    that same shuffle. Categories come from a scan of two columns.
    """
    distinct = deduplicate_with_counts(
        normalize_lines(raw, rules), COPY_COUNT, together="order_id"
    )
    typed = parse_lines(distinct, rules)
    spellings = add_optimizer_barrier(
        conform_to_schema(raw, RAW_LINE_SCHEMA).select("sku", "category").distinct()
    )
    products = fix_skus(normalize_columns(spellings, rules), rules)
    lookups = RepairLookups(
        get_unambiguous_mapping(products, "sku", "category"),
        compute_price_medians(typed),
    )
    return repair_and_validate(typed, lookups, rules)


def get_valid_lines(judged: DataFrame) -> DataFrame:
    """The lines that passed, each with its total in its own currency."""
    return (
        judged.filter(F.isnull(REJECT_REASON))
        .drop(*_WORKING_COLUMNS)
        .withColumn(
            "line_total_original", line_total(F.col("qty"), F.col("unit_price"))
        )
    )


def get_rejected_lines(judged: DataFrame) -> DataFrame:
    """The lines that failed, as the source sent them, with the `reason`."""
    return restore_raw_lines(judged.filter(F.isnotnull(REJECT_REASON)))


def restore_raw_lines(judged: DataFrame) -> DataFrame:
    """The lines as the source sent them, with the `reason` to reject them, if any."""
    restored = {name: get_raw_column(name) for name in _RAW_COLUMN_NAMES}
    return judged.withColumns({**restored, "reason": F.col(REJECT_REASON)}).drop(
        *_WORKING_COLUMNS
    )


def drop_raw_columns(typed: DataFrame) -> DataFrame:
    """Only the parsed values, for work that never looks at what the source wrote."""
    return typed.drop(*_RAW_COLUMN_NAMES.values())


def clear_unused_raw_values(judged: DataFrame) -> DataFrame:
    """Forget the received text of lines that were neither repaired nor rejected, to store less."""
    worth_keeping = reduce(or_, map(F.col, _QUALITY_FLAGS), F.isnotnull(REJECT_REASON))
    texts = {
        name: F.when(worth_keeping, F.col(name)) for name in _RAW_COLUMN_NAMES.values()
    }
    return judged.withColumns(texts)


def normalize_lines(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING
) -> DataFrame:
    """Check for the order columns and normalise the text. Further columns pass through."""
    return normalize_columns(conform_to_schema(raw, RAW_LINE_SCHEMA), rules)


def normalize_columns(
    rows: DataFrame, rules: CleaningRules = DEFAULT_CLEANING
) -> DataFrame:
    """Normalise whichever of the order columns the rows have."""
    return normalize_text(
        rows, rules.strip_columns, rules.lower_columns, rules.upper_columns
    )


def fix_skus(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Replace the known misspellings of product codes."""
    return lines.withColumn("sku", remap(F.col("sku"), rules.sku_fixes))


def parse_price(text: Column, rules: CleaningRules = DEFAULT_CLEANING) -> Column:
    """The price in the text; null if it is unreadable, not positive or a placeholder."""
    price = parse_decimal(text, PRICE)
    return F.when(is_valid_price(price, rules.placeholder_prices), price)


def parse_lines(lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """All that needs no other line: fix SKUs, parse values, recover ids, screen out non-sales."""
    order_ts = parse_instant(F.col("order_ts"))
    fx_date = parse_day(F.col("fx_reference_date"))
    if rules.free_form_times:
        order_ts = F.coalesce(order_ts, parse_free_form_instant(F.col("order_ts")))
        fx_date = F.coalesce(fx_date, parse_free_form_day(F.col("fx_reference_date")))
    # Lines are told apart by their price. The fence keeps its parsing out of every such filter.
    priced = add_optimizer_barrier(
        lines.withColumn("_price", parse_price(F.col("unit_price"), rules))
    )
    kept_text = priced.withColumns(
        {copy: F.col(name) for name, copy in _RAW_COLUMN_NAMES.items()}
    )
    parsed = fix_skus(kept_text, rules).withColumns(
        {
            "customer_id": parse_whole(F.col("customer_id")),
            "order_ts": order_ts,
            "qty": parse_whole(F.col("qty")),
            "unit_price": F.col("_price"),
            "fx_reference_date": fx_date,
        }
    )
    return parsed.drop("_price").withColumns(
        {
            "customer_id": F.coalesce(
                "customer_id", extract_id_from_email(F.col("customer_email"), rules)
            ),
            SKU_FIXED: F.col("sku") != get_raw_column("sku"),
            ID_MISSING: F.isnull("customer_id"),
            CATEGORY_MISSING: F.isnull("category"),
            PRICE_INVALID: F.isnull("unit_price"),
            FILTER_REASON: F.when(F.col("status") == rules.test_status, "test")
            .when(F.isnull("status"), "null_status")
            .when(F.zeroifnull("qty") <= 0, "invalid_qty"),
        }
    )


def get_raw_column(name: str) -> Column:
    """An order column of a typed line as it was at deduplication, before any parsing or repair."""
    return column_named(_RAW_COLUMN_NAMES.get(name, name))


def needs_price_imputation() -> Column:
    """True on typed lines that passed screening but came without a valid price."""
    return F.col(PRICE_INVALID) & F.isnull(FILTER_REASON)


def compute_price_medians(typed: DataFrame) -> DataFrame:
    """The `median` valid price per SKU and currency, over the lines that passed screening."""
    votes = add_optimizer_barrier(typed.select(*PRICE_KEY, "unit_price", FILTER_REASON))
    return compute_group_medians(
        votes.filter(F.isnull(FILTER_REASON)), PRICE_KEY, "unit_price"
    )


def product_votes(typed: DataFrame, *apart_by: Column | str) -> DataFrame:
    """Count the `lines` per SKU, currency, category and voting price.

    This is all that repairs learn from, and the counts of two sets of lines can be added up.
    """
    price = F.when(F.isnull(FILTER_REASON), F.col("unit_price")).alias("unit_price")
    return typed.groupBy(*PRICE_KEY, "category", price, *apart_by).agg(
        F.count("*").alias("lines")
    )


def build_lookups_from_counts(votes: DataFrame) -> RepairLookups:
    """The categories and medians that the `product_votes` lead to."""
    return RepairLookups(
        categories=get_unambiguous_mapping(votes, "sku", "category"),
        medians=compute_group_medians(
            votes, PRICE_KEY, "unit_price", weight=F.col("lines")
        ),
        max_bytes=estimate_size_bytes(votes.select(*PRICE_KEY, "category")),
    )


def build_product_table(votes: DataFrame) -> DataFrame:
    """What the `product_votes` lead to, as one row per SKU and currency that can be stored."""
    categories = get_unambiguous_mapping(votes, "sku", "category")
    medians = compute_group_medians(
        votes, PRICE_KEY, "unit_price", weight=F.col("lines")
    )
    products = votes.select(*PRICE_KEY).distinct().join(categories, "sku", "left")
    return products.join(medians.select(*PRICE_KEY, "median"), list(PRICE_KEY), "left")


def repair_and_validate(
    typed: DataFrame, lookups: RepairLookups, rules: CleaningRules = DEFAULT_CLEANING
) -> DataFrame:
    """Fill categories and prices from the lookups, then give each line its verdict.

    Only the few lines with a gap are joined, so a large catalogue never shuffles the others.
    """
    has_gap = F.col(CATEGORY_MISSING) | F.col(PRICE_INVALID)
    repaired = impute_missing_values(typed.filter(has_gap), lookups, rules)
    return with_reject_reason(
        add_optimizer_barrier(typed.filter(~has_gap).unionByName(repaired)), rules
    )


def undo_repairs(judged: DataFrame) -> DataFrame:
    """Take back what was learned from other lines, so that it can be filled in anew."""
    own_price = F.when(~F.col(PRICE_INVALID), F.col("unit_price"))
    own_category = F.when(~F.col(CATEGORY_MISSING), F.col("category"))
    return judged.withColumns({"category": own_category, "unit_price": own_price})


def with_reject_reason(
    typed: DataFrame, rules: CleaningRules = DEFAULT_CLEANING
) -> DataFrame:
    """Add the first reason to reject each line as it stands; null if there is none."""
    return typed.withColumn(
        REJECT_REASON, F.coalesce(FILTER_REASON, get_defect_reason(rules))
    )


def get_defect_reason(rules: CleaningRules = DEFAULT_CLEANING) -> Column:
    """Why a repaired line is unusable, leaving its status and quantity aside; null if it is not."""
    incomplete = reduce(or_, map(F.isnull, rules.required_columns), F.lit(False))
    return (
        F.when(F.isnull("unit_price"), "unresolved_price")
        .when(F.isnull("order_ts") | F.isnull("fx_reference_date"), "invalid_date")
        .when(incomplete, "incomplete")
    )
