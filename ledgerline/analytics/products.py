"""Product analytics: best sellers, refund rates, market basket analysis and SKU corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import is_refund, refunded_total, signed, total
from ledgerline.functions.text import normalize_code, matches
from ledgerline.operators.baskets import find_frequent_pairs
from ledgerline.plans.joins import join_lookup
from ledgerline.plans.scratch import materialize
from ledgerline.plans.sharing import add_optimizer_barrier
from ledgerline.rules import DEFAULT_CLEANING, CleaningRules


def best_sellers(lines: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` SKUs by net revenue for each country and category.

    Each task keeps only its local top N per group before the ranking shuffle.
    """
    group_cols = ["country", "category"]
    sales = lines.groupBy(*group_cols, "sku").agg(
        total("net_amount_eur").alias("net_eur"),
        F.sum(signed(F.col("qty"))).alias("net_units"),
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("net_eur"), "sku")
    )
    ranked = sales.select(
        *group_cols, rank.alias("sku_rank"), "sku", "net_eur", "net_units"
    )
    return ranked.filter(F.col("sku_rank") <= top_n)


def refund_rates(lines: DataFrame) -> DataFrame:
    """Compute the share of refunded lines for each SKU and for its category."""
    products = add_optimizer_barrier(
        lines.groupBy("category", "sku").agg(
            F.count("*").alias("lines"),
            F.count_if(is_refund()).alias("refunded_lines"),
            refunded_total().alias("refunded_eur"),
        )
    )
    category_rates = products.groupBy("category").agg(
        (F.sum("refunded_lines") / F.sum("lines")).alias("category_refund_rate")
    )
    product_rates = products.withColumn(
        "refund_rate", F.col("refunded_lines") / F.col("lines")
    )
    return join_lookup(product_rates, category_rates, ["category"])


def bought_together(lines: DataFrame) -> DataFrame:
    """Find SKU pairs bought together in at least two orders, and compute their `lift`."""
    purchases = lines.filter(F.isnotnull("order_id") & ~is_refund())
    basket_items = purchases.selectExpr("order_id AS basket", "sku AS item").distinct()
    basket_items = materialize(basket_items, "baskets")
    total_orders = basket_items.agg(F.count_distinct("basket").cast("double")).scalar()
    pairs = find_frequent_pairs(basket_items).toDF(
        "sku_a", "sku_b", "pair_orders", "orders_a", "orders_b"
    )
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.withColumn(
        "lift", F.col("pair_orders") * total_orders / lift_denominator
    )


def sku_corrections(
    lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING
) -> DataFrame:
    """Count valid SKUs within edit distance 1 of each malformed SKU, and suggest the best match.

    Codes are compared ignoring case and punctuation, using single-wildcard patterns as join keys.
    A pattern matches at most one valid code per substituted character, which limits join fan-out.
    """
    skus = add_optimizer_barrier(lines.groupBy("sku").agg(F.count("*").alias("lines")))
    skus = skus.withColumn("core", normalize_code("sku"))
    is_valid = matches("sku", rules.sku_pattern)
    valid = skus.filter(is_valid)
    malformed = skus.filter(~is_valid)

    max_length = valid.agg(F.max(F.length("core"))).scalar()
    pattern = F.explode(_one_edit_patterns(F.col("core"))).alias("pattern")
    malformed_patterns = malformed.filter(F.length("core") <= max_length + 1).select(
        "sku", "core", pattern
    )
    candidate_patterns = valid.select(
        F.struct("sku", "lines", "core").alias("candidate"), pattern
    )
    candidate = F.col("candidate")
    distance = F.levenshtein("core", candidate["core"]).alias("distance")
    best_match = F.min(
        F.struct(distance, -candidate["lines"], candidate["sku"].alias("sku"))
    )
    suggestions = (
        malformed_patterns.join(candidate_patterns, "pattern")
        .filter(distance <= 1)
        .groupBy("sku")
        .agg(
            F.count_distinct(candidate["sku"]).alias("candidates"),
            best_match.alias("best"),
        )
    )
    return malformed.join(suggestions, "sku", "left").selectExpr(
        "sku",
        "lines",
        "zeroifnull(candidates) AS candidates",
        "best.sku AS suggested_sku",
        "best.distance",
    )


def _one_edit_patterns(code: Column) -> Column:
    """Return every pattern formed by substituting or inserting a single `?` in the code."""

    def build_patterns_at(position: Column) -> Column:
        prefix = F.concat(F.left(code, position), F.lit("?"))
        return F.array(
            *(F.concat(prefix, F.substr(code, position + offset)) for offset in (1, 2))
        )

    positions = F.sequence(F.lit(0), F.length(code))
    return F.array_distinct(F.flatten(F.transform(positions, build_patterns_at)))
