"""Price statistics per product and currency: medians, plausible ranges, changes and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import is_valid_price
from ledgerline.functions.times import utc_month
from ledgerline.operators.clipping import sigma_clip
from ledgerline.operators.medians import compute_group_medians
from ledgerline.plans.joins import join_with_size_estimate
from ledgerline.rules import DEFAULT_CLEANING, CleaningRules
from ledgerline.schemas import PRICE_KEY


def filter_valid_prices(
    lines: DataFrame, rules: CleaningRules = DEFAULT_CLEANING
) -> DataFrame:
    """Return lines with a non-null currency and a valid price."""
    has_valid_price = is_valid_price(F.col("unit_price"), rules.placeholder_prices)
    return lines.filter(F.isnotnull("currency") & has_valid_price)


def find_price_outliers(lines: DataFrame, factor: int = 5) -> DataFrame:
    """Find lines priced more than `factor` times above or below their product's exact median."""
    valid_lines = filter_valid_prices(lines).select(
        "order_id", "order_ts", *PRICE_KEY, "unit_price"
    )
    medians = compute_group_medians(valid_lines, PRICE_KEY, "unit_price").selectExpr(
        *PRICE_KEY, "median AS median_price", "values AS group_lines"
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    outlier_side = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    lines_with_median = join_with_size_estimate(
        valid_lines, medians, PRICE_KEY, "inner"
    )
    return lines_with_median.withColumn("side", outlier_side).filter(
        F.isnotnull("side")
    )


def approx_median_prices(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate product medians with a bounded sketch (relative rank error <= 1 / `accuracy`)."""
    # The sketch stores doubles, so clamp the estimate to the exact minimum and maximum prices.
    estimate = F.percentile_approx("unit_price", 0.5, accuracy)
    median = F.greatest(F.min("unit_price"), F.least(estimate, F.max("unit_price")))
    by_product = filter_valid_prices(lines).groupBy(*PRICE_KEY)
    return by_product.agg(
        F.count("*").alias("valid_prices"), median.alias("median_price")
    )


def plausible_ranges(lines: DataFrame) -> DataFrame:
    """Return each product's price range and mean after iterative three-sigma clipping."""
    clipped_stats = sigma_clip(filter_valid_prices(lines), PRICE_KEY, "unit_price")
    return clipped_stats.toDF(
        *PRICE_KEY,
        "kept_lines",
        "removed_lines",
        "low_price",
        "high_price",
        "mean_price",
    )


def median_price_changes(
    lines: DataFrame, min_change_percent: int = 10, min_lines: int = 3
) -> DataFrame:
    """Find large changes in a product's monthly median price, skipping months below `min_lines`."""
    lines_with_month = filter_valid_prices(lines).withColumn(
        "order_month", utc_month("order_ts")
    )
    monthly_medians = compute_group_medians(
        lines_with_month, [*PRICE_KEY, "order_month"], "unit_price"
    )
    product_window = Window.partitionBy(*PRICE_KEY).orderBy("order_month")
    with_previous = monthly_medians.filter(F.col("values") >= min_lines).select(
        *PRICE_KEY,
        "order_month",
        F.col("values").alias("lines"),
        F.col("median").alias("median_price"),
        F.lag("order_month").over(product_window).alias("previous_month"),
        F.lag("median").over(product_window).alias("previous_price"),
    )
    current = F.col("median_price")
    previous = F.col("previous_price")
    return with_previous.filter(
        F.abs(current - previous) * 100 >= previous * min_change_percent
    )
