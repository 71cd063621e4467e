"""Revenue and volume trends. Windows run on day, month or country aggregates, never on lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import refunded_total, total, sum_or_zero
from ledgerline.functions.times import utc_day, utc_month
from ledgerline.operators.reports import aggregate_country_revenue, revenue_sort_order
from ledgerline.plans.joins import join_lookup
from ledgerline.plans.sharing import add_optimizer_barrier
from ledgerline.rules import DEFAULT_REPORTS, ReportRules
from ledgerline.schemas import TOTAL


def revenue_subtotals(lines: DataFrame) -> DataFrame:
    """Compute a cube of revenue and exact customer counts by month, country and category.

    `summed_over` is the grouping id, a bitmask of rolled-up dimensions: month 4, country 2 and
    category 1. The cube expands its input eightfold, so lines are pre-aggregated.
    """
    dimensions = ["order_month", "country", "category"]
    grouping_id = F.grouping_id().cast("int").alias("summed_over")
    amounts = {
        "gross_eur": total("line_total_eur"),
        "refunded_eur": refunded_total(),
        "net_eur": total("net_amount_eur"),
    }
    lines_with_month = lines.withColumn("order_month", utc_month("order_ts"))
    subtotals = (
        lines_with_month.groupBy(*dimensions)
        .agg(
            F.count("*").alias("lines"),
            *(amount.alias(name) for name, amount in amounts.items())
        )
        .cube(*dimensions)
        .agg(
            grouping_id,
            F.sum("lines").alias("lines"),
            *(total(n).alias(n) for n in amounts)
        )
    )
    join_keys = ["summed_over", *dimensions]
    cube = join_lookup(
        subtotals,
        _customers_per_subtotal(lines_with_month, dimensions),
        join_keys,
        null_safe=True,
    )
    return cube.select(*join_keys, "lines", "customers", *amounts)


def monthly_ranking(
    lines: DataFrame, rules: ReportRules = DEFAULT_REPORTS
) -> DataFrame:
    """Rank countries by monthly revenue, adding the previous calendar month's rank and revenue."""
    revenue = aggregate_country_revenue(
        lines, rules, utc_month("order_ts").alias("order_month")
    )
    month_window = Window.partitionBy("order_month").orderBy(*revenue_sort_order())
    country_window = Window.partitionBy("country").orderBy("order_month")
    is_consecutive = F.lag("order_month").over(country_window) == F.add_months(
        "order_month", -1
    )
    return revenue.withColumn(
        "revenue_rank", F.row_number().over(month_window)
    ).withColumns(
        {
            "previous_rank": F.when(
                is_consecutive, F.lag("revenue_rank").over(country_window)
            ),
            "previous_revenue_eur": F.when(
                is_consecutive, F.lag("revenue_eur").over(country_window)
            ),
        }
    )


def unsettled_share(
    lines: DataFrame,
    rules: ReportRules = DEFAULT_REPORTS,
    unsettled_statuses: Sequence[str] = ("pending", "cancelled"),
) -> DataFrame:
    """Return each ranked country's unsettled revenue and whether it still qualifies without it."""
    amount = F.col("revenue_eur")
    revenue_by_status = aggregate_country_revenue(
        lines, rules, F.col("status").isin(*unsettled_statuses).alias("unsettled")
    )
    country_totals = revenue_by_status.groupBy("country").agg(
        total(amount).alias("revenue_eur"),
        sum_or_zero(F.when(F.col("unsettled"), amount)).alias("unsettled_eur"),
    )
    settled_exceeds_threshold = (
        amount - F.col("unsettled_eur") > rules.revenue_threshold_eur
    )
    qualifying = country_totals.filter(amount > rules.revenue_threshold_eur)
    return qualifying.withColumn("qualifies_without", settled_exceeds_threshold)


def daily_trend(lines: DataFrame) -> DataFrame:
    """Compute daily net revenue per country with rolling 7-calendar-day and year-to-date totals."""
    daily_revenue = lines.groupBy(
        "country", utc_day("order_ts").alias("order_day")
    ).agg(total("net_amount_eur").alias("net_eur"))
    rolling_window = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("order_day"))
        .rangeBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("country", F.year("order_day")).orderBy("order_day")
    return daily_revenue.withColumns(
        {
            "week_net_eur": F.sum("net_eur").over(rolling_window).cast(TOTAL),
            "year_net_eur": F.sum("net_eur").over(ytd_window).cast(TOTAL),
        }
    )


def volume_anomalies(
    lines: DataFrame, lookback_days: int = 28, factor: int = 3
) -> DataFrame:
    """Find days when a channel's volume is over `factor` times above or below its trailing average.

    Each daily count is exploded over the following days, so days without lines also get a row.
    """
    daily_counts = add_optimizer_barrier(
        lines.groupBy("channel", utc_day("order_ts").alias("day")).count()
    )
    last_day = daily_counts.agg(F.max("day")).scalar()
    volumes = (
        daily_counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
        )
        .groupBy("channel", F.date_add("day", F.col("ahead")).alias("order_day"))
        .agg(
            F.expr("sum(if(ahead = 0, count, 0)) AS lines"),
            F.expr("sum(if(ahead > 0, count, 0)) AS previous_lines"),
        )
    )
    scaled_count = F.col("lines") * lookback_days
    trailing_count = F.col("previous_lines")
    anomaly = F.when(scaled_count > trailing_count * factor, "spike").when(
        scaled_count * factor < trailing_count, "drop"
    )
    return (
        volumes.filter(
            (F.col("order_day") <= last_day) & (trailing_count >= lookback_days)
        )
        .withColumn("anomaly", anomaly)
        .filter(F.isnotnull("anomaly"))
    )


def _customers_per_subtotal(lines: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count distinct customers for each grouping set.

    Repartitioning by customer lets the exploded rows be deduplicated without another shuffle.
    """
    grouping_ids = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1)))
    masked_dimensions = {
        name: F.when(F.bit_get("summed_over", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    return (
        lines.select(*dimensions, "customer_id")
        .distinct()
        .repartition("customer_id")
        .withColumn("summed_over", grouping_ids)
        .withColumns(masked_dimensions)
        .distinct()
        .groupBy("summed_over", *dimensions)
        .agg(F.count("*").alias("customers"))
    )
