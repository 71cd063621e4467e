"""Build the two report tables and their sorted exports from converted lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.jobs.results import JobResult, as_records, finish_job
from ledgerline.operators.ordered import RANGE_BUCKET, with_running_totals
from ledgerline.operators.reports import (
    country_ranking,
    customer_spend,
    spend_sort_order,
    get_top_spenders,
)
from ledgerline.plans.sharing import run_concurrently
from ledgerline.rules import DEFAULT_REPORTS, ReportRules
from ledgerline.schemas import COUNTRY_RANK_SCHEMA, CUSTOMER_KEY, CUSTOMER_TOTAL_SCHEMA
from ledgerline.sources.csv_files import part_number
from ledgerline.sources.warehouse import Warehouse

CUSTOMER_SPEND = "customer_spend_eur"
COUNTRY_REVENUE = "country_category_revenue"


def store_customer_spend(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the table of net spend per customer."""
    return warehouse.replace(CUSTOMER_SPEND, customer_spend(lines))


def store_country_ranking(
    lines: DataFrame, warehouse: Warehouse, rules: ReportRules = DEFAULT_REPORTS
) -> DataFrame:
    """Overwrite the country ranking table, even if the new ranking is empty."""
    return warehouse.replace(COUNTRY_REVENUE, country_ranking(lines, rules))


def rebuild_reports(
    lines: DataFrame, warehouse: Warehouse, rules: ReportRules = DEFAULT_REPORTS
) -> JobResult:
    """Overwrite both report tables and their sorted exports, and report the top spenders."""

    def rank_and_export_countries() -> int:
        ranking = store_country_ranking(lines, warehouse, rules)
        warehouse.export(COUNTRY_REVENUE, ranking.orderBy("revenue_rank"))
        return ranking.count()

    spend = store_customer_spend(lines, warehouse)
    country_count, customer_count, top_customers, _ = run_concurrently(
        warehouse.spark,
        rank_and_export_countries,
        spend.count,
        lambda: as_records(get_top_spenders(spend, rules)),
        lambda: warehouse.export(CUSTOMER_SPEND, spend.orderBy(*spend_sort_order())),
    )
    row_counts = {CUSTOMER_SPEND: customer_count, COUNTRY_REVENUE: country_count}
    return finish_job(
        "report", spend, row_counts=row_counts, top_customers=top_customers
    )


def read_exported_reports(warehouse: Warehouse) -> DataFrame:
    """Read both exports, numbering each row by its physical position in its export."""
    customers = _with_row_numbers(
        warehouse.read_export(CUSTOMER_SPEND, CUSTOMER_TOTAL_SCHEMA)
    ).select(
        F.lit(CUSTOMER_SPEND).alias("report"),
        "export_row",
        *CUSTOMER_KEY,
        F.lit(None).cast("string").alias("country"),
        F.col("total_spend_eur").alias("amount_eur"),
    )
    countries = _with_row_numbers(
        warehouse.read_export(COUNTRY_REVENUE, COUNTRY_RANK_SCHEMA)
    ).select(
        F.lit(COUNTRY_REVENUE).alias("report"),
        "export_row",
        "country",
        F.col("revenue_eur").alias("amount_eur"),
    )
    return customers.unionByName(countries, allowMissingColumns=True)


def _with_row_numbers(df: DataFrame) -> DataFrame:
    """Number rows across files in file name order. Each file is read in full by a single task."""
    position = F.struct("_metadata.file_name", F.monotonically_increasing_id())
    with_position = df.withColumns({RANGE_BUCKET: part_number(), "_place": position})
    return with_running_totals(with_position, ["_place"], {"export_row": F.lit(1)})
