"""Pipeline stages that take CSV input, which may come from an external system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.jobs.convert import convert_orders
from ledgerline.jobs.publish import ORDERS_CLEAN, publish_tables
from ledgerline.jobs.results import JobResult, finish_job, raise_on_violations
from ledgerline.plans.scratch import materialize, release_materialized
from ledgerline.rules import ConversionRules
from ledgerline.schemas import CLEAN_LINE_SCHEMA, CONVERTED_LINE_SCHEMA
from ledgerline.sources.csv_files import read_external_csv
from ledgerline.sources.warehouse import Warehouse


def convert_from_csv(
    path: str,
    published: DataFrame,
    warehouse: Warehouse,
    rules: ConversionRules,
    strict: bool = False,
) -> JobResult:
    """Convert clean lines from a CSV file or directory, export the result and quarantine the rest.

    The CSV is parsed once up front. A missing path, an unparseable value or a line without an FX
    date fails the job before any output is written.
    """
    clean_lines = materialize(
        read_external_csv(warehouse.spark, path, CLEAN_LINE_SCHEMA), "handover"
    )
    missing_fx_dates = clean_lines.filter(F.isnull("fx_reference_date")).select(
        "order_id", "sku"
    )
    raise_on_violations(missing_fx_dates, "lines without an FX date")
    return convert_orders(clean_lines, published, warehouse, rules, strict)


def load_from_csv(path: str, raw_lines: DataFrame, warehouse: Warehouse) -> JobResult:
    """Overwrite the three line tables, reading the converted lines from a CSV file or directory.

    A missing path or an unparseable value fails the job before it writes.
    """
    converted = materialize(
        read_external_csv(warehouse.spark, path, CONVERTED_LINE_SCHEMA), "handover"
    )
    row_counts = publish_tables(raw_lines, converted, warehouse).select(
        "table_name", "row_count"
    )
    release_materialized(converted)
    return finish_job(
        "load", warehouse.read(ORDERS_CLEAN), row_counts=dict(row_counts.collect())
    )
