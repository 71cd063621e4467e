"""The whole run: orders and rates in, five tables and four CSV exports out."""

import time
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.money import sum_or_zero
from ledgerline.jobs.clean import CLEAN_LINES, VALIDATED_LINES, clean_orders
from ledgerline.jobs.convert import (
    CONVERTED_LINES,
    PARKED_LINES,
    RATE_CALENDAR,
    convert_with_stored_rates,
    convert_orders,
)
from ledgerline.jobs.ingest import (
    DAILY_RATES,
    REJECTED_PAYLOADS,
    REJECTED_RATE_FILES,
    ingest_orders,
    ingest_rates,
)
from ledgerline.jobs.publish import (
    FX_RATES,
    ORDERS_CLEAN,
    ORDERS_RAW,
    publish_lines,
    publish_rates,
    publish_raw,
)
from ledgerline.jobs.report import COUNTRY_REVENUE, CUSTOMER_SPEND, rebuild_reports
from ledgerline.jobs.results import JobResult, log
from ledgerline.jobs.stages import Stage, StageRun, run_stages
from ledgerline.operators.cleaning import get_valid_lines
from ledgerline.rules import (
    DEFAULT_CLEANING,
    DEFAULT_REPORTS,
    CleaningRules,
    ConversionRules,
    ReportRules,
)
from ledgerline.sources import files
from ledgerline.sources.landed_files import read_order_files, read_rate_files
from ledgerline.sources.large_arrays import read_order_exports
from ledgerline.sources.rate_files import to_rate_feed
from ledgerline.sources.tables import read_parquet, read_payloads
from ledgerline.sources.warehouse import Warehouse

INPUT_FORMATS = ("responses", "files", "export", "table")

# The five published tables, and the column that holds the EUR amount of those that have one.
PUBLISHED_TABLES = {
    ORDERS_RAW: None,
    ORDERS_CLEAN: "net_amount_eur",
    FX_RATES: None,
    CUSTOMER_SPEND: "total_spend_eur",
    COUNTRY_REVENUE: "revenue_eur",
}


@dataclass(frozen=True)
class Input:
    """Where orders or rates lie, and in which form.

    `responses` is a Parquet table of HTTP responses, `files` a folder of downloaded JSON or CSV
    files, and `table` a Parquet table of raw order lines or of published rates. Orders may also be
    an `export`: JSON files of any size, which many tasks share and in which damage stops the run.
    """

    path: str
    form: Literal["responses", "files", "export", "table"] = "responses"

    def __post_init__(self) -> None:
        if self.form not in INPUT_FORMATS:
            raise ValueError(f"the form must be one of {', '.join(INPUT_FORMATS)}")


@dataclass(frozen=True)
class Refresh:
    """Ingest, clean, convert, publish and report.

    Responses are parsed once, straight into `orders_raw`, and the clean table is built from that
    snapshot. The other four tables are not touched until conversion has succeeded. If `strict`, bad
    input stops the run instead of going to a quarantine.
    """

    orders: Input
    rates: Input
    warehouse: Warehouse
    conversion: ConversionRules
    cleaning: CleaningRules = DEFAULT_CLEANING
    reports: ReportRules = DEFAULT_REPORTS
    order_fields: tuple[str, ...] = schemas.ORDER_COLUMNS
    strict: bool = False

    def __post_init__(self) -> None:
        if self.rates.form == "export":
            raise ValueError("only orders can come as an export")
        tables = files.join_path(self.warehouse.root, "tables")
        for source in (self.orders, self.rates):
            if files.overlap(self.warehouse.spark, source.path, tables):
                raise ValueError(
                    f"the input {source.path} overlaps the tables to be replaced"
                )

    def run(
        self, resume: bool = False, stop_after: str | None = None
    ) -> dict[str, StageRun]:
        """Run the stages, or with `resume` those that are unfinished or out of date."""
        started = time.monotonic()
        runs = run_stages(
            _RefreshRun(self).stages(), self.warehouse, resume, stop_after
        )
        log.info("refresh took %.1f s", time.monotonic() - started)
        return runs


def published_totals(warehouse: Warehouse) -> DataFrame:
    """The row count and EUR total of each published table, to reconcile them with each other."""
    totals = (
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (sum_or_zero(amount) if amount else F.lit(None)).alias("amount_eur"),
        )
        for name, amount in PUBLISHED_TABLES.items()
    )
    return reduce(DataFrame.unionByName, totals)


class _RefreshRun:
    """One run's stages. Each reads stored output of earlier ones, so any of them can go first."""

    def __init__(self, refresh: Refresh):
        self.refresh = refresh
        self.warehouse = refresh.warehouse
        self.spark = refresh.warehouse.spark

    def stages(self) -> list[Stage]:
        refresh = self.refresh
        strict = self.refresh.strict
        table = self.warehouse.table_path
        export = self.warehouse.export_path
        raw = refresh.orders.path
        rates = refresh.rates.path
        judged = table(VALIDATED_LINES)
        calendar = table(RATE_CALENDAR)
        stages = []

        def add(job, reads, writes, *settings) -> None:
            stages.append(Stage(job.__name__, job, reads, writes, settings))

        if refresh.orders.form != "table":
            landed, raw = raw, table(ORDERS_RAW)
            quarantine = table(REJECTED_PAYLOADS)
            add(
                self.ingest_orders,
                [landed],
                [raw, quarantine],
                refresh.order_fields,
                strict,
            )
        if refresh.rates.form != "table":
            landed, rates = rates, table(DAILY_RATES)
            add(
                self.ingest_rates, [landed], [rates, table(REJECTED_RATE_FILES)], strict
            )
        add(self.clean, [raw], [judged, export(CLEAN_LINES)], refresh.cleaning, strict)
        conversion = [calendar, table(PARKED_LINES), export(CONVERTED_LINES)]
        listed = refresh.reports.listed_rates
        add(
            self.convert,
            [judged, rates],
            conversion,
            refresh.conversion,
            listed,
            strict,
        )
        if refresh.orders.form == "table":
            add(self.publish_raw, [raw], [table(ORDERS_RAW)])
        add(self.publish_lines, [judged, calendar], [table(ORDERS_CLEAN)])
        add(self.publish_rates, [judged, calendar], [table(FX_RATES)], refresh.reports)
        reports = [
            at(name)
            for name in (CUSTOMER_SPEND, COUNTRY_REVENUE)
            for at in (table, export)
        ]
        add(self.report, [table(ORDERS_CLEAN)], reports, refresh.reports)
        return stages

    def ingest_orders(self) -> JobResult:
        orders = self.refresh.orders
        readers = {"files": read_order_files, "export": read_order_exports}
        payloads = readers.get(orders.form, read_payloads)(self.spark, orders.path)
        fields = self.refresh.order_fields
        strict = self.refresh.strict or orders.form == "export"
        return ingest_orders(
            payloads, self.warehouse, fields, strict, ORDERS_RAW, origin=()
        )

    def ingest_rates(self) -> JobResult:
        rates = self.refresh.rates
        if rates.form == "files":
            responses = read_rate_files(self.spark, rates.path)
        else:
            responses = read_parquet(self.spark, rates.path, schemas.RATE_FILE_SCHEMA)
        return ingest_rates(responses, self.warehouse, self.refresh.strict)

    def clean(self) -> JobResult:
        return clean_orders(
            self._raw, self.warehouse, self.refresh.cleaning, self.refresh.strict
        )

    def convert(self) -> JobResult:
        refresh = self.refresh
        if refresh.rates.form == "table":
            published = read_parquet(
                self.spark, refresh.rates.path, schemas.PUBLISHED_RATE_SCHEMA
            )
        else:
            published = to_rate_feed(self.warehouse.read(DAILY_RATES))
        settings = (refresh.conversion, refresh.strict, refresh.reports)
        return convert_orders(self._clean, published, self.warehouse, *settings)

    def publish_raw(self) -> JobResult:
        return publish_raw(self._raw, self.warehouse)

    def publish_lines(self) -> JobResult:
        return publish_lines(self._converted, self.warehouse)

    def publish_rates(self) -> JobResult:
        currency = self.refresh.conversion.currency
        return publish_rates(
            self._converted, self.warehouse, currency, self.refresh.reports
        )

    def report(self) -> JobResult:
        lines = self.warehouse.read(ORDERS_CLEAN, schemas.CONVERTED_LINE_SCHEMA)
        return rebuild_reports(lines, self.warehouse, self.refresh.reports)

    @cached_property
    def _raw(self) -> DataFrame:
        if self.refresh.orders.form == "table":
            return read_parquet(
                self.spark, self.refresh.orders.path, schemas.RAW_LINE_SCHEMA
            )
        return self.warehouse.read(ORDERS_RAW)

    @cached_property
    def _clean(self) -> DataFrame:
        return get_valid_lines(self.warehouse.read(VALIDATED_LINES))

    @cached_property
    def _converted(self) -> DataFrame:
        return convert_with_stored_rates(self._clean, self.warehouse)
