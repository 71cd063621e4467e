"""Ingest landed responses into raw order line, daily rate and quarantine tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.errors import DataQualityError
from ledgerline.jobs.results import (
    JobResult,
    count_reasons,
    finish_job,
    raise_on_violations,
)
from ledgerline.plans.scratch import materialize
from ledgerline.plans.sharing import cached, run_concurrently
from ledgerline.schemas import ORDER_COLUMNS
from ledgerline.sources.payloads import (
    HTTP_ERROR,
    explode_records,
    parse_payloads,
    get_rejected_payloads,
)
from ledgerline.sources.rate_files import (
    get_latest_rates,
    parse_rate_records,
    get_rejected_rate_files,
)
from ledgerline.sources.warehouse import Warehouse

RAW_LINES = "raw_order_lines"
REJECTED_PAYLOADS = "refused_payloads"
DAILY_RATES = "daily_rates"
REJECTED_RATE_FILES = "refused_rate_files"
_LINEAGE_COLUMNS = {"payload_id", "line_no", "fetched_at"}


def ingest_orders(
    payloads: DataFrame,
    warehouse: Warehouse,
    fields: Sequence[str] = ORDER_COLUMNS,
    strict: bool = False,
    table: str = RAW_LINES,
    origin: Sequence[str] = ("payload_id", "line_no"),
) -> JobResult:
    """Overwrite `table` with the records of valid payloads and the `origin` lineage columns.

    Rejected payloads are quarantined with a reason or, if `strict`, fail the job immediately. Each
    body is parsed once and cached for the validation, the quarantine and the output.
    """
    with cached(parse_payloads(payloads, fields)) as parsed:
        if strict:
            raise_on_violations(
                get_rejected_payloads(parsed).drop("body", "fetched_at"),
                "refused order payloads",
            )
        stored = warehouse.replace(
            table, explode_records(parsed, fields).drop(*_LINEAGE_COLUMNS - set(origin))
        )
        reason_counts = count_reasons(
            warehouse.replace(REJECTED_PAYLOADS, get_rejected_payloads(parsed))
        )
    return finish_job(
        "ingest orders", stored, lines=stored.count(), refused_payloads=reason_counts
    )


def ingest_rates(
    responses: DataFrame, warehouse: Warehouse, strict: bool = False
) -> JobResult:
    """Overwrite the daily rates table with the most recently delivered rate for each date.

    If `strict`, raise before writing when a request failed or the responses contain no rates.
    """
    rejected = get_rejected_rate_files(responses)
    records = materialize(parse_rate_records(responses), "rates")
    rates = get_latest_rates(records)
    if strict:
        failed_requests = rejected.filter(F.col("reason") == HTTP_ERROR)
        raise_on_violations(
            failed_requests.select("file_id", "http_status"), "failed rate requests"
        )
        if rates.dropna(subset=["rate"]).isEmpty():
            raise DataQualityError("the rate responses hold no rate")
    stored, reason_counts, skipped_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(DAILY_RATES, rates),
        lambda: count_reasons(warehouse.replace(REJECTED_RATE_FILES, rejected)),
        records.filter(F.isnull("rate_date")).count,
    )
    return finish_job(
        "ingest rates",
        stored,
        dates=stored.count(),
        refused_files=reason_counts,
        skipped_lines=skipped_count,
    )
