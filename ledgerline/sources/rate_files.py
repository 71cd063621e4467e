"""Parse raw CSV responses from the rate source. Columns vary and are resolved by header name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.csv_text import csv_cells, csv_header, csv_records
from ledgerline.functions.numbers import parse_decimal
from ledgerline.functions.text import matches
from ledgerline.plans.sharing import add_optimizer_barrier
from ledgerline.schemas import RATE
from ledgerline.sources.payloads import HTTP_ERROR, request_succeeded

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def get_rejected_rate_files(responses: DataFrame) -> DataFrame:
    """Return responses that failed or lack a `date` or `rate` header, with a `reason` column."""
    return (
        _with_header_positions(responses)
        .filter(F.isnotnull("reason"))
        .drop("_date_at", "_rate_at")
    )


def parse_rate_records(responses: DataFrame) -> DataFrame:
    """Parse `rate_date` and `rate` from each non-header `record` of the valid responses.

    The date is null for footers and other records without a valid date.
    """
    records = (
        _with_header_positions(responses)
        .filter(F.isnull("reason"))
        .select(
            "*", F.posexplode(csv_records(F.col("body"))).alias("line_no", "record")
        )
        .filter(F.col("line_no") > 0)
        .filter(F.col("record") != "")
        .withColumn("_cells", csv_cells(F.col("record")))
    )
    raw_date = F.try_element_at("_cells", "_date_at")
    raw_rate = F.try_element_at("_cells", "_rate_at")
    return add_optimizer_barrier(
        records.select(
            "file_id",
            "fetched_at",
            "line_no",
            "record",
            F.when(
                matches(raw_date, _ISO_DATE_PATTERN), raw_date.try_cast("date")
            ).alias("rate_date"),
            parse_decimal(raw_rate, RATE).alias("rate"),
        )
    )


def get_latest_rates(records: DataFrame) -> DataFrame:
    """Return the rate and file ID of the latest record per date, even if its rate is null."""
    latest = F.max(F.struct("fetched_at", "file_id", "line_no", "rate"))
    return (
        records.filter(F.isnotnull("rate_date"))
        .groupBy("rate_date")
        .agg(
            latest["rate"].alias("rate"),
            latest["file_id"].alias("file_id"),
            F.count("*").alias("versions"),
        )
    )


def to_rate_feed(latest_rates: DataFrame) -> DataFrame:
    """Map the latest rates to the rate feed schema expected by currency conversion."""
    return latest_rates.select(F.col("file_id").alias("seq"), "rate_date", "rate")


def _with_header_positions(responses: DataFrame) -> DataFrame:
    header = csv_header(F.col("body"))
    with_positions = responses.withColumns(
        {
            "_date_at": F.array_position(header, "date"),
            "_rate_at": F.array_position(header, "rate"),
        }
    )
    has_required_columns = F.zeroifnull(F.least("_date_at", "_rate_at")) > 0
    return add_optimizer_barrier(with_positions).withColumns(
        {
            "_date_at": F.col("_date_at").cast("int"),
            "_rate_at": F.col("_rate_at").cast("int"),
            "reason": F.when(~request_succeeded(), HTTP_ERROR).when(
                ~has_required_columns, "no_header"
            ),
        }
    )
