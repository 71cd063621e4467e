"""Validate raw responses from the order source and extract their order lines.

Validation is all-or-nothing per response, so a truncated body never yields a partial order.
All transformations are row-wise and support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json_text import (
    element_count,
    field_text,
    is_well_formed,
    parse_records,
)
from ledgerline.functions.text import WHITE_SPACE, matches
from ledgerline.plans.sharing import add_optimizer_barrier
from ledgerline.schemas import ORDER_COLUMNS

ACCEPTED = "ok"
HTTP_ERROR = "http_error"
MIN_ERROR_STATUS = 400
_RECORDS = "_records"


def request_succeeded() -> Column:
    """Return true if `http_status` is not an error. A null status (timeout) counts as an error."""
    return F.coalesce(F.col("http_status") < MIN_ERROR_STATUS, F.lit(False))


def record_count() -> Column:
    """Return the number of records in a payload, or null if the payload is rejected."""
    return F.when(
        request_succeeded(), F.array_size(parse_records(F.col("body"), ["order_id"]))
    )


def parse_payloads(
    payloads: DataFrame, fields: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Parse each body once for `explode_records` and `get_rejected_payloads`.

    The `body` of an accepted payload is set to null.
    """
    parsed = _parse_and_validate(payloads, fields)
    return parsed.withColumn("body", F.when(F.isnull(_RECORDS), F.col("body")))


def explode_records(
    parsed: DataFrame, fields: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Explode accepted payloads into one row per record, with `fields` as raw strings.

    Numbers keep their original formatting. `line_no` is the 1-based position within the payload.
    """
    records = F.posexplode(_RECORDS).alias("_place", "_record")
    return parsed.select("payload_id", "fetched_at", records).select(
        "payload_id",
        (F.col("_place") + 1).alias("line_no"),
        "fetched_at",
        *(field_text(F.col("_record"), name).alias(name) for name in fields),
    )


def get_rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Return the rejected payloads unchanged, with a `reason` column."""
    rejected = parsed.filter(F.isnull(_RECORDS)).drop(_RECORDS)
    return rejected.withColumnRenamed("verdict", "reason")


def extract_payload_lines(
    payloads: DataFrame, fields: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Parse the payloads and return the order lines from those that are accepted."""
    return explode_records(parse_payloads(payloads, fields), fields)


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add each payload's `verdict` and, if its body is an array, its length as `elements`.

    The verdict is the first match among `http_error`, `empty_body`, `malformed`, `not_array`
    and `not_records`, otherwise `ok`. Only rejected bodies are parsed more than once.
    """
    fallback_count = F.when(
        F.col("verdict") == "not_records", element_count(F.col("body"))
    )
    num_elements = F.coalesce(F.array_size(_RECORDS), fallback_count)
    return (
        _parse_and_validate(payloads, ["order_id"])
        .withColumn("elements", num_elements)
        .drop(_RECORDS)
    )


def _parse_and_validate(payloads: DataFrame, fields: Sequence[str]) -> DataFrame:
    body = F.col("body")
    verdict = (
        F.when(F.isnotnull(_RECORDS), ACCEPTED)
        .when(~request_succeeded(), HTTP_ERROR)
        .when(body.isNull() | matches(body, f"[{WHITE_SPACE}]*+"), "empty_body")
        .when(~is_well_formed(body), "malformed")
        .when(~body.rlike(r"\A\s*+\["), "not_array")
        .otherwise("not_records")
    )
    records = F.when(request_succeeded(), parse_records(body, fields))
    return add_optimizer_barrier(payloads.withColumn(_RECORDS, records)).withColumn(
        "verdict", verdict
    )
