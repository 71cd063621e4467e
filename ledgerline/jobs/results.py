"""Job results and the data quality check that strict jobs run before writing."""

import json
import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from ledgerline.errors import DataQualityError

log = logging.getLogger("ledgerline")

# Maximum number of violations listed in an error message.
_MAX_VIOLATIONS_SHOWN = 50


@dataclass(frozen=True)
class JobResult:
    """A job's main output table, as stored, and its run metrics."""

    rows: DataFrame
    report: dict[str, Any]


def finish_job(job: str, rows: DataFrame, **report: Any) -> JobResult:
    """Log the run metrics and return them with the output rows as a `JobResult`."""
    log.info("%s: %s", job, json.dumps(report, default=str))
    return JobResult(rows, report)


def raise_on_violations(violations: DataFrame, description: str) -> None:
    """If there are violations, raise a `DataQualityError` with their count and full DataFrame."""
    if total := violations.count():
        sample = as_records(
            violations.orderBy(*violations.columns).limit(_MAX_VIOLATIONS_SHOWN)
        )
        sample_label = (
            f"the first {len(sample)} are" if total > len(sample) else "namely"
        )
        message = f"{description}: {total} in all, {sample_label} {json.dumps(sample, default=str)}"
        raise DataQualityError(message, violations)


def as_records(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect a summary to the driver as a list of dicts. The input must be small."""
    return [row.asDict() for row in summary.collect()]


def count_reasons(quarantine: DataFrame) -> dict[str, int]:
    """Count quarantined rows by `reason`, a low-cardinality column that is safe to collect."""
    return dict(sorted(quarantine.groupBy("reason").count().collect()))
