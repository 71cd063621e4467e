"""Clean raw order lines, producing validated lines, a clean export, a quarantine and an audit."""

from pyspark.sql import DataFrame

from ledgerline.jobs.results import (
    JobResult,
    count_reasons,
    finish_job,
    raise_on_violations,
)
from ledgerline.operators.audits import (
    count_fractional_values,
    count_residual_defects,
    count_cleaning_steps,
)
from ledgerline.operators.cleaning import (
    clean_and_validate_lines,
    get_valid_lines,
    get_rejected_lines,
    clear_unused_raw_values,
)
from ledgerline.plans.scratch import materialize, release_materialized
from ledgerline.plans.sharing import run_concurrently
from ledgerline.rules import DEFAULT_CLEANING, CleaningRules
from ledgerline.sources.warehouse import Warehouse

VALIDATED_LINES = "judged_lines"
CLEAN_LINES = "clean_lines"
REJECTED_LINES = "rejected_lines"


def clean_orders(
    raw_lines: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_CLEANING,
    strict: bool = False,
) -> JobResult:
    """Store each distinct line with its validation result, then export and return the valid lines.

    Validation runs once; the export and reports read the stored results. Totals that overflow
    their type become null and are counted in `overflowed_totals`. If `strict`, an overflow or a
    fractional customer ID or quantity fails the job before it writes to the warehouse.
    """
    validated = clear_unused_raw_values(clean_and_validate_lines(raw_lines, rules))
    if strict:
        validated = materialize(validated, "judged")
        fractional_counts = count_fractional_values(validated, rules)
        violations = fractional_counts.filter(
            "fractional_customer_ids + fractional_quantities > 0"
        )
        raise_on_violations(violations, "fractions in whole-number columns")
        raise_on_violations(
            _find_overflowed_lines(get_valid_lines(validated)),
            "line totals that overflow",
        )
    stored = warehouse.replace(VALIDATED_LINES, validated)
    if strict:
        release_materialized(validated)
    clean_lines = get_valid_lines(stored)
    _, step_counts, defect_counts, overflow_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.export_lines(CLEAN_LINES, clean_lines),
        count_cleaning_steps(stored).first,
        count_residual_defects(clean_lines, rules).first,
        _find_overflowed_lines(clean_lines).count,
    )
    report = {"steps": step_counts.asDict(), "remaining": defect_counts.asDict()}
    return finish_job("clean", clean_lines, **report, overflowed_totals=overflow_count)


def quarantine_rejects(validated: DataFrame, warehouse: Warehouse) -> JobResult:
    """Overwrite the table of rejected lines, which the source can correct and resubmit."""
    stored = warehouse.replace(REJECTED_LINES, get_rejected_lines(validated))
    return finish_job("quarantine", stored, rejected_lines=count_reasons(stored))


def _find_overflowed_lines(clean_lines: DataFrame) -> DataFrame:
    return clean_lines.filter("line_total_original IS NULL").select(
        "order_id", "sku", "qty", "unit_price"
    )
