"""Reprocess quarantined lines into the clean table with free-form timestamp parsing enabled."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import digest
from ledgerline.jobs.results import JobResult, count_reasons, finish_job
from ledgerline.operators.cleaning import (
    REJECT_REASON,
    restore_raw_lines,
    clean_and_validate_lines,
    get_valid_lines,
    build_product_table,
    product_votes,
    get_rejected_lines,
    repair_and_validate,
    parse_lines,
    undo_repairs,
    clear_unused_raw_values,
)
from ledgerline.operators.repair import build_lookups_from_table
from ledgerline.plans.scratch import materialize, release_materialized
from ledgerline.plans.sharing import run_concurrently
from ledgerline.rules import DEFAULT_CLEANING, CleaningRules
from ledgerline.sources.warehouse import Warehouse

_KEY = "_line_key"
_OPENING = "opening"


class QuarantineReprocessor:
    """Maintains the clean table, its quarantine and product lookups derived from the full feed.

    Timestamps do not affect categories or medians, so the lookups stay valid under the relaxed
    rules and reprocessing does not rescan the feed. To complete an interrupted step, retry it with
    the same arguments.
    """

    def __init__(self, warehouse: Warehouse, rules: CleaningRules = DEFAULT_CLEANING):
        self._rules = rules
        self._clean = warehouse.incremental("admitted_lines")
        self._quarantine = warehouse.incremental("quarantined_lines", [_KEY])
        self._products = warehouse.incremental("admitted_products")

    def open(self, raw: DataFrame) -> None:
        """Clean the feed with the configured rules and initialize all three tables."""
        validated = materialize(
            clear_unused_raw_values(clean_and_validate_lines(raw, self._rules)),
            "judged",
        )
        valid = get_valid_lines(validated).withColumn("readmitted", F.lit(False))
        rejected = get_rejected_lines(validated).withColumn(
            _KEY, digest(F.to_json(F.struct("*")))
        )
        products = build_product_table(product_votes(undo_repairs(validated)))
        run_concurrently(
            raw.sparkSession,
            lambda: self._clean.merge(_OPENING, valid),
            lambda: self._quarantine.merge(_OPENING, rejected),
            lambda: self._products.merge(_OPENING, products),
        )
        release_materialized(validated)

    def readmit(self, batch_id: str) -> JobResult:
        """Revalidate the quarantine with free-form timestamps and readmit lines that now pass."""
        relaxed_rules = replace(self._rules, free_form_times=True)
        quarantined = self._waiting().withColumnRenamed("reason", "_before")
        lookups = build_lookups_from_table(self._products.read())
        parsed = materialize(parse_lines(quarantined, relaxed_rules), "typed")
        validated = repair_and_validate(parsed, lookups, relaxed_rules)
        changed = validated.filter(
            ~F.col(REJECT_REASON).eqNullSafe(F.col("_before"))
        ).drop("_before")
        readmitted = (
            get_valid_lines(changed).drop(_KEY).withColumn("readmitted", F.lit(True))
        )
        self._clean.merge(batch_id, readmitted)
        self._quarantine.merge(batch_id, restore_raw_lines(changed))
        readmitted_count = readmitted.count()
        reason_counts = count_reasons(self.read_quarantine())
        release_materialized(parsed)
        return finish_job(
            "readmit",
            self.read(),
            readmitted=readmitted_count,
            rejected_lines=reason_counts,
        )

    def read(self) -> DataFrame:
        """Return the clean lines; `readmitted` flags those recovered from the quarantine."""
        return self._clean.read()

    def read_quarantine(self) -> DataFrame:
        """Return the raw lines that still fail validation, with their current `reason`."""
        return self._waiting().drop(_KEY)

    def _waiting(self) -> DataFrame:
        """Return the lines still in quarantine. A null `reason` marks a line as soft-deleted."""
        return self._quarantine.read().filter(F.isnotnull("reason"))
