"""Run pipeline stages in order and record their state, so a restart reruns only stale stages."""

import json
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from ledgerline.errors import StageFailedError
from ledgerline.jobs.results import JobResult, log
from ledgerline.sources import files
from ledgerline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Stage:
    """A job with its input paths, output paths and the settings that affect its output."""

    name: str
    job: Callable[[], JobResult]
    reads: Sequence[str]
    writes: Sequence[str]
    settings: Any = None


@dataclass(frozen=True)
class StageRun:
    """A stage's metrics and duration, and whether its previous output was `reused`."""

    report: dict[str, Any]
    seconds: float
    reused: bool


def run_stages(
    stages: Sequence[Stage],
    warehouse: Warehouse,
    resume: bool = False,
    stop_after: str | None = None,
) -> dict[str, StageRun]:
    """Run the stages through `stop_after`, raising `StageFailedError` for the first that fails.

    With `resume`, skip stages whose settings, inputs and outputs have not changed since they ran.
    """
    names = [stage.name for stage in stages]
    if stop_after is not None and stop_after not in names:
        raise ValueError(f"no stage {stop_after!r}; the stages are {', '.join(names)}")
    versions: dict[str, str | None] = {}
    runs = {}
    for stage in stages:
        try:
            runs[stage.name] = run = _run_stage(stage, warehouse, versions, resume)
        except Exception as cause:
            raise StageFailedError(stage.name, cause) from cause
        log.info(
            "stage %s: %s",
            stage.name,
            "reused" if run.reused else f"{run.seconds:.1f} s",
        )
        if stage.name == stop_after:
            break
    return runs


def _run_stage(
    stage: Stage, warehouse: Warehouse, versions: dict[str, str | None], resume: bool
) -> StageRun:
    """Run or reuse a stage. `versions` tracks the paths seen so far; other inputs are external."""
    spark = warehouse.spark
    start_time = time.monotonic()

    def capture_state() -> dict[str, Any]:
        versions.update(
            {path: files.get_output_version(spark, path) for path in stage.writes}
        )
        paths = (*stage.reads, *stage.writes)
        return {
            "settings": repr(stage.settings),
            "versions": [versions[path] for path in paths],
        }

    for path in set(stage.reads) - set(versions):
        versions[path] = files.get_input_version(spark, path)
    record_path = warehouse.path("stages", stage.name)
    record = _parse_record(files.read_text(spark, record_path)) if resume else {}
    reused = bool(record) and record["state"] == capture_state()
    if not reused:
        record_json = json.dumps(
            {"report": stage.job().report, "state": capture_state()}, default=str
        )
        files.write_text(spark, record_path, record_json)
        record = _parse_record(record_json)
    return StageRun(record["report"], time.monotonic() - start_time, reused)


def _parse_record(text: str | None) -> dict[str, Any]:
    """Parse a stage record. Return an empty dict if it is missing or was truncated by a crash."""
    try:
        return json.loads(text or "")
    except json.JSONDecodeError:
        return {}
