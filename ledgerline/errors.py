"""Custom exceptions raised by jobs."""

from pyspark.sql import DataFrame


class DataQualityError(ValueError):
    """The input violates a data quality rule that the job is configured to enforce.

    For row-level checks, `violations` contains all failing rows.
    """

    def __init__(self, message: str, violations: DataFrame | None = None):
        super().__init__(message)
        self.violations = violations


class MissingInputError(FileNotFoundError):
    """An input does not exist, or the job that writes it has not finished."""


class StageFailedError(RuntimeError):
    """A refresh stage failed. Output from earlier stages is kept; later stages were not run."""

    def __init__(self, stage: str, cause: Exception):
        without_java_trace = str(cause).partition("\n\tat ")[0]
        super().__init__(f"stage '{stage}' failed: {without_java_trace}")
        self.stage = stage
