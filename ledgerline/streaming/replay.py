"""Replay a stored table through a streaming job to test the job on historical data."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.plans.scratch import create_scratch_folder
from ledgerline.session import STATE_SETTINGS, temporary_settings
from ledgerline.sources import files
from ledgerline.sources.tables import read_parquet
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.job import StreamingJob, read_landing_stream

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_STATE_PARTITION = 256 * 1024
# Small row groups let a batch's few files be split across many tasks.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    build_job: Callable[[DataFrame, Warehouse], StreamingJob],
    num_batches: int = 3,
) -> DataFrame:
    """Stream the table's declared columns in several batches and return the job's output.

    The job is stopped after its first batch and restarted from its checkpoint to simulate
    scheduled runs. It writes to a temporary warehouse.
    """
    folder, file_count = _ensure_min_files(spark, path, schema, num_batches)
    files_per_batch = max(1, round(file_count / num_batches))
    job = build_job(
        read_landing_stream(spark, folder, schema, files_per_batch),
        Warehouse.at(spark, None),
    )
    job = replace(
        job, starting=partial(temporary_settings, spark, _state_settings(spark, folder))
    )
    job.run_one_batch()
    job.catch_up()
    return job.read()


def _ensure_min_files(
    spark: SparkSession, path: str, schema: StructType, min_files: int
) -> tuple[str, int]:
    """Split a table with too few files into scratch space, since batches consume whole files."""
    df = read_parquet(spark, path, schema)
    if len(df.inputFiles()) < min_files:
        path = create_scratch_folder(spark, "replay")
        writer = df.select(schema.names).write.mode("append")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.option("maxRecordsPerFile", ceil(df.count() / min_files)).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return path, len(df.inputFiles())


def _state_settings(spark: SparkSession, path: str) -> dict[str, str]:
    """Scale state partitions to the input size, since each one writes files in every batch."""
    target_partitions = (
        files.size_in_bytes(spark, path) // _INPUT_BYTES_PER_STATE_PARTITION + 1
    )
    num_partitions = min(target_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
    state_store_conf = {
        key: spark.conf.get(key, default) for key, default in STATE_SETTINGS.items()
    }
    return {**state_store_conf, _SHUFFLE_PARTITIONS: str(num_partitions)}
