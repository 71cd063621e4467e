"""Shared query lifecycle, source and sink helpers for streaming jobs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.sources import files
from ledgerline.sources.incremental import IncrementalTable
from ledgerline.sources.warehouse import Warehouse

_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class StreamingJob:
    """Streaming queries that maintain a table, and a `read` function for that table.

    Checkpoints are stored in the warehouse, so each run resumes where the previous one stopped.
    """

    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]
    # A query copies the session config at startup, so this context can apply per-job overrides.
    starting: Callable[[], AbstractContextManager] = nullcontext

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the queries with an optional trigger, e.g. `processingTime="5 minutes"`."""
        writers = (
            writer.trigger(**trigger) if trigger else writer for writer in self.writers
        )
        with self.starting():
            return [writer.start() for writer in writers]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        with self._running(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()

    def run_one_batch(self) -> None:
        """Process one micro-batch, then stop. The long trigger interval prevents a second one."""
        with self._running(processingTime="1 day") as queries:
            for query in queries:
                while (
                    not query.awaitTermination(_POLL_SECONDS)
                    and query.lastProgress is None
                ):
                    continue

    @contextmanager
    def _running(self, **trigger) -> Iterator[list[StreamingQuery]]:
        queries = self.start(**trigger)
        try:
            yield queries
        finally:
            for query in queries:
                query.stop()


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a landing directory using the declared schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files more than a week older than the newest one.
    reader.option("maxFileAge", "36500d")
    return reader.parquet(files.require_path(spark, folder)).select(schema.names)


def stream_writer(
    rows: DataFrame, warehouse: Warehouse, name: str, mode: str = "append"
) -> DataStreamWriter:
    """Create a stream writer with its own checkpoint location in the warehouse."""
    checkpoint = warehouse.path("checkpoints", name)
    return rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)


def append_to(rows: DataFrame, warehouse: Warehouse, name: str) -> DataStreamWriter:
    """Create an exactly-once writer that appends to Parquet files under `<root>/appended`."""
    writer = stream_writer(rows, warehouse, name).format("parquet")
    return writer.option("path", warehouse.path("appended", name))


def read_appended(warehouse: Warehouse, name: str, schema: StructType) -> DataFrame:
    """Read all batches committed by `append_to`."""
    return warehouse.spark.read.schema(schema).parquet(warehouse.path("appended", name))


def upsert_to_table(
    updates: DataFrame, warehouse: Warehouse, name: str, keys: Sequence[str] = ()
) -> StreamingJob:
    """Upsert the updated rows of a streaming aggregate into a table after each micro-batch."""
    table = warehouse.incremental(name, keys)
    writer = stream_writer(updates, warehouse, name, "update")
    writer.foreachBatch(partial(merge_batch, table))
    return StreamingJob([writer], lambda: table.read(updates.schema))


def merge_batch(table: IncrementalTable, rows: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch. If already merged before a crash, run it only to commit its state."""
    if not table.merge(batch_id, rows):
        rows.write.format("noop").mode("append").save()
