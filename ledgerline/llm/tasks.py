"""Shared operator helpers for shipping code to executors, streaming rows and naming columns."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.functions.text import column_named
from ledgerline.plans.scratch import create_scratch_folder
from ledgerline.sources import files

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_BATCH_ROWS, _BATCH_BYTES = 1024, 4 << 20
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those added later.

    This is a no-op if the library was submitted as an archive, since executors already have it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    path = files.join_path(
        create_scratch_folder(spark, "code"), f"{_PACKAGE_DIR.name}.zip"
    )
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_contexts.add(sc)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition through `transform` as tuples, in Arrow batches of bounded size."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in transform(_iter_rows(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, str | bytes)
            )
            if len(buffer) >= _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _BATCH_ROWS).columns
                )
            )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that does not collide with any in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_result_columns(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Append result columns, replacing same-named input columns regardless of the input's case."""
    passthrough_cols = [
        column_named(name) for name in df.columns if name.lower() not in results
    ]
    return df.select(
        *passthrough_cols, *(column.alias(name) for name, column in results.items())
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of a struct as result columns, evaluating it once."""
    temp_col = unique_column_name(df, "_result")
    df = df.withColumn(temp_col, struct)
    fields = {
        field: df[temp_col][field] for field in df.schema[temp_col].dataType.names
    }
    return with_result_columns(df, fields).drop(temp_col)


def get_block_count(total_size: int, block_size: int) -> int:
    """Return the number of blocks needed to hold `total_size`, with a minimum of one."""
    return max(1, -(-total_size // block_size))
