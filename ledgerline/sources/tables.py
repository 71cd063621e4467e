"""Read Parquet inputs and validate them against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline import schemas
from ledgerline.sources import files

# Tables that a data directory may contain, each stored as `<name>.parquet`.
INPUT_TABLES = {
    "order_payloads": schemas.ORDER_PAYLOAD_SCHEMA,
    "order_feed": schemas.RAW_LINE_SCHEMA,
    "staged_lines": schemas.CLEAN_LINE_SCHEMA,
    "booked_lines": schemas.CONVERTED_LINE_SCHEMA,
    "rate_files": schemas.RATE_FILE_SCHEMA,
    "rate_feed": schemas.PUBLISHED_RATE_SCHEMA,
    "currency_rates": schemas.CURRENCY_RATE_SCHEMA,
}
# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory that must exist and contain the declared columns."""
    return schemas.conform_to_schema(
        spark.read.parquet(files.require_path(spark, path)), schema
    )


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read stored order responses, repartitioning if the input is too small to use all cores.

    JSON compresses tenfold in Parquet and is slow to parse, so file size understates the scan cost.
    """
    payloads = read_parquet(spark, path, schemas.ORDER_PAYLOAD_SCHEMA)
    num_cores = spark.sparkContext.defaultParallelism
    if files.size_in_bytes(spark, path) >= num_cores * _MIN_SPLIT_BYTES // 2:
        return payloads
    return payloads.repartition(num_cores, "payload_id")


def input_path(data_dir: str, table: str) -> str:
    """Return the table's path within a data directory."""
    return files.join_path(data_dir, f"{table}.parquet")


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the `INPUT_TABLES` from a data directory."""
    path = input_path(data_dir, table)
    if table == "order_payloads":
        return read_payloads(spark, path)
    return read_parquet(spark, path, INPUT_TABLES[table])
