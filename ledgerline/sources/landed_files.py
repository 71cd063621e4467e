"""Read folders of downloaded `.json` and `.csv` files as response tables.

Each file is treated as a successful response fetched at its modification time. IDs are assigned in
path order, so when timestamps tie, the path that sorts last is considered newer. The `path` column
is retained so that quarantined records identify their source file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ordered import with_running_totals
from ledgerline.plans.joins import join_with_size_estimate
from ledgerline.sources import files

HTTP_OK = 200
_BYTE_ORDER_MARK = chr(0xFEFF)


def read_order_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one order payload per JSON file under the path. For huge files, see `large_arrays`."""
    return _read_responses(spark, path, "payload_id")


def read_rate_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one rate response per CSV file under the path."""
    return _read_responses(spark, path, "file_id")


def _read_responses(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    files_df = files.scan_files(spark, path)
    ids_df = with_running_totals(
        files_df.select("path"), ["path"], {id_column: F.lit(1)}
    )
    return join_with_size_estimate(files_df, ids_df, ["path"]).select(
        id_column,
        F.col("modificationTime").alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.btrim(F.col("content").cast("string"), F.lit(_BYTE_ORDER_MARK)).alias("body"),
        "path",
    )
