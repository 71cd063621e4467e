"""Scratch folders on shared cluster storage, so intermediate results survive executor loss."""

import re
import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the session's checkpoint directory, kept until the application ends."""
    return files.make_temporary_folder(
        spark, _get_scratch_root(spark), f"ledgerline-{label}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back.

    This truncates the lineage, freezes any sampled or order-dependent values, and gives the planner
    accurate size statistics. The files are kept until they are released or the application ends.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, label)
    df.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release_materialized(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read afterwards."""
    for df in materialized_dfs:
        files.remove_temporary_folder(df.sparkSession, _materialized_paths.pop(df))


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"
