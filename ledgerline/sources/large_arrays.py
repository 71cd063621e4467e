"""Split JSON exports that are too large for one task into payloads on record boundaries.

Tasks read a file in parallel as fragments delimited by `}`. A cumulative quote count identifies
fragments that start inside a string, and the cumulative brace depth then identifies those that
start at a record boundary. A file is an array of objects if and only if all its payloads are.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ordered import RANGE_BUCKET, with_preceding_aggregates
from ledgerline.plans.joins import join_with_size_estimate
from ledgerline.plans.scratch import materialize
from ledgerline.sources import files
from ledgerline.sources.landed_files import HTTP_OK

_NEXT_RECORD_PATTERN = r"\A[ \t\r\n]*+,(?=[ \t\r\n]*+\{)"


def read_order_exports(
    spark: SparkSession, path: str, payload_bytes: int = 1 << 20
) -> DataFrame:
    """Read the JSON files under `path` as order payloads of roughly `payload_bytes` each.

    `payload_id` is the payload's byte offset in the file given by the `path` column. Corruption
    invalidates only some of a file's payloads, so use strict ingestion for an all-or-nothing load.
    Spark skips zero-byte files.
    """

    def with_running_aggregates(df: DataFrame, **aggregates) -> DataFrame:
        return with_preceding_aggregates(df, ["place"], ["path"], **aggregates)

    fragments = materialize(_read_fragments(spark, path), "fragments")
    df = with_running_aggregates(
        fragments, sums={"start": F.col("bytes"), "quotes_before": F.col("quotes")}
    )
    in_string = F.col("quotes_before") % 2 == 1
    depth_delta = F.when(in_string, F.col("opens_if_in_string")).otherwise(
        F.col("opens")
    )
    df = with_running_aggregates(df, sums={"depth": depth_delta})
    is_record_start = ~in_string & (F.col("depth") == 0) & F.col("follows_comma")
    record_offset = F.when(is_record_start, F.col("start")).otherwise(0)
    df = with_running_aggregates(df, maxima={"record": record_offset})

    sorted_fragments = F.array_sort(F.collect_list(F.struct("start", "text")))
    payload_index = F.floor(F.greatest("record", record_offset) / payload_bytes)
    payloads = df.groupBy("path", payload_index).agg(
        F.min("start").alias("payload_id"),
        F.sum("bytes").alias("bytes"),
        F.array_join(sorted_fragments["text"], "}").alias("text"),
    )
    bytes_read = fragments.groupBy("path").agg(F.sum("bytes").alias("read"))
    file_metadata = files.scan_files(spark, path).select(
        _file_path(), "length", "modificationTime"
    )
    file_stats = file_metadata.join(bytes_read, "path")
    # The reader strips a three-byte BOM and a closing brace at the end of the file.
    missing_closing_brace = (F.col("length") - F.col("read")).isin(0, 3)
    is_last = F.col("payload_id") + F.col("bytes") == F.col("read")
    text = F.regexp_replace("text", _NEXT_RECORD_PATTERN, "[")
    body = F.concat(
        F.when(F.col("payload_id") > 0, text).otherwise(F.col("text")),
        F.when(~is_last, "}]").when(missing_closing_brace, "}").otherwise(""),
    )
    return join_with_size_estimate(payloads, file_stats, ["path"]).select(
        "payload_id",
        F.col("modificationTime").alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        body.alias("body"),
        "path",
    )


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read each fragment with its position, quote count and net change in brace depth."""
    reader = spark.read.option("recursiveFileLookup", True)
    text = F.col("value")
    unescaped = F.concat(F.regexp_replace(text, r"(?s)\\.", ""), F.lit("}"))

    def compute_depth_delta(fragment: Column) -> Column:
        without_strings = F.regexp_replace(fragment, r'"[^"]*+"?', "")
        return F.regexp_count(without_strings, F.lit(r"\{")) - without_strings.endswith(
            "}"
        ).cast("int")

    return reader.text(files.require_path(spark, path), lineSep="}").select(
        _file_path(),
        F.col("_metadata.file_block_start").alias(RANGE_BUCKET),
        F.monotonically_increasing_id().alias("place"),
        text.alias("text"),
        (F.octet_length(text) + 1).alias("bytes"),
        F.regexp_count(unescaped, F.lit('"')).alias("quotes"),
        compute_depth_delta(unescaped).alias("opens"),
        compute_depth_delta(F.concat(F.lit('"'), unescaped)).alias(
            "opens_if_in_string"
        ),
        text.rlike(_NEXT_RECORD_PATTERN).alias("follows_comma"),
    )


def _file_path() -> Column:
    return F.col("_metadata.file_path").alias("path")
