"""CSV readers and writer for all exports: RFC 4180 with a header, with lossless round trips."""

import csv
import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerline.functions.text import column_named
from ledgerline.schemas import TEXT, conform_to_schema, create_empty_df
from ledgerline.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_STRICT_READ_OPTIONS = {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    # If unset, this defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def csv_writer(df: DataFrame, compressed: bool = False) -> DataFrameWriter:
    """Return a CSV writer that encodes null as an empty field and an empty string as `""`.

    Values may contain line breaks, so files are not splittable, whether or not `compressed` is set.
    """
    writer = df.write.format("csv").options(
        **_CSV_OPTIONS, timestampFormat=_TIMESTAMP_FORMAT
    )
    return writer.options(**_FAST_GZIP_OPTIONS) if compressed else writer


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. A missing path fails eagerly; a bad header or value fails at scan time."""
    # Spark reads `""` as null when `nullValue` is empty. With a sentinel that never occurs in
    # the data, only unquoted empty fields are null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, **_STRICT_READ_OPTIONS)
    return reader.csv(files.require_path(spark, path), nullValue=null_sentinel)


def read_external_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the schema's columns from CSV files that another tool may have written.

    All files must have the same header, which may reorder the columns and include extra ones. CRLF
    line endings are supported. Returns an empty DataFrame if the folder contains no lines.
    """
    header_row = spark.read.text(files.require_path(spark, path), lineSep="\n").first()
    if header_row is None:
        return create_empty_df(spark, schema)
    (names,) = csv.reader([header_row.value.lstrip("\N{ZERO WIDTH NO-BREAK SPACE}")])
    conform_to_schema(
        create_empty_df(spark, StructType([StructField(name, TEXT) for name in names])),
        schema,
    )
    *fields, last_field = (
        schema[name] if name in schema.names else StructField(name, TEXT)
        for name in names
    )
    if not header_row.value.endswith("\r"):
        return read_csv(spark, path, StructType([*fields, last_field])).select(
            schema.names
        )
    # Setting `lineSep` to CRLF would also rewrite CRLF inside values. Instead, let the reader treat
    # the carriage return as part of the last field (unless it is quoted) and strip it afterwards.
    raw_name = last_field.name + "\r" * (not header_row.value.endswith('"\r'))
    df = read_csv(spark, path, StructType([*fields, StructField(raw_name, TEXT)]))
    stripped = F.regexp_replace(
        F.nullif(column_named(raw_name), F.lit("\r")), r"\r\z", ""
    )
    cast_error = F.raise_error(
        F.concat(F.lit(f"unreadable {last_field.name} in {path}: "), stripped)
    )
    value = F.when(
        stripped.isNotNull(),
        F.coalesce(stripped.try_cast(last_field.dataType), cast_error),
    )
    return df.withColumn(last_field.name, value).select(schema.names)


def part_number() -> Column:
    """Extract the writing partition's index from the file name of each row read from an export."""
    return F.regexp_extract("_metadata.file_name", r"\Apart-(\d+)", 1).cast("int")
