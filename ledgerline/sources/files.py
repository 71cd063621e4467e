"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.errors import MissingInputError

SUCCESS_MARKER = "_SUCCESS"
_temporary_folders: set[str] = set()


def join_path(folder: str, name: str) -> str:
    """Return the path of `name` inside `folder`."""
    return f"{str(folder).rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def overlap(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    resolved = (_resolve_filesystem(spark, path) for path in (one, other))
    first, second = (
        join_path(fs.makeQualified(path).toString(), "") for fs, path in resolved
    )
    return first.startswith(second) or second.startswith(first)


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path or glob unchanged, raising `MissingInputError` if nothing matches it."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.globStatus(hadoop_path):
        raise MissingInputError(f"no input at {path}")
    return path


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the success marker of a completed Spark write."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total stored size of everything matching the path or glob."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if needed and return its fully qualified URI, with scheme and authority."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted on exit, leaving `parent` in place."""
    path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temporary_folders.add(path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by `make_temporary_folder` in this process; reject any other path."""
    if path not in _temporary_folders:
        raise ValueError(f"{path} is not a temporary folder of this run")
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
    _temporary_folders.remove(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per data file under the path. Content is read only if its column is used."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(require_path(spark, path))


def get_input_version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes if a file under the path is added, removed or rewritten."""
    metadata_hash = F.xxhash64("path", "length", "modificationTime")
    count, digest = (
        scan_files(spark, path).agg(F.count("*"), F.bit_xor(metadata_hash)).first()
    )
    return f"{count}:{digest}"


def get_output_version(spark: SparkSession, folder: str) -> str | None:
    """Return a fingerprint of a completed Spark write and its files, or None if incomplete."""
    fs, marker = _resolve_filesystem(spark, join_path(folder, SUCCESS_MARKER))
    if not fs.exists(marker):
        return None
    summary = fs.getContentSummary(marker.getParent())
    finished_at = fs.getFileStatus(marker).getModificationTime()
    return f"{finished_at}:{summary.getFileCount()}:{summary.getLength()}"


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
