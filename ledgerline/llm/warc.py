"""Read and write Zstandard-compressed web archives (`.warc.zst`).

Spark lists the files, and tasks stream them one record at a time through Arrow filesystems (local
or mounted directories, HDFS, S3, GCS, Azure). Large files are split at frame boundaries and read
in parallel. Use `decode_archives` for storage that only Spark can access.
"""

import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import digest
from ledgerline.llm import warc_format as wire
from ledgerline.llm.tasks import map_rows
from ledgerline.plans.joins import join_with_size_estimate
from ledgerline.plans.scratch import materialize
from ledgerline.sources import files

RECORD_FIELDS = {
    "path": "string",
    "offset": "long",
    "frame_bytes": "long",
    "error": "string",
    "record_type": "string",
    "record_id": "string",
    "target_uri": "string",
    "refers_to": "string",
    "headers": "map<string, string>",
    "http_status": "int",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_digest": "string",
}
_RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_FIELDS.items()
)
_PAGE_URN = "urn:ledgerline:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class ArchiveConfig:
    """Archive writer settings. Each file's dictionary is trained on its first `sample_records`."""

    min_revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"
    level: int = 3
    dictionary_bytes: int = 64 << 10
    sample_records: int = 256


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 64 << 20
) -> DataFrame:
    """Read all `*.warc.zst` files under `path`, returning one `RECORD_FIELDS` row per frame.

    `payload` is the HTTP body, or the whole block for non-HTTP records. For revisit records it is
    null, and `payload_bytes` is the declared size of the original. `payload_digest` is the declared
    digest in hex, verified when the full payload is present.

    Corrupt data does not fail the job: it produces a row with only its location and an `error`,
    and reading resumes at the next frame. The error codes are `bad_dictionary`, `not_a_frame`,
    `truncated_frame`, `corrupt_frame`, `oversized_record`, `bad_version`, `bad_header`,
    `missing_header`, `bad_length` and `bad_digest`. Empty files and folders produce no rows.
    """

    def split_archives(archives: Iterator[tuple]) -> Iterator[tuple]:
        for file_path, size in archives:
            yield from _compute_splits(file_path, size, split_bytes)

    def read_splits(splits: Iterator[tuple]) -> Iterator[tuple]:
        for file_path, start, end in splits:
            with _open(file_path) as file:
                yield from _read_records(file, file_path, start, end)

    files_df = files.scan_files(spark, path).filter(F.col("path").endswith(".warc.zst"))
    splits_df = map_rows(
        files_df.select("path", "length"),
        split_archives,
        "path string, start long, end long",
    )
    # Split rows are tiny but expensive to process, so AQE must not coalesce their partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_rows(
        splits_df.repartition(num_partitions, "path", "start"),
        read_splits,
        _RECORD_SCHEMA,
    )


def decode_archives(archives: DataFrame) -> DataFrame:
    """Like `read_archives`, but for whole files as (`path`, `content`) rows. Skips null content."""

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, content in rows:
            yield from _read_records(io.BytesIO(content), path, 0, len(content))

    return map_rows(
        archives.select("path", "content").dropna(subset="content"),
        decode_partition,
        _RECORD_SCHEMA,
    )


def write_archives(
    pages: DataFrame, folder: str, rules: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write a record per (`page_id`, `url`, `html`) row; return a (`path`, `records`) manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id gets a response record and the others get revisit records. Null html is written as an empty
    payload, and a missing url falls back to the record id. Duplicate rows produce duplicate
    records, and null ids rank lowest. Other columns are ignored. Empty input writes no archives.

    The folder must be new or empty. Each file becomes visible only once complete, and a retried
    task overwrites its own file.
    """
    spark = pages.sparkSession
    if files.names_in(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    output_dir = files.make_folder(spark, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads_df = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", digest("payload"))
    originals_df = (
        payloads_df.filter(F.length("payload") >= rules.min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    records_df = join_with_size_estimate(payloads_df, originals_df, ["digest"]).select(
        *payloads_df.columns[:3], "original"
    )
    files_df = map_rows(
        records_df,
        lambda partition: _write_file(partition, output_dir, rules),
        "path string, records long",
    )
    manifest = materialize(files_df, "archives")
    files.write_text(spark, files.join_path(folder, files.SUCCESS_MARKER), "")
    return manifest


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by `write_archives`; null for other ids."""
    return F.regexp_extract(record_id, rf"\A<{_PAGE_URN}(-?\d+)>", 1).try_cast("long")


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", path), safe="/:@")
    )


def _open(path: str) -> BinaryIO:
    fs, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(fs.open_input_file(fs_path), _BUFFER_BYTES)


def _compute_splits(
    path: str, size: int, split_bytes: int
) -> Iterator[tuple[str, int, int]]:
    start = 0
    if size > split_bytes:
        with _open(path) as file:
            for frame in wire.iter_frames(file, 0, size):
                if frame.offset - start >= split_bytes:
                    yield path, start, frame.offset
                    start = frame.offset
    yield path, start, size


def _read_records(file: BinaryIO, path: str, start: int, end: int) -> Iterator[tuple]:
    def build_row(offset: int, length: int, **fields) -> tuple:
        return tuple(
            map(
                {"path": path, "offset": offset, "frame_bytes": length, **fields}.get,
                RECORD_FIELDS,
            )
        )

    try:
        decompressor = wire.load_dictionary(file)
    except wire.WarcFormatError as exc:
        yield build_row(start, end - start, error=str(exc))
        return
    for offset, length, error in wire.iter_frames(file, start, end):
        fields = {"error": error}
        try:
            if not error:
                frame = wire.read_at(file, offset, length)
                fields = _extract_record_fields(
                    wire.decompress(decompressor, frame, wire.MAX_RECORD_BYTES)
                )
        except wire.WarcFormatError as exc:
            fields = {"error": str(exc)}
        yield build_row(offset, length, **fields)


def _extract_record_fields(record: bytes) -> dict:
    headers, payload = wire.parse_record(record)
    status = size = None
    if headers.get("content-type", "").lower().startswith("application/http"):
        status, size, payload = wire.parse_http_message(payload)
    declared_digest = wire.parse_digest(headers.get("warc-payload-digest"))
    if headers["warc-type"] == "revisit":
        payload = None
    else:
        size = len(payload)
        if "warc-truncated" not in headers and "warc-segment-number" not in headers:
            wire.check_digest(headers.get("warc-payload-digest"), payload)
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "http_status": status,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": declared_digest and declared_digest[1].hex(),
    }


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    urn = f"{_PAGE_URN}{'unknown' if page_id is None else page_id}"
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or urn, safe="!#$%&'()*+,/:;=?@[]"),
        "WARC-Payload-Digest": wire.compute_labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_PAGE_URN}{original_id}>",
        }
    http_head = _HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload)
    return wire.format_record(headers, http_head if is_revisit else http_head + payload)


def _write_file(
    pages: Iterator[tuple], folder: str, rules: ArchiveConfig
) -> Iterator[tuple]:
    records = (_build_page_record(*page, rules.date) for page in pages)
    sample = list(islice(records, rules.sample_records))
    if not sample:
        return
    dictionary = _train_dictionary(sample, rules)
    compressor = zstandard.ZstdCompressor(
        rules.level, dict_data=dictionary, write_checksum=True
    )
    path = files.join_path(
        folder, f"part-{TaskContext.get().partitionId():06d}.warc.zst"
    )
    fs, final_path = _resolve_filesystem(path)
    _, temp_path = _resolve_filesystem(
        files.join_path(folder, f"_unfinished-{uuid.uuid4().hex}")
    )
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        if dictionary:
            file.write(wire.build_dictionary_frame(dictionary))
        for count, record in enumerate(chain(sample, records), start=1):
            file.write(compressor.compress(record))
    fs.move(temp_path, final_path)
    yield path, count


def _train_dictionary(
    sample: list[bytes], rules: ArchiveConfig
) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None (no dictionary) if the sample is too small."""
    size = min(rules.dictionary_bytes, sum(map(len, sample)) // 8)
    try:
        return zstandard.train_dictionary(size, sample, k=256, d=8, level=rules.level)
    except zstandard.ZstdError:
        return None
