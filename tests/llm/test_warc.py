"""Test lossless WARC round trips and decoding of deliberately corrupted archives."""

import hashlib
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.sql import functions as F

from ledgerline.llm.warc import (
    decode_archives,
    extract_page_id,
    read_archives,
    write_archives,
)
from tests.llm.support import random_text, with_partitions
from tests.support import count_rows_by_value, make_df, records

PAGE_SCHEMA = "page_id long, url string, html string"
VALID_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x>\r\n"
    b"WARC-Date: 2024-03-01T10:00:00Z\r\nWARC-Target-URI: http://example.com/\r\n\tfolded\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)
ZSTD_DICTIONARY = zstandard.train_dictionary(
    2048,
    [VALID_RECORD + random_text(seed, 50).encode() for seed in range(200)],
    k=64,
    d=8,
)


def compress_record(record: bytes, dictionary=ZSTD_DICTIONARY, **options) -> bytes:
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True, **options
    )
    return compressor.compress(record)


def make_skippable_frame(content: bytes, magic: int = 0x184D2A5D) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def test_pages_round_trip_across_multiple_splits(spark, tmp_path):
    html_bodies = [f"<p>{random_text(seed, 150)}</p>" for seed in range(120)]
    html_bodies += (
        ["é" * 500] * 3
        + ["x" * 999] * 2
        + [None, "", "\r\n\r\nWARC/1.1\r\n", random_text(0, 400_000)]
    )
    rows = [
        (page_id, f"http://example.com/{page_id}\r\nX: y" if page_id else None, html)
        for page_id, html in enumerate(html_bodies)
    ]
    archive_dir = str(tmp_path / "with space")
    pages_df = with_partitions(make_df(spark, rows, PAGE_SCHEMA), 2).withColumn(
        "payload", F.lit(1)
    )
    assert sum(
        row.records for row in write_archives(pages_df, archive_dir).collect()
    ) == len(rows)
    for path in Path(archive_dir).glob("*.warc.zst"):
        assert path.read_bytes()[:4] == struct.pack("<I", 0x184D2A5D)

    records_df = read_archives(spark, archive_dir, split_bytes=5000).withColumns(
        {
            "page_id": extract_page_id("record_id"),
            "refers_to": extract_page_id("refers_to"),
        }
    )
    decoded_rows = sorted(records(records_df), key=lambda row: row["page_id"])
    assert [row["page_id"] for row in decoded_rows] == list(range(len(rows)))
    for row, html in zip(decoded_rows, html_bodies):
        payload = (html or "").encode()
        is_revisit = row["page_id"] in (120, 121)
        assert (row["error"], row["http_status"], row["payload_bytes"]) == (
            None,
            200,
            len(payload),
        )
        assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert (row["record_type"], row["refers_to"], row["payload"]) == (
            ("revisit", 122, None) if is_revisit else ("response", None, payload)
        )
    assert decoded_rows[1]["target_uri"] == "http://example.com/1%0D%0AX:%20y"
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tmp_path):
    pages_df = make_df(
        spark, [(1, None, "y" * 1000)] * 2 + [(None, None, "y" * 1000)], PAGE_SCHEMA
    )
    write_archives(pages_df, str(tmp_path / "some"))
    records_df = read_archives(spark, str(tmp_path / "some")).select(
        extract_page_id("record_id"), "record_type"
    )
    assert count_rows_by_value(records_df) == {(1, "response"): 2, (None, "revisit"): 1}
    assert write_archives(pages_df.limit(0), str(tmp_path / "none")).isEmpty()
    assert read_archives(spark, str(tmp_path / "none")).isEmpty()


def test_reports_corruption_and_reads_adjacent_records(spark):
    valid_frame = compress_record(VALID_RECORD)
    dictionary_frame = make_skippable_frame(ZSTD_DICTIONARY.as_bytes())
    frames_by_error = {
        None: compress_record(VALID_RECORD, write_content_size=False)
        + make_skippable_frame(b"index", 0x184D2A50),
        "not_a_frame": b"junk",
        "corrupt_frame": valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        "bad_version": compress_record(VALID_RECORD.replace(b"WARC/1.0", b"WARC/9.9")),
        "bad_header": compress_record(
            VALID_RECORD.replace(b"WARC-Type:", b"WARC Type")
        ),
        "bad_header date": compress_record(
            VALID_RECORD.replace(b"2024-03", b"2024-13")
        ),
        "missing_header": compress_record(
            VALID_RECORD.replace(b"WARC-Target-URI", b"Other")
        ),
        "bad_length": compress_record(VALID_RECORD.replace(b"Length: 5", b"Length: 4")),
        "bad_length two records": compress_record(VALID_RECORD * 2),
        "bad_length no end": compress_record(VALID_RECORD[:-4] + b"abcd"),
        "bad_digest": compress_record(
            VALID_RECORD.replace(
                b"Content-", b"WARC-Block-Digest: sha1:" + b"A" * 32 + b"\r\nContent-"
            )
        ),
    }
    cases = {
        str(name): (
            dictionary_frame + valid_frame + frame + valid_frame,
            [None, name and name.split()[0], None],
        )
        for name, frame in frames_by_error.items()
    }
    cases |= {
        "cut short": (
            dictionary_frame + valid_frame + valid_frame[:-5],
            [None, "truncated_frame"],
        ),
        "packed dictionary": (
            make_skippable_frame(compress_record(ZSTD_DICTIONARY.as_bytes(), None))
            + valid_frame,
            [None],
        ),
        "no dictionary": (compress_record(VALID_RECORD, None), [None]),
        "lost dictionary": (valid_frame, ["corrupt_frame"]),
        "broken dictionary": (
            make_skippable_frame(b"not a dictionary") + valid_frame,
            ["bad_dictionary"],
        ),
        "empty": (b"", []),
        "null": (None, []),
    }
    archives_df = make_df(
        spark,
        [(name, case[0]) for name, case in cases.items()],
        "path string, content binary",
    )
    decoded_rows = records(decode_archives(with_partitions(archives_df, 1)))
    errors = {
        name: [row["error"] for row in decoded_rows if row["path"] == name]
        for name in cases
    }
    assert errors == {name: expected for name, (_, expected) in cases.items()}
    valid_records = {
        (row["target_uri"], row["payload"]) for row in decoded_rows if not row["error"]
    }
    assert valid_records == {("http://example.com/ folded", b"hello")}
