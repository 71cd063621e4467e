"""Parse and serialize the `.warc.zst` format (ISO 28500 with the IIPC Zstandard profile).

A file may start with a skippable frame containing an optionally compressed dictionary. Each
record is one Zstandard frame (RFC 8878). Other skippable frames may appear anywhere.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

import zstandard

FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
# Arrow values must stay below 2 GiB. Records that decompress past this limit are reported as errors.
MAX_RECORD_BYTES = 1 << 30

_MAX_DICTIONARY_BYTES = 32 << 20
_MAX_FRAME_HEADER_BYTES = 18
_SCAN_BYTES = 1 << 16
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_TYPES_REQUIRING_TARGET_URI = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_HEADER_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):([^\r\n]*)")


class WarcFormatError(Exception):
    """Raised for an invalid frame or record. The argument is the error code."""


class Frame(NamedTuple):
    """The byte range of a frame or, if `error` is set, of corrupt data up to the next frame."""

    offset: int
    length: int
    error: str | None = None


def iter_frames(file: BinaryIO, start: int, end: int) -> Iterator[Frame]:
    """Yield the non-skippable frames between two frame boundaries, parsing only their headers."""
    while start < end:
        try:
            length, skippable = _measure_frame(file, start, end)
            frame = Frame(start, length)
        except WarcFormatError as exc:
            frame, skippable = (
                Frame(start, _find_next_magic(file, start, end) - start, str(exc)),
                False,
            )
        if not skippable:
            yield frame
        start += frame.length


def load_dictionary(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Return a decompressor using the dictionary in the file's leading skippable frame, if any."""
    header = read_at(file, 0, 8)
    if len(header) < 8 or not header.startswith(DICTIONARY_FRAME_MAGIC):
        return zstandard.ZstdDecompressor()
    try:
        content = file.read(
            min(int.from_bytes(header[4:], "little"), _MAX_DICTIONARY_BYTES)
        )
        if content.startswith(FRAME_MAGIC):
            content = decompress(
                zstandard.ZstdDecompressor(), content, _MAX_DICTIONARY_BYTES
            )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_FULLDICT
        )
        return zstandard.ZstdDecompressor(dictionary)
    except (WarcFormatError, zstandard.ZstdError) as exc:
        raise WarcFormatError("bad_dictionary") from exc


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the leading skippable frame that stores the compressed dictionary."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(content)) + content


def decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    """Decompress one frame, verifying its size and checksum."""
    chunks, size = [], 0
    try:
        for chunk in decompressor.read_to_iter(frame):
            chunks.append(chunk)
            size += len(chunk)
            if size > max_bytes:
                raise WarcFormatError("oversized_record")
    except zstandard.ZstdError as exc:
        raise WarcFormatError("corrupt_frame") from exc
    return b"".join(chunks)


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and content length headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a single record and return its headers (keyed by lowercase name) and block."""
    head, _, rest = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcFormatError("bad_version")
    headers = {}
    for line in lines:
        if not (field := _HEADER_FIELD_PATTERN.fullmatch(line)):
            raise WarcFormatError("bad_header")
        name, value = field[1].lower(), field[2].strip()
        if name in headers and name in _REQUIRED_HEADERS:
            raise WarcFormatError("bad_header")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    required = (
        *_REQUIRED_HEADERS,
        *["warc-target-uri"]
        * (headers.get("warc-type") in _TYPES_REQUIRING_TARGET_URI),
    )
    if not all(map(headers.get, required)):
        raise WarcFormatError("missing_header")
    try:
        datetime.fromisoformat(headers["warc-date"])
    except ValueError as exc:
        raise WarcFormatError("bad_header") from exc
    block = rest[: -len(_BLANK_LINE)]
    declared_length = headers["content-length"].lstrip("0") or "0"
    if declared_length != str(len(block)) or not rest.endswith(_BLANK_LINE):
        raise WarcFormatError("bad_length")
    check_digest(headers.get("warc-block-digest"), block)
    return headers, block


def parse_http_message(block: bytes) -> tuple[int | None, int | None, bytes]:
    """Return the status code, declared content length and body of an HTTP message."""
    head, _, body = block.partition(_BLANK_LINE)
    status = re.match(rb"HTTP/\S+ (\d{3})", head)
    length = re.search(rb"(?i)\ncontent-length:\s*(\d{1,18})\b", head)
    return status and int(status[1]), length and int(length[1]), body


def compute_labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_digest(labelled_digest: str | None) -> tuple[str, bytes] | None:
    """Parse a base32 or hex digest into (algorithm, value); None if missing or unsupported."""
    algorithm, _, value = (labelled_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as exc:
        raise WarcFormatError("bad_digest") from exc


def check_digest(labelled_digest: str | None, content: bytes) -> None:
    expected = parse_digest(labelled_digest)
    if expected and hashlib.new(expected[0], content).digest() != expected[1]:
        raise WarcFormatError("bad_digest")


def read_at(file: BinaryIO, offset: int, length: int) -> bytes:
    file.seek(offset)
    return file.read(length)


def _measure_frame(file: BinaryIO, start: int, end: int) -> tuple[int, bool]:
    """Return the length of the frame at `start` and whether it is skippable."""
    header = read_at(file, start, _MAX_FRAME_HEADER_BYTES)
    skippable = header[1:4] == DICTIONARY_FRAME_MAGIC[1:] and header[0] >> 4 == 5
    if skippable:
        offset = start + 8 + int.from_bytes(header[4:8], "little")
    elif header.startswith(FRAME_MAGIC):
        try:
            offset, is_last_block = start + zstandard.frame_header_size(header), False
        except zstandard.ZstdError as exc:
            raise WarcFormatError("truncated_frame") from exc
        while not is_last_block and offset <= end:
            block_header = int.from_bytes(read_at(file, offset, 3), "little")
            is_last_block = block_header & 1
            is_rle = block_header >> 1 & 3 == 1
            offset += 3 + (1 if is_rle else block_header >> 3)
        has_checksum = bool(header[4] & 4)
        offset += 4 * has_checksum
    else:
        raise WarcFormatError("not_a_frame")
    if offset > end:
        raise WarcFormatError("truncated_frame")
    return offset - start, skippable


def _find_next_magic(file: BinaryIO, after: int, end: int) -> int:
    for start in range(after + 1, end, _SCAN_BYTES):
        index = read_at(file, start, _SCAN_BYTES + len(FRAME_MAGIC) - 1).find(
            FRAME_MAGIC
        )
        if index >= 0:
            return min(start + index, end)
    return end
