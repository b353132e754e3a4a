"""Serialize and parse Zstandard-compressed WARC 1.1 archives.

An archive is a skippable frame containing its dictionary, followed by one frame per record.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import zstandard

# The magic numbers of Zstandard's skippable frames; the WARC format uses one for the dictionary.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEAD, _HEAD_BYTES = "<II", 8

# An empty skippable frame, which all readers ignore.
EMPTY_FRAME = struct.pack(_FRAME_HEAD, _SKIPPABLE_MAGIC_RANGE[0], 0)

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_PARTIAL_RECORD_HEADERS = ("warc-truncated", "warc-segment-number")
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d))?)?)?"
)
_BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
_SAMPLE_BYTES = 8 << 10
_MIN_SAMPLES = 16
_COMPRESSION_LEVEL = 3
_READ_BYTES = 4 << 10


class Record(NamedTuple):
    """A parsed WARC record and the byte offset of its frame. Header names are lowercased."""

    offset: int
    headers: dict[str, str] | None = None
    http_headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length to its headers."""
    digest = format_digest(hashlib.sha1(block).digest())
    headers = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header_text = "\r\n".join(
        [_VERSIONS[-1], *(f"{name}: {value}" for name, value in headers.items())]
    )
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def compress_archives(records: Iterable[bytes], archive_bytes: int) -> Iterator[bytes]:
    """Compress records into archives of about ``archive_bytes`` each.

    Each archive has its own dictionary, trained on its first records.
    """
    records = iter(records)
    while training_records := _take_by_bytes(
        records, min(_TRAINING_BYTES, archive_bytes)
    ):
        samples = [record[:_SAMPLE_BYTES] for record in training_records] * -(
            -_MIN_SAMPLES // len(training_records)
        )
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, f=16
        )
        dict_data = zstandard.compress(dictionary.as_bytes())
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary, write_checksum=True
        )
        frames = list(map(compressor.compress, training_records))
        frames += _take_by_bytes(
            map(compressor.compress, records), archive_bytes - sum(map(len, frames))
        )
        yield b"".join(
            [
                struct.pack(_FRAME_HEAD, _DICTIONARY_FRAME_MAGIC, len(dict_data)),
                dict_data,
                *frames,
            ]
        )


def read_archive(data: bytes, max_record_bytes: int) -> Iterator[Record]:
    """Yield every record in an archive. Corrupt data yields a record with ``error`` set.

    If a frame cannot be decoded, reading resumes at the next frame.
    """
    try:
        decompressor, offset = _load_dictionary(data, max_record_bytes)
    except (ValueError, zstandard.ZstdError) as error:
        yield Record(0, error=f"bad dictionary: {error}")
        return
    while offset < len(data):
        try:
            if (end := _skippable_frame_end(data, offset)) is None:
                content, end = _decode_frame(
                    decompressor, data, offset, max_record_bytes
                )
                yield _parse_record(content, offset)
        except (ValueError, zstandard.ZstdError) as error:
            yield Record(offset, error=f"bad frame: {error}")
            end = data.find(zstandard.FRAME_HEADER, offset + 1)
        offset = len(data) if end < 0 else end


def _take_by_bytes(items: Iterator[bytes], byte_budget: int) -> list[bytes]:
    batch = []
    while byte_budget > 0 and (item := next(items, None)):
        batch.append(item)
        byte_budget -= len(item)
    return batch


def _load_dictionary(
    data: bytes, max_bytes: int
) -> tuple[zstandard.ZstdDecompressor, int]:
    """Load the dictionary, if any, and return a decompressor and the first record's offset."""
    if int.from_bytes(data[:4], "little") != _DICTIONARY_FRAME_MAGIC:
        return zstandard.ZstdDecompressor(), 0
    end = _skippable_frame_end(data, 0)
    dict_data = data[_HEAD_BYTES:end]
    if dict_data.startswith(zstandard.FRAME_HEADER):
        dict_data, _ = _decode_frame(
            zstandard.ZstdDecompressor(), dict_data, 0, max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data)), end


def _skippable_frame_end(data: bytes, offset: int) -> int | None:
    header = data[offset : offset + _HEAD_BYTES].ljust(_HEAD_BYTES, b"\0")
    magic, size = struct.unpack(_FRAME_HEAD, header)
    if magic not in _SKIPPABLE_MAGIC_RANGE:
        return None
    if (end := offset + _HEAD_BYTES + size) > len(data):
        raise ValueError("the archive is cut off")
    return end


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor, data: bytes, offset: int, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    stream = decompressor.decompressobj()
    content = bytearray()
    while not stream.eof:
        if not (chunk := data[offset : offset + _READ_BYTES]):
            raise ValueError("the archive is cut off")
        content += stream.decompress(chunk)
        offset += len(chunk)
        if len(content) > max_bytes:
            raise ValueError(f"it holds over {max_bytes} bytes")
    return bytes(content), offset - len(stream.unused_data)


def _parse_record(content: bytes, offset: int) -> Record:
    raw_headers, _, rest = content.partition(_BLANK_LINE)
    version, headers = _parse_headers(raw_headers)
    block = rest.removesuffix(_BLANK_LINE)
    if error := _find_record_error(
        version, headers, block, is_closed=len(block) < len(rest)
    ):
        return Record(offset, headers, error=error)

    http_headers, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        _, http_headers = _parse_headers(raw_http_headers)
    # These records lack the full payload, so their payload digest cannot be verified.
    is_partial = headers["warc-type"] == "revisit" or any(
        name in headers for name in _PARTIAL_RECORD_HEADERS
    )
    if not is_partial and _is_digest_mismatch(
        headers.get("warc-payload-digest", ""), payload
    ):
        return Record(offset, headers, http_headers, payload, "wrong payload digest")
    return Record(offset, headers, http_headers, payload)


def _find_record_error(
    version: str, headers: dict[str, str], block: bytes, is_closed: bool
) -> str | None:
    if version not in _VERSIONS:
        return "no WARC version line"
    if "" in headers:
        return "malformed header line"
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        return f"missing {', '.join(missing)}"
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        return "malformed warc-date"
    if not is_closed or headers["content-length"].lstrip("0") != str(len(block)).lstrip(
        "0"
    ):
        return "wrong content-length"
    if _is_digest_mismatch(headers.get("warc-block-digest", ""), block):
        return "wrong block digest"
    return None


def _parse_headers(raw_headers: bytes) -> tuple[str, dict[str, str]]:
    """Parse a header section into its first line and its fields.

    Duplicate fields are comma-joined, and lines without a field name are stored under the key "".
    """
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    fields = {}
    for line in lines:
        name, value = line.split(":", 1) if ":" in line else ("", line)
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields


def _is_digest_mismatch(expected: str, data: bytes) -> bool:
    """Return whether a base32 or hex digest fails to match ``data``. Unknown algorithms pass."""
    algorithm, _, value = expected.lower().rstrip("=").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, data).digest()
    return value not in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )
