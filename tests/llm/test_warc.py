"""Test WARC round trips, third-party archives and corruption handling. All data is synthetic."""

import io
import struct

import pytest
import zstandard

from shelflift.llm.warc import batch_records, parse_page_id, read_warc, write_warc
from shelflift.llm.warc_format import compress_archives, format_record, read_archive
from shelflift.session import create_literal_df
from tests.llm.support import generate_text
from tests.support import LARGE_INPUT_CONF, index_by_key, collect_rows, session_with

PAGES_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-01-01T00:00Z",
}
RECORD = format_record(HEADERS, b"hello")


def get_record_errors(archive: bytes) -> list[str | None]:
    return [record.error for record in read_archive(archive, max_record_bytes=10_000)]


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    pages = {page_id: generate_text(page_id, 300) for page_id in range(40)}
    pages |= {-1: "🧺\r\n\r\nWARC/1.1\r\n\x00", 50: generate_text(0, 90_000)}
    pages |= {60: None, 61: "", **dict.fromkeys(range(100, 140), pages[3])}
    rows = [
        (page_id, f"http://example.com/é {page_id}\r\nWARC-Type: x", html)
        for page_id, html in pages.items()
    ]
    pages_df = create_literal_df(
        session_with(spark, LARGE_INPUT_CONF), rows, PAGES_SCHEMA
    )
    write_warc(pages_df, str(tmp_path / "out"), archive_bytes=5_000)

    records_df = read_warc(spark, str(tmp_path / "out"))
    id_columns = {
        "page": parse_page_id("record_id"),
        "refers_to": parse_page_id("refers_to"),
    }
    actual = index_by_key(records_df.withColumns(id_columns), "page")
    assert actual.keys() == pages.keys()
    revisits = {60: 61, **dict.fromkeys([3, *range(100, 139)], 139)}
    for page_id, row in actual.items():
        payload = (pages[page_id] or "").encode()
        assert (row["error"], row["refers_to"]) == (None, revisits.get(page_id))
        assert row["payload"] == (b"" if page_id in revisits else payload)
        assert row["payload_bytes"] == len(payload)
        assert (
            row["url"] == f"http://example.com/%C3%A9%20{page_id}%0D%0AWARC-Type:%20x"
        )

    files = list((tmp_path / "out").glob("*.warc.zst"))
    assert len(files) > 4
    assert sum(
        decompress_archive(file.read_bytes()).count(b"WARC-Record-ID") for file in files
    ) == len(pages)


def decompress_archive(archive: bytes) -> bytes:
    """Decompress with a standard Zstandard reader, using the dictionary in the first frame."""
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    assert (
        zstandard.get_frame_parameters(archive[8 + size :]).dict_id
        == dictionary.dict_id()
        > 0
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    return decompressor.stream_reader(
        io.BytesIO(archive), read_across_frames=True
    ).readall()


def test_respects_min_revisit_bytes_and_reports_non_archive_files(spark, tmp_path):
    rows = [(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")]
    write_warc(
        create_literal_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "out"),
        min_revisit_bytes=3,
    )
    (tmp_path / "out" / "notes.txt").write_text("not an archive")
    records = collect_rows(read_warc(spark, str(tmp_path / "out")).sort("record_id"))
    record_types = [row["record_type"] for row in records]
    assert record_types == [None, "response", "response", "revisit", "response"]
    assert records[0]["archive"].endswith("notes.txt") and records[0]["error"]


def test_reads_archives_with_uncompressed_or_no_dictionary():
    samples = [RECORD + b"%d" % i for i in range(50)]
    dictionary = zstandard.train_dictionary(2000, samples, k=64, d=8)
    dict_frame = struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    record_frame = zstandard.ZstdCompressor(
        3, dictionary, write_content_size=False
    ).compress(RECORD)
    assert (
        get_record_errors(dict_frame + record_frame * 2)
        == get_record_errors(zstandard.compress(RECORD) * 2)
        == [None, None]
    )
    assert all(get_record_errors(record_frame)) and all(
        get_record_errors(dict_frame[:-1])
    )


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (RECORD.replace(b"WARC/1.1", b"WARP/1.1"), "no WARC version line"),
        (RECORD.replace(b"WARC-Type", b"Other"), "missing warc-type"),
        (RECORD.replace(b"resource", b"resource\r\nnonsense"), "malformed header line"),
        (RECORD.replace(b"2024-01-01T", b"yesterday "), "malformed warc-date"),
        (RECORD.replace(b"Length: 5", b"Length: 4"), "wrong content-length"),
        (RECORD[:-4], "wrong content-length"),
        (RECORD * 2, "wrong content-length"),
        (RECORD.replace(b"hello", b"jello"), "wrong block digest"),
        (
            format_record(HEADERS | {"WARC-Payload-Digest": "sha1:AA"}, b""),
            "wrong payload digest",
        ),
        (format_record(HEADERS, b"0" * 10_000), "bad frame: it holds over 10000 bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_invalid_record_without_affecting_adjacent_records(damaged, error):
    (archive,) = compress_archives([RECORD, damaged, RECORD], archive_bytes=10**6)
    assert get_record_errors(archive) == [None, error, None]


def test_reader_recovers_from_corrupt_frame_and_detects_truncation():
    (archive,) = compress_archives([RECORD] * 4, archive_bytes=10**6)
    third_offset = list(read_archive(archive, 10_000))[2].offset
    corrupted = (
        archive[: third_offset - 2]
        + bytes([archive[third_offset - 2] ^ 1])
        + archive[third_offset - 1 : -3]
    )
    assert [error is not None for error in get_record_errors(corrupted)] == [
        False,
        True,
        False,
        True,
    ]


def test_large_records_in_small_archive_are_batched_separately():
    large_payload_record = format_record(HEADERS, b"0" * 300_000)
    large_header_record = format_record(HEADERS | {"Note": "0" * 300_000}, b"")
    archive = b"".join(
        map(
            zstandard.compress,
            [
                RECORD,
                large_payload_record,
                large_payload_record,
                large_header_record,
                *[RECORD] * 300,
            ],
        )
    )
    batches = batch_records(
        read_archive(archive, max_record_bytes=10**6), batch_bytes=200_000
    )
    assert list(map(len, batches)) == [2, 1, 1, 256, 44]
