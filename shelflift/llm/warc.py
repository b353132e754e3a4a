"""Read and write web pages as ``.warc.zst`` archives.

All file I/O goes through Spark, so any file system Spark supports will work and task retries leave
no orphaned files.
"""

import string
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflift.llm.texts import SLICE_BYTES, map_batches, whole_text
from shelflift.llm.warc_format import (
    EMPTY_FRAME,
    Record,
    compress_archives,
    format_record,
    read_archive,
    format_digest,
)
from shelflift.operators.joins import lookup_join
from shelflift.sources.files import FileSystem, child
from shelflift.sources.scratch import staged

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORDS_PER_BATCH = 256


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one WARC record per page to ``output_dir``, which must not already exist.

    ``pages`` needs the columns ``page_id``, ``url`` and ``html``. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: every row with the largest id is written as a response
    record, and the rest as revisit records that refer to it. A null id sorts lowest. A null
    ``html`` becomes an empty payload, a null ``url`` becomes about:blank, and characters that are
    invalid in a header are percent-encoded.
    """
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_RECORDS_PER_BATCH)
        )
        records = (
            _build_record(date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for archive in compress_archives(records, archive_bytes):
            yield pa.record_batch({"archive": [archive]})

    payload = whole_text("html").cast("binary")
    payloads_df = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.octet_length(payload).alias("size"),
    )
    duplicates_df = (
        payloads_df.where(F.col("size") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    with staged(duplicates_df) as originals_df:
        joined_df = lookup_join(payloads_df, originals_df, "sha1", spread_by="page_id")
        # Spark has no raw binary writer, but the text writer passes bytes through unchanged. It
        # requires a line separator, so use an empty skippable frame, which readers ignore.
        archives_df = map_batches(
            joined_df, build_archives, "archive binary"
        ).selectExpr("string(archive)")
        writer = archives_df.write.options(maxRecordsPerFile=1, compression="none")
        writer.text(str(output_dir), lineSep=EMPTY_FRAME.decode())

    fs = FileSystem(pages.sparkSession, output_dir)
    for name in fs.names_matching(child(output_dir, "part-*.txt")):
        fs.rename(
            child(output_dir, name),
            child(output_dir, name.removesuffix(".txt") + ".warc.zst"),
        )


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read all non-hidden files under ``path``, returning one row per WARC record.

    ``payload`` is the HTTP message body, or the whole block for non-HTTP records. ``payload_bytes``
    and ``payload_digest`` describe the full payload, even for revisit records, which omit it. A
    corrupt record or non-archive file produces a row with ``error`` set, and subsequent records are
    still read. Each task loads one compressed file at a time, which must be under 2 GB.
    """
    schema = StructType.fromDDL(
        "archive string, offset long, headers map<string, string>,"
        " http_headers map<string, string>, payload binary, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for records in batch_records(
                    read_archive(content.as_py(), max_record_bytes)
                ):
                    yield pa.record_batch(
                        [[name] * len(records), *zip(*records)], schema=arrow_schema
                    )

    files_df = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
    get_header = F.col("headers").getItem
    content_length = F.col("http_headers")["content-length"].try_cast("long")
    payload_bytes = F.when(get_header("warc-type") == "revisit", content_length)
    return map_batches(
        files_df.select("path", "content"), parse_archives, schema.toDDL()
    ).select(
        get_header("warc-record-id").alias("record_id"),
        get_header("warc-type").alias("record_type"),
        get_header("warc-target-uri").alias("url"),
        get_header("warc-refers-to").alias("refers_to"),
        get_header("warc-payload-digest").alias("payload_digest"),
        payload_bytes.otherwise(F.octet_length("payload")).alias("payload_bytes"),
        *schema.names,
    )


def batch_records(
    records: Iterable[Record], batch_bytes: int = SLICE_BYTES
) -> Iterator[list[Record]]:
    """Batch consecutive records, flushing at ``batch_bytes`` decoded bytes or the record limit.

    A count limit alone does not bound memory, as a small archive can hold many very large records.
    """
    batch, size = [], 0
    for record in records:
        fields = [*(record.headers or {}).items(), *(record.http_headers or {}).items()]
        size += len(record.payload or b"") + sum(
            len(name) + len(value) for name, value in fields
        )
        batch.append(record)
        if size >= batch_bytes or len(batch) == _RECORDS_PER_BATCH:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page id from a record id written by ``write_warc``, or null if it has none."""
    return F.regexp_extract(record_id_col, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    size: int,
    original: int | None,
) -> bytes:
    def format_record_id(page: int | None) -> str:
        return f"<urn:page:{'unknown' if page is None else page}:{sha1.hex()}>"

    is_revisit = original not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": format_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": format_digest(sha1),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": format_record_id(original),
        }
        payload = b""
    return format_record(headers, _HTTP_HEADER_TEMPLATE.format(size).encode() + payload)
