"""Write pages to WARC 1.1 archives and read records back using the offsets in an index.

Each record is a separate gzip member, which allows random access. Payloads shared by several pages are
deduplicated: one page is stored as a response, and the others as revisit records that refer to it.
The Parquet table ``runs`` in the same folder lists each archive's captures in index order. It is
committed last, so unlisted archives, such as those left by a failed task, are not part of the crawl.
"""

from __future__ import annotations

import gzip
import re
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha1
from itertools import chain, groupby, islice
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.capture_index import (
    CAPTURE_SCHEMA,
    capture_order,
    percent_encode_url,
    url_key,
)
from scorebook.llm.storage import create_file, open_file
from scorebook.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_partitions,
    get_shuffle_partitions,
)
from scorebook.operators.joins import with_group_totals
from scorebook.sources.files import Location

# Smaller payloads are not worth deduplicating, since a revisit record is itself nearly this large.
MIN_REVISIT_BYTES = 1000

MAX_ARCHIVE_BYTES = 2**30
MAX_ARCHIVE_RECORDS = 200_000

UNKNOWN_TIME = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"

# Records that start in the same chunk of an archive are fetched in a single read.
_READ_CHUNK_BYTES = 2**22

_RECORD_SCHEMA = (
    "page_id bigint, url string, date string, record_type string, refers_to bigint, payload_digest string, "
    "payload_bytes bigint, payload binary"
)


def _format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_TERMINATOR)
    fields = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _make_record_id(capture: Mapping, digest: str) -> str:
    name = f"{capture['url']} {capture['date']} {capture['page_id']} {digest}"
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def _format_record(page: Mapping) -> bytes:
    capture = page["capture"]
    original = page["original"]
    digest = page["digest"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": percent_encode_url(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": percent_encode_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR


def _parse_record(record: bytes) -> tuple:
    fields, body = _parse_header(record)
    http_headers, payload = _parse_header(body[: int(fields["content-length"])])
    digest = b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    size = int(http_headers["content-length"])
    if fields["warc-type"] == "revisit":
        payload = None
    elif (sha1(payload).hexdigest(), len(payload)) != (digest, size):
        raise ValueError(f"the payload of record {fields['warc-record-id']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    metadata = (fields[name] for name in ("warc-target-uri", "warc-date", "warc-type"))
    return page_id, *metadata, refers_to, digest, size, payload


def _write_archive(
    folder_uri: str, pages: Iterable[Mapping], archive_bytes: int
) -> Columns:
    """Write pages to a new archive up to its size or record limit, and return its captures as a sorted run."""
    archive_name = f"{uuid4().hex}.warc.gz"
    captures = []
    offset = 0
    with create_file(folder_uri, archive_name) as file:
        for page in islice(pages, MAX_ARCHIVE_RECORDS):
            length = file.write(
                gzip.compress(_format_record(page), compresslevel=4, mtime=0)
            )
            capture = page["capture"]
            timestamp = re.sub(r"\D", "", capture["date"])
            captures.append(
                (
                    url_key(capture["url"]),
                    timestamp,
                    capture["page_id"],
                    archive_name,
                    offset,
                    length,
                )
            )
            offset += length
            if offset >= archive_bytes:
                break
    return [
        list(column)
        for column in zip(*sorted(captures, key=capture_order), strict=True)
    ]


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, and return its ``runs`` table.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated, and the page with the highest id is the
    response. Ties are broken by latest time, then greatest URL, and null ids rank lowest. Exact duplicates of the
    selected row are also responses. Null ``html`` becomes an empty payload, a null URL ``UNKNOWN_URL``, and a null
    or missing time ``UNKNOWN_TIME``. Extra columns are ignored, and empty input produces no archives.
    """
    location = Location(pages.sparkSession, folder)
    uri = location.uri()
    utc_time_sql = (
        f"convert_timezone('UTC', `{time_column}`)" if time_column else "NULL"
    )
    date = F.coalesce(
        F.date_format(F.expr(utc_time_sql), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(UNKNOWN_TIME),
    )
    url = F.coalesce(F.col("url").cast("string"), F.lit(UNKNOWN_URL))
    capture = F.struct(
        F.col("page_id").cast("bigint").alias("page_id"),
        date.alias("date"),
        url.alias("url"),
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    with_originals = with_group_totals(
        captures, ["digest"], ["capture"], maximums={"original": F.col("capture")}
    )
    is_revisit = (F.octet_length("payload") >= min_revisit_bytes) & ~F.col(
        "original"
    ).eqNullSafe(F.col("capture"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for first_row in rows:
            yield _write_archive(uri, chain([first_row], rows), archive_bytes)

    records = with_originals.withColumn(
        "original", F.when(is_revisit, F.col("original"))
    )
    map_partitions(records, write_partition, CAPTURE_SCHEMA).write.parquet(
        (location / "runs").path
    )
    return read_sorted_runs(pages.sparkSession, folder)


def read_sorted_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the captures of an archive folder, stored as one sorted run per archive."""
    return spark.read.schema(CAPTURE_SCHEMA).parquet(
        (Location(spark, folder) / "runs").path
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the WARC record for each row of ``index``, which must have ``archive``, ``offset`` and ``length`` columns.

    Returns ``page_id``, ``url``, ``date``, ``record_type``, ``refers_to``, the hexadecimal ``payload_digest``,
    ``payload_bytes``, ``payload`` (null for revisit records), and the index row as ``entry``.
    The job fails if a payload does not match its digest.
    """
    uri = Location(index.sparkSession, folder).uri()

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        entries = chain.from_iterable(batch["entry"].to_pylist() for batch in batches)
        for (archive_name, _), group in groupby(
            entries,
            lambda entry: (entry["archive"], entry["offset"] // _READ_CHUNK_BYTES),
        ):
            chunk_entries = list(group)
            start = chunk_entries[0]["offset"]
            with open_file(uri, archive_name) as file:
                chunk = memoryview(
                    file.read_at(
                        chunk_entries[-1]["offset"]
                        + chunk_entries[-1]["length"]
                        - start,
                        start,
                    )
                )
            for entry in chunk_entries:
                yield *_parse_record(
                    gzip.decompress(chunk[entry["offset"] - start :][: entry["length"]])
                ), entry

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for *fields, payload, entry in iter_records(batches):
            rows.append((*fields, payload, entry))
            buffered_bytes += len(payload or b"") + MIN_REVISIT_BYTES
            if buffered_bytes >= BATCH_BYTES:
                yield [list(column) for column in zip(*rows, strict=True)]
                rows, buffered_bytes = [], 0
        if rows:
            yield [list(column) for column in zip(*rows, strict=True)]

    partitioned_index = index.repartition(
        get_shuffle_partitions(index),
        "archive",
        F.expr(f"offset DIV {_READ_CHUNK_BYTES}"),
    )
    entries = partitioned_index.sortWithinPartitions("archive", "offset").select(
        F.struct("*").alias("entry")
    )
    return map_partitions(
        entries,
        read_partition,
        f"{_RECORD_SCHEMA}, {entries.schema.toNullable().toDDL()}",
    )
