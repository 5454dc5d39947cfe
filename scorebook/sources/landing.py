"""Read a landing area of plain or gzipped JSON files as rows of file_name, file_text and modified_ts.

Spark's built-in readers keep the file listing on the driver, which does not scale to billions of
small files. Here, executor tasks write the listing to a table and separate tasks read the listed files.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.joins import broadcast_if_small
from scorebook.operators.reshape import union_all
from scorebook.schemas.inputs import MATCH_FILES
from scorebook.schemas.spec import struct_of
from scorebook.shipping import ship_package
from scorebook.sources.files import Location, resolve_arrow_path
from scorebook.sources.literals import create_literal_df
from scorebook.sources.scratch import interim_table
from scorebook.sources.streams import create_file_stream_reader

LISTING_COLUMNS = {
    "file_name": "string",
    "size_bytes": "bigint",
    "modified_ts": "timestamp_ntz",
}

# Maximum number of directories a task lists beyond those assigned to it. The rest are deferred to the next pass.
FOLDERS_PER_TASK = 500

FILES_PER_TASK = 2000
BYTES_PER_TASK = 64 * 2**20

_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "modified_ts": pa.timestamp("us"),
    }
)
_FILE_ARROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "file_text": pa.string(),
        "modified_ts": pa.timestamp("us"),
    }
)

_CHARACTERS_PER_BATCH = 8 * 2**20
_GZIP_MAGIC = b"\x1f\x8b"
_SCHEME_AND_HOST_PATTERN = "^[^:/]+:(//[^/]*)?"


class LandingSource(NamedTuple):
    """A source of files that can be listed without reading their contents.

    Attributes:
        listing: One ``LISTING_COLUMNS`` row per file. The size is null if it would require reading the contents.
        read: Takes a subset of the listing and returns those files with their contents.
    """

    listing: DataFrame
    read: Callable[[DataFrame], DataFrame]


def landing_from_folder(spark: SparkSession, folder: str) -> LandingSource:
    """Create a landing source by recursively listing ``folder``.

    File names are relative paths, and modification times are in UTC with millisecond precision.
    Names starting with ``_`` or ``.`` are skipped, so in-progress uploads can use those prefixes.
    """
    ship_package(spark)
    uri = Location(spark, folder).uri()
    listings = []
    pending_dirs = create_literal_df(spark, {"file_name": "string"}, [("",)])
    pending_count = 1
    while pending_count:
        entries = interim_table(
            pending_dirs.mapInArrow(
                partial(_list_files_recursive, uri, FOLDERS_PER_TASK),
                struct_of(LISTING_COLUMNS),
            )
        )
        listings.append(entries.filter("size_bytes IS NOT NULL"))
        pending_dirs = entries.filter("size_bytes IS NULL").select("file_name")
        pending_count = pending_dirs.count()
        pending_dirs = pending_dirs.repartition(
            pending_count // FOLDERS_PER_TASK + spark.sparkContext.defaultParallelism,
            "file_name",
        )
    return LandingSource(union_all(listings), partial(_read_listed_files, uri))


def landing_from_table(files: DataFrame) -> LandingSource:
    """Create a landing source from a table with one row per file."""

    def read_files(listing: DataFrame) -> DataFrame:
        return files.join(
            broadcast_if_small(listing.select("file_name")), "file_name", "left_semi"
        )

    return LandingSource(
        files.selectExpr("file_name", "bigint(NULL) AS size_bytes", "modified_ts"),
        read_files,
    )


def read_landing(
    spark: SparkSession, folder: str, file_name: str | None = None
) -> DataFrame:
    """Read all files found by :func:`landing_from_folder`, or only ``file_name`` without listing the directory."""
    if file_name is None:
        landing = landing_from_folder(spark, folder)
        return landing.read(landing.listing)
    ship_package(spark)
    uri = Location(spark, folder).uri()
    filesystem, root = resolve_arrow_path(uri)
    entry = filesystem.get_file_info(f"{root}/{file_name}")
    if not entry.is_file:
        raise FileNotFoundError(f"{folder} holds no file {file_name}")
    listing = pa.table(
        [[file_name], [entry.size], [_get_mtime_micros(entry)]],
        schema=_LISTING_ARROW_SCHEMA,
    )
    return _read_listed_files(
        uri, spark.createDataFrame(listing, struct_of(LISTING_COLUMNS))
    )


def _get_mtime_micros(entry: FileInfo) -> int:
    return entry.mtime_ns // 10**6 * 1000


def _list_files_recursive(
    uri: str, extra_folders: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively list files in the given directories. Directories deferred to the next pass have a null size."""
    filesystem, root = resolve_arrow_path(uri)
    dirs = [name for batch in batches for name in batch["file_name"].to_pylist()]
    max_dirs, listed_count = len(dirs) + extra_folders, 0
    while listed_count < min(max_dirs, len(dirs)):
        prefix, listed_count = dirs[listed_count], listed_count + 1
        entries = filesystem.get_file_info(FileSelector(f"{root}/{prefix}"))
        entries = [
            entry for entry in entries if not entry.base_name.startswith(("_", "."))
        ]
        dirs += (
            f"{prefix}{entry.base_name}/"
            for entry in entries
            if entry.type == FileType.Directory
        )
        files = [entry for entry in entries if entry.is_file]
        names = [prefix + file.base_name for file in files]
        sizes = [file.size for file in files]
        yield pa.record_batch(
            [names, sizes, list(map(_get_mtime_micros, files))],
            schema=_LISTING_ARROW_SCHEMA,
        )
    yield pa.RecordBatch.from_pylist(
        [{"file_name": name} for name in dirs[listed_count:]], _LISTING_ARROW_SCHEMA
    )


def _decode_content(content: bytes) -> str:
    """Decode file contents, detecting gzip by its magic bytes.

    Corrupt data decodes to invalid JSON instead of raising, so it never fails a load.
    """
    if content.startswith(_GZIP_MAGIC):
        with suppress(OSError, EOFError, zlib.error):
            content = gzip.decompress(content)
    return content.decode(errors="replace")


def _read(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_path(uri)
    records, buffered_chars = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_stream(
            f"{root}/{entry['file_name']}", compression=None
        ) as stream:
            records.append(entry | {"file_text": _decode_content(stream.readall())})
        buffered_chars += len(records[-1]["file_text"])
        if buffered_chars >= _CHARACTERS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(records, _FILE_ARROW_SCHEMA)
            records, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(records, _FILE_ARROW_SCHEMA)


def _read_listed_files(uri: str, listing: DataFrame) -> DataFrame:
    file_count, total_bytes = listing.selectExpr(
        "count(*)", "coalesce(sum(size_bytes), 0)"
    ).first()
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(
            file_count,
            max(
                parallelism,
                ceil(file_count / FILES_PER_TASK),
                ceil(total_bytes / BYTES_PER_TASK),
            ),
        ),
        1,
    )
    repartitioned = listing.select("file_name", "modified_ts").repartition(
        num_partitions, "file_name"
    )
    return repartitioned.mapInArrow(partial(_read, uri), MATCH_FILES.schema)


def read_landing_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files arriving under ``folder``. Gzip files need a ``.gz`` extension; empty files produce no rows."""
    stream_df = create_file_stream_reader(spark, files_per_batch).text(
        folder, wholetext=True
    )
    # Escape plus signs before decoding: in a file URI they are literal, not encoded spaces.
    encoded_path = F.replace(
        F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, ""),
        F.lit("+"),
        F.lit("%2B"),
    )
    prefix = unquote(urlsplit(Location(spark, folder).uri()).path) + "/"
    return stream_df.select(
        F.substr(F.url_decode(encoded_path), F.lit(len(prefix) + 1)).alias("file_name"),
        F.col("value").alias("file_text"),
        F.expr("convert_timezone('UTC', _metadata.file_modification_time)").alias(
            "modified_ts"
        ),
    )
