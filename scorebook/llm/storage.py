"""Shared storage for tables and files that all executors can access and that survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.tasks import limit_batch_size
from scorebook.sources.files import Location, resolve_arrow_path
from scorebook.sources.scratch import interim_table, new_scratch_path

# Every Python worker holds its own copy of a broadcast.
MAX_BROADCAST_BYTES = 16 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to an intermediate table in shared storage and return a DataFrame that reads from it.

    This truncates the lineage, so Spark is configured to delete the upstream shuffle files immediately
    instead of at a later garbage collection. The setting affects neither query plans nor results.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return interim_table(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def create_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a new file for writing from inside a task."""
    fs, folder = resolve_arrow_path(folder_uri)
    fs.create_dir(folder)
    return fs.open_output_stream(f"{folder}/{name}", compression=None)


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads from inside a task."""
    fs, folder = resolve_arrow_path(folder_uri)
    return fs.open_input_file(f"{folder}/{name}")


class SideTable:
    """A side input that every task scans in batches, such as the queries of a search.

    The rows are broadcast if the SQL expression ``row_bytes_expr`` sums to at most ``broadcast_bytes``.
    Otherwise they are written to shared storage and streamed by each task.
    """

    def __init__(
        self,
        df: DataFrame,
        row_bytes_expr: str,
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        spark = df.sparkSession
        self._broadcast = self._uri = None
        if (
            df.select(F.sum(F.expr(row_bytes_expr))).first()[0] or 0
        ) <= broadcast_bytes:
            self._broadcast = spark.sparkContext.broadcast(df.toArrow())
        else:
            path = new_scratch_path(spark, "side")
            df.write.parquet(path)
            self._uri = Location(spark, path).uri()

    def blocks(self, max_bytes: int) -> Iterator[pa.RecordBatch]:
        """Iterate over all rows in batches of up to roughly ``max_bytes``."""
        return limit_batch_size(
            self._read() if self._uri else self._broadcast.value.to_batches(), max_bytes
        )

    def _read(self) -> Iterator[pa.RecordBatch]:
        fs, folder = resolve_arrow_path(self._uri)
        for file_info in fs.get_file_info(FileSelector(folder)):
            if file_info.extension == "parquet":
                with ParquetFile(file_info.path, filesystem=fs) as file:
                    yield from file.iter_batches(batch_size=1024)
