"""Structured Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from scorebook.schemas.spec import TableSpec

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "100000d"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively and reads each once, regardless of its age."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def read_table_stream(
    spark: SparkSession,
    spec: TableSpec,
    input_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files arriving under ``input_dir`` using the table's declared schema."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(spec.schema)
        .parquet(input_dir)
    )
