"""CSV exports for dashboard tools, formatted so that values round-trip unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.reshape import conform_to_schema
from scorebook.schemas.spec import TableSpec

# Export format: comma-delimited, LF line endings, double quotes escaped by doubling, and \N for null.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "sep": ",",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    # The default is the NUL character, which would cause NULs to be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Fields may contain newlines, so the files are not splittable. This limits the size of each read task.
RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, spec: TableSpec, output_dir: str) -> int:
    """Write uncompressed CSV files with uppercase headers to a new directory and return the row count."""
    observation = Observation()
    export_df = conform_to_schema(df, spec.columns).toDF(
        *(name.upper() for name in spec.columns)
    )
    writer = export_df.observe(observation, F.count("*").alias("rows")).write
    writer.options(
        **CSV_OPTIONS, compression="none", maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(output_dir)
    return observation.get["rows"]


def read_csv(spark: SparkSession, spec: TableSpec, input_dir: str) -> DataFrame:
    """Read a CSV export with its declared schema, failing on a header mismatch or a malformed record.

    A string equal to the null marker is read as null; the format cannot distinguish the two.
    """
    reader = spark.read.schema(spec.schema).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    return reader.csv(input_dir, mode="FAILFAST", pathGlobFilter="*.csv")
