"""Monitoring metrics for the upload feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.functions.cricket import parse_document_date
from scorebook.schemas.spec import TableSpec, bigints
from scorebook.sources.tables import Warehouse
from scorebook.streaming.runner import start, with_state_partitions

# An upload that arrives more than this many days after its match is a backfill.
BACKFILL_DAYS = 30

STATE_PARTITIONS = 8

UPLOAD_WINDOWS = TableSpec(
    "live",
    "upload_windows",
    {
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        **bigints("documents", "corrections", "backfills"),
        "last_upload": "timestamp_ntz",
    },
)


def aggregate_weekly_uploads(documents: DataFrame) -> DataFrame:
    """Count uploads, corrections and backfills in seven-day windows sliding daily, for batch or streaming input."""
    uploads_df = documents.select(
        "stg_modified_ts",
        (F.col("meta.revision") > 1).alias("is_correction"),
        (F.datediff("stg_modified_ts", parse_document_date()) > BACKFILL_DAYS).alias(
            "is_backfill"
        ),
    )
    windows_df = uploads_df.groupBy(F.window("stg_modified_ts", "7 days", "1 day")).agg(
        F.count("*").alias("documents"),
        F.count_if("is_correction").alias("corrections"),
        F.count_if("is_backfill").alias("backfills"),
        F.max("stg_modified_ts").alias("last_upload"),
    )
    return windows_df.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )


def start_upload_windows(
    documents: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain :func:`aggregate_weekly_uploads`. The state is only one row per day, so each batch rewrites it all."""

    def process_batch(windows_df: DataFrame, _batch_id: int) -> None:
        warehouse.table(UPLOAD_WINDOWS).replace(windows_df)

    with with_state_partitions(documents, STATE_PARTITIONS) as uploads_df:
        writer = (
            aggregate_weekly_uploads(uploads_df)
            .writeStream.outputMode("complete")
            .foreachBatch(process_batch)
        )
        return start(writer, warehouse, UPLOAD_WINDOWS.name, interval)
