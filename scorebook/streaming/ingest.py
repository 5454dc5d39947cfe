"""Streaming ingestion of files into the raw table, and of documents into the ball log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.functions.lists import length_of
from scorebook.functions.numbers import sum_or_zero
from scorebook.functions.variants import ANY_ARRAY_TYPE
from scorebook.plans.documents import flatten_balls
from scorebook.plans.raw import append_files
from scorebook.plans.revisions import BALL_COLUMNS
from scorebook.schemas.documents import VERSION_COLUMNS, VERSION_KEY
from scorebook.schemas.layers import RAW_MATCHES, REJECTED_DOCUMENTS
from scorebook.schemas.spec import TableSpec
from scorebook.sources.tables import Warehouse
from scorebook.streaming.runner import (
    batch_segment_name,
    compact_batches,
    folder_range,
    append_batch_to_log,
    start,
)

BALL_LOG = TableSpec("live", "ball_log", {**BALL_COLUMNS, "team_name": "string"})
SEEN_VERSIONS = TableSpec("live", "seen_versions", VERSION_COLUMNS)


def start_raw_load(
    files_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming file to the raw table, or to its quarantine table, exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_files(batch_df, warehouse, batch_segment_name(batch_id))
        for spec in (RAW_MATCHES, REJECTED_DOCUMENTS):
            compact_batches(warehouse.table(spec), batch_id)

    return start(
        files_df.writeStream.foreachBatch(process_batch),
        warehouse,
        RAW_MATCHES.name,
        interval,
    )


def read_load_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the outcome of every ingested document or unreadable file: ``loaded`` or its rejection reason."""
    source_columns = (
        "stg_file_name AS file_name",
        "stg_file_row_number AS file_row",
        "stg_modified_ts AS modified_ts",
    )
    loaded_df = warehouse.read(RAW_MATCHES).withColumn(
        "innings_count", length_of(F.col("innings").try_cast(ANY_ARRAY_TYPE))
    )
    rejected_df = warehouse.read(REJECTED_DOCUMENTS).selectExpr(
        *source_columns, "reason AS outcome"
    )
    return loaded_df.selectExpr(
        *source_columns, "'loaded' AS outcome", "innings_count"
    ).unionByName(rejected_df, allowMissingColumns=True)


def start_ball_log(
    documents: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append the balls of each document version exactly once, even if it arrives late or repeatedly.

    Each batch is deduplicated against a log of version keys. Unlike streaming ``dropDuplicates``,
    this collapses heavily duplicated keys before the shuffle instead of in a single task.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        key_columns = list(VERSION_KEY)
        ball_log = warehouse.table(BALL_LOG)
        versions_df = batch_df.select(*key_columns).distinct()
        context = append_batch_to_log(
            warehouse.table(SEEN_VERSIONS),
            versions_df,
            batch_id,
            key_columns,
            folder_range(),
        )
        new_versions_df = batch_df.dropDuplicates(key_columns).join(
            context.earlier, key_columns, "left_anti"
        )
        ball_log.append(flatten_balls(new_versions_df), batch_segment_name(batch_id))
        compact_batches(ball_log, batch_id)

    writer = documents.select(*VERSION_KEY, "innings").writeStream.foreachBatch(
        process_batch
    )
    return start(writer, warehouse, BALL_LOG.name, interval)


def read_innings_totals(warehouse: Warehouse) -> DataFrame:
    """Return the total balls, runs and wickets of every innings in the ball log."""
    by_innings = warehouse.read(BALL_LOG).groupBy(
        *VERSION_KEY, "innings_no", F.col("team_name").alias("team")
    )
    return by_innings.agg(
        F.count("*").alias("balls"),
        sum_or_zero("total").alias("runs"),
        F.sum("wickets").alias("wickets"),
    )
