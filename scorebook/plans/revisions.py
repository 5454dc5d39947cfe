"""Handle documents that are re-uploaded with corrections.

A document is keyed by its file and its position in that file. The current version is the one with the
latest file modification time, regardless of arrival order. The document's own revision number is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.dates import to_hour_key
from scorebook.functions.lists import sum_array
from scorebook.operators.history import with_history
from scorebook.operators.reshape import stack
from scorebook.plans.documents import flatten_balls, balls_in, runs_in
from scorebook.schemas.documents import (
    DOCUMENT_KEY,
    LINEAGE_COLUMNS,
    ROOT_COLUMNS,
    VERSION_COLUMNS,
    VERSION_KEY,
)
from scorebook.schemas.spec import TableSpec, bigints, strings
from scorebook.sources.scratch import interim_table
from scorebook.sources.tables import Warehouse

CURRENT_DOCUMENTS = TableSpec(
    "raw",
    "current_documents",
    {**LINEAGE_COLUMNS, **ROOT_COLUMNS, **strings("inserted_by", "updated_by")},
    required=VERSION_KEY,
)

BALL_COLUMNS = {
    **VERSION_COLUMNS,
    **bigints("innings_no", "over_pos", "ball_no"),
    **strings("batter", "bowler"),
    **bigints("runs", "total", "wickets"),
}
CURRENT_BALLS = TableSpec("clean", "current_balls", BALL_COLUMNS, required=VERSION_KEY)
APPLIED_VERSIONS = TableSpec(
    "clean", "applied_versions", VERSION_COLUMNS, required=VERSION_KEY
)


def _find_newer_versions(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each document's latest version key in ``batch`` if newer than ``stored``. Reads only key columns."""
    incoming_versions = batch.selectExpr(*DOCUMENT_KEY, "stg_modified_ts AS offered")
    stored_versions = stored.selectExpr(*DOCUMENT_KEY, "stg_modified_ts AS held")
    latest = (
        incoming_versions.unionByName(stored_versions, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.max("offered").alias("stg_modified_ts"), F.max("held").alias("held"))
    )
    return interim_table(
        latest.filter("held IS NULL OR stg_modified_ts > held").drop("held")
    )


def _select_unique_versions(batch: DataFrame, versions: DataFrame) -> DataFrame:
    return batch.join(versions, list(VERSION_KEY), "left_semi").dropDuplicates(
        list(VERSION_KEY)
    )


def merge_documents(batch: DataFrame, warehouse: Warehouse, batch_name: str) -> None:
    """Upsert a batch into the current documents table. The operation is idempotent.

    ``inserted_by`` and ``updated_by`` record the batches that first inserted and last updated each document.
    """
    table = warehouse.table(CURRENT_DOCUMENTS)
    stored = table.read()
    versions = _find_newer_versions(batch, stored)
    if versions.isEmpty():
        return
    stored_audit = stored.select(*DOCUMENT_KEY, "inserted_by")
    versions_with_audit = versions.join(
        stored_audit, list(DOCUMENT_KEY), "left"
    ).fillna({"inserted_by": batch_name})
    upserts = _select_unique_versions(batch, versions).join(
        versions_with_audit, list(VERSION_KEY), "left"
    )
    table.merge(
        upserts.withColumn("updated_by", F.lit(batch_name)),
        versions.select(*DOCUMENT_KEY),
    )


def replace_revised_balls(batch: DataFrame, warehouse: Warehouse) -> None:
    """Replace all stored balls of each document for which the batch has a newer version.

    Applied versions are tracked in a separate table, because a version with no balls must still
    supersede older ones. That table is written last, so an interrupted batch is reprocessed in full.
    """
    applied_table = warehouse.table(APPLIED_VERSIONS)
    versions = _find_newer_versions(batch, applied_table.read())
    if versions.isEmpty():
        return
    warehouse.table(CURRENT_BALLS).merge(
        flatten_balls(_select_unique_versions(batch, versions)),
        versions.select(*DOCUMENT_KEY),
    )
    applied_table.append(versions)


def diff_document_versions(documents: DataFrame) -> DataFrame:
    """Return one row per version and field changed since the previous version, with old and new values as strings."""
    fields = {
        "venue": F.col("info.venue"),
        "city": F.col("info.city"),
        "winner": F.col("info.outcome.winner"),
        "result": F.col("info.outcome.result"),
        "balls": sum_array("innings", balls_in).cast("string"),
        "runs": sum_array("innings", runs_in).cast("string"),
    }
    versions = documents.withColumns(fields).select(*VERSION_KEY, *fields).distinct()
    versions_with_history = with_history(
        versions,
        DOCUMENT_KEY,
        ["stg_modified_ts"],
        to_hour_key("stg_modified_ts"),
        recent={"earlier": (F.struct("stg_modified_ts", *fields), 1)},
    )
    version_pairs = versions_with_history.withColumn("old", F.explode("earlier"))
    comparisons = (
        {
            "field_name": F.lit(name),
            "old_value": F.col(f"old.{name}"),
            "new_value": F.col(name),
        }
        for name in fields
    )
    unpivoted = version_pairs.select(
        *VERSION_KEY,
        F.col("old.stg_modified_ts").alias("previous_ts"),
        stack(*comparisons),
    )
    return unpivoted.filter("old_value IS DISTINCT FROM new_value")
