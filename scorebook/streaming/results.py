"""Incremental season records that retract a result when a later document version corrects it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.operators.reshape import union_all
from scorebook.schemas.documents import DOCUMENT_KEY, VERSION_COLUMNS, VERSION_KEY
from scorebook.schemas.spec import TableSpec, bigints, strings
from scorebook.sources.scratch import truncate_lineage
from scorebook.sources.tables import Warehouse
from scorebook.streaming.runner import (
    MAX_KEY_RANGES,
    folder_range,
    append_batch_to_log,
    start,
)

RESULT_LOG = TableSpec(
    "live",
    "result_log",
    {**VERSION_COLUMNS, **strings("season", "winner"), "teams": "array<string>"},
)

_COUNT_CONDITIONS = {
    "played": "true",
    "won": "winner <=> team_name",
    "undecided": "winner IS NULL",
    "revised": "is_revised",
}

SEASON_RECORDS = TableSpec(
    "live",
    "season_records",
    {**strings("season", "team_name"), **bigints(*_COUNT_CONDITIONS)},
)


def _compute_record_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    """Return the contribution of each document's latest version to its teams' records, multiplied by ``sign``."""
    latest_df = versions_df.groupBy(*DOCUMENT_KEY).agg(
        F.max_by(F.struct("season", "winner", "teams"), "stg_modified_ts").alias(
            "latest"
        ),
        (F.min("stg_modified_ts") < F.max("stg_modified_ts")).alias("is_revised"),
    )
    teams_df = latest_df.select(
        "latest.*",
        "is_revised",
        F.explode(F.array_distinct("latest.teams")).alias("team_name"),
    )
    delta_exprs = (
        f"if({condition}, {sign}L, 0L) AS {name}"
        for name, condition in _COUNT_CONDITIONS.items()
    )
    return teams_df.filter("team_name IS NOT NULL").selectExpr(
        "season", "team_name", *delta_exprs
    )


def _sum_season_records(*dfs: DataFrame) -> DataFrame:
    return (
        union_all(dfs)
        .groupBy("season", "team_name")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_CONDITIONS))
    )


def apply_results(versions_df: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
    """Retract the previous contributions of the batch's documents and add their current ones.

    Only the affected seasons are rewritten. The batch ID is committed together with the records,
    which makes retries idempotent.
    """
    records_table = warehouse.table(SEASON_RECORDS)
    if records_table.notes().get("batch_id", -1) >= batch_id:
        return
    context = append_batch_to_log(
        warehouse.table(RESULT_LOG), versions_df, batch_id, DOCUMENT_KEY, folder_range()
    )
    deltas_df = truncate_lineage(
        _sum_season_records(
            _compute_record_deltas(context.earlier, -1),
            _compute_record_deltas(context.current, 1),
        )
    )
    season_range = F.pmod(F.xxhash64("season"), F.lit(MAX_KEY_RANGES))
    affected_ranges = [
        str(range_id)
        for (range_id,) in deltas_df.select(season_range).distinct().collect()
    ]
    totals_df = _sum_season_records(
        records_table.read(affected_ranges), deltas_df
    ).filter("played > 0")
    records_table.noting(batch_id=batch_id).replace_partitions(
        totals_df, season_range, emptied=affected_ranges
    )


def start_season_records(
    documents: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each team's record per season, counting only the latest version of every document."""
    versions_df = documents.select(
        *VERSION_KEY, "info.season", "info.outcome.winner", "info.teams"
    )
    writer = versions_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: apply_results(batch_df, batch_id, warehouse)
    )
    return start(writer, warehouse, SEASON_RECORDS.name, interval)
