"""Live scores from deliveries that may arrive late, duplicated, or before their match header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.analytics.scorecards import innings_scoreboard
from scorebook.functions.cricket import DELIVERY_KEY, INNINGS_KEY, is_ball
from scorebook.functions.numbers import sum_or_zero
from scorebook.schemas.spec import TableSpec, bigints, strings
from scorebook.schemas.star import SIDES
from scorebook.sources.tables import Warehouse
from scorebook.streaming.runner import (
    match_id_range,
    append_batch_to_log,
    start,
    upsert,
)

DELIVERY_LOG = TableSpec(
    "live",
    "delivery_log",
    {
        **bigints(*DELIVERY_KEY, "delivery_id", "total"),
        **strings("team_name", "batter", "player_out"),
    },
)

SCOREBOARD = TableSpec(
    "live",
    "innings_scoreboard",
    {
        **bigints(*INNINGS_KEY),
        "team_name": "string",
        **bigints("balls", "score", "wickets", "last_over", "last_ball"),
        "last_batter": "string",
    },
)

_HEADER_COLUMNS = {"match_id": "bigint", **strings("season", *SIDES.values())}

# Join state: match headers and per-team delivery totals. Header rows have a null team_name.
MATCH_PARTS = TableSpec(
    "live",
    "match_parts",
    {**_HEADER_COLUMNS, "team_name": "string", **bigints("delivery_rows", "score")},
)

MATCH_SCORES = TableSpec(
    "live",
    "match_scores",
    {**_HEADER_COLUMNS, **bigints("delivery_rows", "score_a", "score_b")},
)


def start_scoreboard(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain one scoreboard row per innings, recomputing the innings affected by each batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        context = append_batch_to_log(
            warehouse.table(DELIVERY_LOG),
            batch_df,
            batch_id,
            INNINGS_KEY,
            match_id_range(),
        )
        upsert(
            warehouse.table(SCOREBOARD),
            innings_scoreboard(context.current),
            context,
            match_id_range(),
        )

    writer = deliveries.select(*DELIVERY_LOG.columns).writeStream.foreachBatch(
        process_batch
    )
    return start(writer, warehouse, SCOREBOARD.name, interval)


def _aggregate_match_scores(parts_df: DataFrame) -> DataFrame:
    headers_df = (
        parts_df.filter("team_name IS NULL").select(*_HEADER_COLUMNS).distinct()
    )
    totals_df = parts_df.filter("team_name IS NOT NULL").select(
        "match_id", "team_name", "delivery_rows", "score"
    )
    score_exprs = (
        sum_or_zero("score", F.col("team_name") == F.col(team_column)).alias(
            f"score_{side}"
        )
        for side, team_column in SIDES.items()
    )
    by_match = headers_df.join(totals_df, "match_id").groupBy(*_HEADER_COLUMNS)
    return by_match.agg(F.sum("delivery_rows").alias("delivery_rows"), *score_exprs)


def start_match_scores(
    headers: DataFrame,
    deliveries: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Join the header and delivery streams into both teams' running scores per match, in any arrival order.

    A stream-stream join would buffer every delivery indefinitely, since a header may arrive at any time.
    Deliveries are therefore pre-aggregated per match and team, and only those totals are kept as state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parts = batch_df.groupBy(*_HEADER_COLUMNS, "team_name")
        parts = parts.agg(
            F.count("team_name").alias("delivery_rows"), F.sum("score").alias("score")
        )
        context = append_batch_to_log(
            warehouse.table(MATCH_PARTS),
            parts,
            batch_id,
            ["match_id"],
            match_id_range(),
        )
        upsert(
            warehouse.table(MATCH_SCORES),
            _aggregate_match_scores(context.current),
            context,
            match_id_range(),
        )

    scores_df = deliveries.select(
        "match_id", "team_name", F.when(is_ball(), F.col("total")).alias("score")
    )
    match_headers_df = headers.withColumnRenamed("match_number", "match_id").select(
        *_HEADER_COLUMNS
    )
    combined_df = match_headers_df.unionByName(scores_df, allowMissingColumns=True)
    return start(
        combined_df.writeStream.foreachBatch(process_batch),
        warehouse,
        MATCH_SCORES.name,
        interval,
    )
