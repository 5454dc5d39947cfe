"""The team-by-season dashboard, computed from the star schema alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.cricket import NOT_APPLICABLE
from scorebook.functions.numbers import sum_or_zero
from scorebook.operators.joins import lookup_join
from scorebook.operators.reshape import stack
from scorebook.schemas import star
from scorebook.schemas.spec import TableSpec


def summarize_team_seasons(read_table: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Aggregate match statistics for each team and season.

    Args:
        read_table: Reads a star schema table, for example the ``read`` method of a warehouse or an export.
    """

    def join_dimension(
        df: DataFrame, id_column: str, dimension: TableSpec, attribute: str
    ) -> DataFrame:
        return lookup_join(
            df,
            read_table(dimension),
            {id_column: dimension.key},
            {attribute: attribute},
        )

    matches_df = read_table(star.MATCH_FACT)
    enriched_df = join_dimension(matches_df, "date_id", star.DATE_DIM, "isweekend")
    enriched_df = join_dimension(
        enriched_df, "play_off_id", star.PLAY_OFF_DIM, "play_offs"
    )
    enriched_df = join_dimension(enriched_df, "venue_id", star.VENUE_DIM, "city")
    team_records = (
        {
            "team_id": F.col(f"team_{side}_id"),
            "scored": F.col(f"total_score_by_team_{side}"),
            "conceded": F.col(f"total_score_by_team_{opponent}"),
        }
        for side, opponent in (("a", "b"), ("b", "a"))
    )
    team_stats_df = (
        enriched_df.select("*", stack(*team_records))
        .groupBy("season_id", "team_id")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("winner_team_id") == F.col("team_id")).alias("wins"),
            F.count_if(F.col("toss_winner_team_id") == F.col("team_id")).alias(
                "tosses_won"
            ),
            F.count_if("isweekend").alias("weekend_matches"),
            F.count_if(F.col("play_offs") != NOT_APPLICABLE).alias("playoff_matches"),
            F.count_distinct("city").alias("cities"),
            sum_or_zero("scored").alias("runs_for"),
            sum_or_zero("conceded").alias("runs_against"),
        )
    )

    match_batters_df = (
        read_table(star.DELIVERY_FACT)
        .select("match_id", "team_id", "batter_id")
        .distinct()
    )
    match_teams_df = matches_df.selectExpr(
        "match_id", "season_id", "explode(array(team_a_id, team_b_id)) AS team_id"
    )
    batter_counts_df = (
        join_dimension(
            match_batters_df.join(match_teams_df, ["match_id", "team_id"]),
            "batter_id",
            star.PLAYER_DIM,
            "player_name",
        )
        .groupBy("season_id", "team_id")
        .agg(F.count_distinct("player_name").alias("batters"))
    )

    totals_df = team_stats_df.join(
        batter_counts_df, ["season_id", "team_id"], "left"
    ).fillna({"batters": 0})
    summary_df = join_dimension(
        join_dimension(totals_df, "season_id", star.SEASON_DIM, "season"),
        "team_id",
        star.TEAM_DIM,
        "team_name",
    )
    return summary_df.select(
        "season", "team_name", *totals_df.drop("season_id", "team_id").columns
    )
