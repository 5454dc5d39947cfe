"""Player team history and match official workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.cricket import NOT_APPLICABLE


def compute_team_tenures(players: DataFrame) -> DataFrame:
    """Return one row per span of consecutive seasons in which a player name was listed for a team."""
    join_keys = ["player_name", "team", "season"]
    # Gaps and islands: season minus row number is constant across consecutive seasons.
    row_number = F.row_number().over(
        Window.partitionBy("player_name", "team").orderBy("season")
    )
    player_seasons = (
        players.select(*join_keys)
        .distinct()
        .withColumn("run", F.col("season") - row_number)
    )
    tenures = (
        players.join(player_seasons, join_keys)
        .groupBy("player_name", "team", "run")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.count_distinct("match_number").alias("matches"),
        )
    )
    player_window = Window.partitionBy("player_name")
    return tenures.select(
        "player_name",
        F.row_number()
        .over(player_window.orderBy("first_season", "team"))
        .cast("bigint")
        .alias("spell_no"),
        "team",
        "first_season",
        "last_season",
        "matches",
        (F.col("last_season") == F.max("last_season").over(player_window)).alias(
            "is_latest"
        ),
    )


def count_official_matches_by_season(headers: DataFrame) -> DataFrame:
    """Count matches per official and season, in total and by role."""
    empty_array = F.array().cast("array<string>")
    officials_by_role = {
        "field_matches": F.array("umpire1", "umpire2"),
        "tv_matches": F.coalesce(F.split("tv_umpire", ","), empty_array),
        "referee_matches": F.coalesce(F.split("match_refree", ","), empty_array),
    }
    assignments = headers.withColumns(officials_by_role).withColumn(
        "official", F.explode(F.array_distinct(F.concat(*officials_by_role)))
    )
    return (
        assignments.filter(~F.col("official").isin("", NOT_APPLICABLE))
        .groupBy("season", "official")
        .agg(
            F.count("*").alias("matches"),
            *(
                F.count_if(F.array_contains(role, F.col("official"))).alias(role)
                for role in officials_by_role
            ),
            F.min("match_date").alias("first_date"),
            F.max("match_date").alias("last_date"),
        )
    )
