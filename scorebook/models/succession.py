"""Detection of renamed teams by squad overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.joins import lookup_join, with_group_totals
from scorebook.operators.ranking import first_per_group
from scorebook.sources.scratch import truncate_lineage, interim_table

# Maximum gap in years between a team's last season and its successor's first season.
MAX_GAP_YEARS = 2


def _get_first_and_last_squads(
    rosters: DataFrame, season_ranges: DataFrame
) -> DataFrame:
    """Return the names in each team's first and last squad, with the squad ``size`` and a flag for its rarer half."""
    boundary_seasons = season_ranges.selectExpr(
        "*", "stack(2, true, first_season, false, last_season) AS (opens, season)"
    )
    members = interim_table(
        rosters.join(boundary_seasons.drop("last_season"), ["team", "season"])
    )
    with_frequencies = with_group_totals(
        members, ["player_name"], ["team"], {"squads": F.lit(1)}
    )
    squad_window = Window.partitionBy("team", "opens")
    size = F.count("*").over(squad_window)
    rarity_rank = F.row_number().over(squad_window.orderBy("squads", "player_name"))
    return interim_table(
        with_frequencies.withColumns(
            {"size": size, "is_rare": 2 * rarity_rank <= size + 1}
        )
    )


def _find_successors(squads: DataFrame) -> DataFrame:
    """Return the ``successor`` of each team that has one, with the number of ``shared_players``.

    Uses prefix filtering: two squads that share more than half of their names must share one from the rarer
    half of each. Only those names generate candidate pairs, so a name common to many teams does not pair them all.
    """
    last_squads = squads.filter("NOT opens")
    first_squads = squads.filter("opens").selectExpr(
        "team AS successor",
        "season AS debut",
        "player_name",
        "size AS successor_size",
        "is_rare",
    )
    debut_years = F.explode(F.sequence("season", F.col("season") + MAX_GAP_YEARS))
    predecessors = (
        last_squads.filter("is_rare")
        .withColumn("debut", debut_years)
        .filter("debut > first_season")
    )
    candidates = predecessors.join(
        first_squads.filter("is_rare"), ["player_name", "debut"]
    )
    size_filtered = candidates.filter(
        "2 * least(size, successor_size) > greatest(size, successor_size)"
    )
    pairs = size_filtered.select("team", "successor").distinct()
    shared_names = pairs.join(last_squads, "team").join(
        first_squads, ["successor", "player_name"]
    )
    overlaps = shared_names.groupBy("team", "successor", "size", "successor_size").agg(
        F.count("*").alias("shared_players")
    )
    qualified = overlaps.filter(
        "2 * shared_players > greatest(size, successor_size)"
    ).drop("size", "successor_size")
    return first_per_group(qualified, ["team"], [F.desc("shared_players"), "successor"])


def _resolve_successor_chains(successors: DataFrame) -> DataFrame:
    """Add the ``current_team`` at the end of each chain by pointer jumping, which doubles the distance each pass."""
    chains = truncate_lineage(
        successors.withColumns(
            {"current_team": F.col("successor"), "moved": F.lit(True)}
        )
    )
    while not chains.filter("moved").isEmpty():
        joined = lookup_join(
            chains,
            chains,
            {"current_team": "team"},
            {"further": "current_team"},
            "left",
        )
        updates = {
            "current_team": F.coalesce("further", "current_team"),
            "moved": F.isnotnull("further"),
        }
        chains = truncate_lineage(joined.withColumns(updates).drop("further"))
    return chains


def build_team_lineages(players: DataFrame) -> DataFrame:
    """Return each team's first and last season, the successor that took most of its last squad, and current name."""
    rosters = players.select("team", "season", "player_name").distinct()
    season_bounds = F.min("season").alias("first_season"), F.max("season").alias(
        "last_season"
    )
    season_ranges = interim_table(players.groupBy("team").agg(*season_bounds))
    chains = season_ranges.join(
        _resolve_successor_chains(
            _find_successors(_get_first_and_last_squads(rosters, season_ranges))
        ),
        "team",
        "left",
    )
    current_team = F.coalesce("current_team", "team").alias("current_team")
    return chains.select(
        *season_ranges.columns, "successor", "shared_players", current_team
    )
