"""Build the match fact table: dimension ids and eight batting measures for each team in a match.

Deliveries are aggregated to one row per match and team before any join, so the largest table is
scanned once and very little of it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.cricket import (
    BALLS_PER_OVER,
    OVER_KEY,
    T20_OVERS,
    is_ball,
    is_four,
    is_six,
    is_wicket,
    is_distinct_extra_row,
)
from scorebook.functions.labels import collect_matching_labels
from scorebook.functions.numbers import sum_or_zero
from scorebook.operators.joins import DimensionRole, lookup_join, lookup_role_ids
from scorebook.operators.reshape import conform_to_schema
from scorebook.plans.repair import deduplicate_deliveries
from scorebook.schemas import star
from scorebook.schemas.spec import TableSpec

# Dashboards show the twenty-over format for every match, regardless of its actual length.
MATCH_FORMAT = {"total_overs": T20_OVERS, "balls_per_over": BALLS_PER_OVER}

# Join keys for each foreign key of the fact table, as {match column: dimension column}.
MEMBER_LOOKUPS = {
    "season_id": {"season": "season"},
    "play_off_id": {"play_offs": "play_offs"},
    "date_id": {"match_date": "full_dt"},
    "match_type_id": {"match_type": "match_type"},
    "referee_id": {"match_refree": "refere"},
    "tv_umpire_id": {"tv_umpire": "tv_umpire"},
    "umpire_id1": {"umpire1": "umpire"},
    "umpire_id2": {"umpire2": "umpire"},
    "venue_id": {"venue": "venue_name", "city": "city"},
    "team_a_id": {"first_team": "team_name"},
    "team_b_id": {"second_team": "team_name"},
    "toss_winner_team_id": {"toss_winner": "team_name"},
    "winner_team_id": {"winner": "team_name"},
}

# A match with a null in any of these columns is excluded from the fact table.
REQUIRED_COLUMNS = (
    "season",
    "match_date",
    "match_type",
    "match_refree",
    "umpire1",
    "umpire2",
    "first_team",
    "second_team",
    "venue",
    "city",
    "matach_result",
)


def _aggregate_legacy_measures(deliveries: DataFrame) -> DataFrame:
    """Aggregate the legacy measures, which count every row as a ball and use the max over number as overs played."""
    return deliveries.groupBy("match_id", "team_name").agg(
        F.max("over_no").alias("overs_played"),
        F.count("*").alias("bowls_played"),
        F.sum("extras").alias("extra_bowls_played"),
        F.sum("extra_runs").alias("extra_runs_scored"),
        F.count_if(is_four()).alias("fours"),
        F.count_if(is_six()).alias("sixes"),
        F.sum("runs").alias("batted"),
        F.count("player_out").alias("wicket_lost"),
    )


def _aggregate_corrected_measures(deliveries: DataFrame) -> DataFrame:
    """Aggregate the corrected measures, which count each over, ball, extra and wicket once."""
    aggregations = {
        "bowls_played": F.count_if(is_ball()),
        "extra_bowls_played": F.count_if(is_ball() & (F.col("extras") > 0)),
        "extra_runs_scored": sum_or_zero("extra_runs", is_distinct_extra_row()),
        "fours": F.count_if(is_ball() & is_four()),
        "sixes": F.count_if(is_ball() & is_six()),
        "batted": sum_or_zero("runs", is_ball()),
        "wicket_lost": F.count_if(is_wicket()),
    }
    by_over = deduplicate_deliveries(deliveries).groupBy(*OVER_KEY, "team_name")
    over_totals = by_over.agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )
    return over_totals.groupBy("match_id", "team_name").agg(
        F.count_if(F.col("bowls_played") > 0).alias("overs_played"),
        *(F.sum(name).alias(name) for name in aggregations),
    )


def _pivot_team_measures(side: str, team_column: str) -> list[Column]:
    """Return aggregate expressions that pivot one team's measures into columns. Other teams' rows count as 0."""

    def aggregate_for_team(measure: str, agg_func: str = "sum") -> Column:
        return F.expr(f"{agg_func}(if(team_name = {team_column}, {measure}, 0))")

    derived = {
        "overs_played": aggregate_for_team("overs_played", "max"),
        "total_score": aggregate_for_team("batted")
        + aggregate_for_team("extra_runs_scored"),
    }
    return [
        (derived[name] if name in derived else aggregate_for_team(name)).alias(
            f"{name}_by_team_{side}"
        )
        for name in star.SIDE_MEASURE_DIGITS
    ]


def with_dimension_ids(
    matches: DataFrame, dimensions: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Add foreign keys to the given dimensions, dropping matches for which any lookup fails."""
    roles = {
        name: DimensionRole(dimensions[spec], MEMBER_LOOKUPS[name], spec.key)
        for name, spec in star.MATCH_FACT.parents.items()
        if spec in dimensions
    }
    return lookup_role_ids(matches, "match_number", roles).dropna(subset=list(roles))


def build_match_fact(
    matches: DataFrame,
    deliveries: DataFrame,
    dimensions: Mapping[TableSpec, DataFrame],
    corrected: bool = False,
) -> DataFrame:
    """Build one fact row per prepared match that has deliveries, a result and a member in every dimension."""
    resolved = with_dimension_ids(
        matches.filter("matach_result IS NOT NULL"), dimensions
    )
    headers = resolved.selectExpr(
        "match_number AS match_id",
        "season_match_number AS season_match",
        "matach_result AS match_result",
        "toss_decision",
        *star.SIDES.values(),
        *MEMBER_LOOKUPS,
    )
    team_totals = (
        _aggregate_corrected_measures(deliveries)
        if corrected
        else _aggregate_legacy_measures(deliveries)
    )
    measures = [
        measure
        for side, team_column in star.SIDES.items()
        for measure in _pivot_team_measures(side, team_column)
    ]
    facts = (
        headers.join(team_totals, "match_id").groupBy(*headers.columns).agg(*measures)
    )
    constants = {name: F.lit(value) for name, value in MATCH_FORMAT.items()}
    return conform_to_schema(facts.withColumns(constants), star.MATCH_FACT.columns)


def dropped_matches(
    matches: DataFrame, deliveries: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return the cleaned matches excluded from the fact table, with one row per match and ``reason``."""
    played_match_ids = deliveries.select("match_id").distinct()
    reasons = {
        "no_deliveries": F.isnull("played"),
        **{name: F.isnull(name) for name in REQUIRED_COLUMNS},
    }
    roles = {
        f"known_{name}": DimensionRole(teams, {name: "team_name"}, "team_id")
        for name in ("toss_winner", "winner")
    }
    joined = lookup_role_ids(matches, "match_number", roles)
    joined = lookup_join(
        joined,
        played_match_ids,
        {"match_number": "match_id"},
        {"played": "match_id"},
        "left",
    )
    reasons |= {name.removeprefix("known_"): F.isnull(name) for name in roles}
    return joined.select(
        "match_number",
        F.explode(collect_matching_labels(reasons)).alias("reason"),
        "stg_file_name",
    )
