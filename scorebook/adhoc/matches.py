"""Ad hoc queries on match headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.cricket import BALLS_PER_OVER, NOT_APPLICABLE, is_match_team
from scorebook.operators.numbering import with_row_number
from scorebook.operators.ranking import top_n_per_group
from scorebook.plans import dimensions
from scorebook.plans.dimensions import Dimension, for_each_dimension
from scorebook.plans.match_facts import with_dimension_ids
from scorebook.schemas.star import MATCH_FACT, SIDES
from scorebook.sources.inputs import Inputs
from scorebook.sources.literals import create_literal_df

_FIXTURE_COLUMNS = ("match_number", "match_date", "first_team", "second_team")


def fixture_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all matches with their competition and scheduled balls per innings."""
    headers = Inputs(spark, data_dir).headers()
    max_balls = F.col("overs") * BALLS_PER_OVER
    return headers.select(
        *_FIXTURE_COLUMNS,
        F.col("event_name").alias("competition"),
        max_balls.alias("balls_per_innings"),
    )


def matches_of_kind(
    spark: SparkSession, data_dir: str, match_type: str = "T20", team_type: str = "club"
) -> DataFrame:
    """List the matches with the given match type and team type."""
    headers = Inputs(spark, data_dir).headers()
    return headers.filter(
        (F.col("match_type") == match_type) & (F.col("team_type") == team_type)
    ).select(*_FIXTURE_COLUMNS)


def televised_playoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the playoff matches (null ``season_match_number``) that had a TV umpire."""
    headers = Inputs(spark, data_dir).headers()
    return headers.filter(
        F.isnull("season_match_number") & F.isnotnull("tv_umpire")
    ).select(*_FIXTURE_COLUMNS, "tv_umpire")


def toss_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the toss winner won or lost each match, or null if unknown."""
    outcome = F.when(F.col("winner") == F.col("toss_winner"), "won")
    outcome = outcome.when(
        is_match_team("winner") & is_match_team("toss_winner"), "lost"
    )
    return (
        Inputs(spark, data_dir)
        .headers()
        .select("match_number", "toss_winner", outcome.alias("outcome"))
    )


def extra_innings_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the matches with more than two innings."""
    inputs = Inputs(spark, data_dir)
    extra_innings_ids = (
        inputs.deliveries().filter("innings_no > 2").select("match_id").distinct()
    )
    return inputs.headers().select(
        "match_number",
        "match_type",
        F.col("match_number").isin(extra_innings_ids).alias("went_on"),
    )


def matches_in_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to matches in date order across all competitions, with null dates last."""
    matches = Inputs(spark, data_dir).headers().select("match_number", "match_date")
    return with_row_number(
        matches, [F.asc_nulls_last("match_date"), "match_number"], "position"
    )


def nth_match_of_season(
    spark: SparkSession, data_dir: str, place: int = 1
) -> DataFrame:
    """Return the nth match of each competition and season, by default the first."""
    season_keys = ["event_name", "season"]
    ranked = top_n_per_group(
        Inputs(spark, data_dir).headers(), season_keys, ["match_number"], place
    )
    return ranked.filter(F.col("place") == place).select(
        *season_keys, *_FIXTURE_COLUMNS
    )


def competition_ids(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Assign sequential ids to competitions, ordered by name."""
    competitions = (
        Inputs(spark, data_dir).headers().select("event_name").dropna().distinct()
    )
    return with_row_number(competitions, ["event_name"], "event_id", start)


def _join_dimension_ids(headers: DataFrame, *dims: Dimension) -> DataFrame:
    dimension_dfs = for_each_dimension(Dimension.build, dims, headers)
    id_columns = [
        name for name, spec in MATCH_FACT.parents.items() if spec in dimension_dfs
    ]
    return with_dimension_ids(headers, dimension_dfs).select(
        "match_number", *id_columns
    )


def match_context_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each match's season, referee and match type ids. Matches missing any of them are dropped."""
    headers = Inputs(spark, data_dir).headers()
    return _join_dimension_ids(
        headers, dimensions.SEASONS, dimensions.REFEREES, dimensions.MATCH_TYPES
    )


def match_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ids of each match's two teams, toss winner and winner in the role-playing team dimension."""
    return _join_dimension_ids(Inputs(spark, data_dir).headers(), dimensions.TEAMS)


def team_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each match into two rows, one per team."""
    teams = F.explode(F.array(*SIDES.values())).alias("team_name")
    return Inputs(spark, data_dir).headers().select(teams, "match_number", "match_date")


def possible_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for a winner filter: every team that has won a match, plus ``NA``."""
    winners = (
        Inputs(spark, data_dir)
        .headers()
        .filter(is_match_team("winner"))
        .select("winner")
    )
    return winners.union(
        create_literal_df(spark, {"winner": "string"}, [(NOT_APPLICABLE,)])
    ).distinct()


def written_grounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw venue and city pairs."""
    return Inputs(spark, data_dir).headers().select("venue", "city").distinct()


def host_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct cities in code point order, with null last."""
    return (
        Inputs(spark, data_dir)
        .headers()
        .select("city")
        .distinct()
        .orderBy(F.asc_nulls_last("city"))
    )


def venue_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split venue names that contain a comma into the ground name and the text after the first comma."""
    venues = (
        Inputs(spark, data_dir)
        .headers()
        .filter(F.col("venue").contains(","))
        .select("venue")
        .distinct()
    )
    return venues.selectExpr(
        "venue",
        "split_part(venue, ',', 1) AS ground",
        "split(venue, ',', 2)[1] AS remark",
    )


def padded_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List venue names with leading or trailing spaces, which prevent them from matching any alias."""
    venues = (
        Inputs(spark, data_dir)
        .headers()
        .select("venue", F.trim("venue").alias("trimmed"))
    )
    return venues.filter("venue <> trimmed").distinct()
