"""Ad hoc queries and aggregations on deliveries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.analytics.batting import aggregate_batter_scores
from scorebook.functions.cricket import (
    BALL_KEY,
    BALLS_PER_OVER,
    BOWLER_WICKET_TYPES,
    INNINGS_KEY,
    OVER_KEY,
    PLAYER_ROLES,
    is_ball,
    is_four,
    is_six,
    is_wicket,
)
from scorebook.functions.numbers import sum_or_zero
from scorebook.operators.joins import lookup_join
from scorebook.plans import dimensions
from scorebook.schemas.star import SIDES
from scorebook.sources.inputs import Inputs


def _load_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).deliveries().filter(is_ball())


def ball_by_ball(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all deliveries for display, filling null extras and wickets with 0 or the string ``None``."""
    deliveries = (
        Inputs(spark, data_dir)
        .deliveries()
        .select("delivery_id", "extra_runs", "extra_type", "player_out")
    )
    return deliveries.fillna(0).fillna("None")


def late_boundaries(
    spark: SparkSession, data_dir: str, first_over: int = 15, last_over: int = 19
) -> DataFrame:
    """List the boundaries hit in a range of overs, by default the last five of a 20-over innings."""
    boundaries = _load_balls(spark, data_dir).filter(
        F.col("over_no").between(first_over, last_over) & (is_four() | is_six())
    )
    return boundaries.select(*BALL_KEY, "batter", "runs")


def dismissals_without_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    """List wickets with a non-null dismissal type that is not credited to the bowler."""
    wickets = (
        Inputs(spark, data_dir)
        .deliveries()
        .filter(is_wicket() & ~F.col("player_out_kind").isin(*BOWLER_WICKET_TYPES))
    )
    return wickets.select(*BALL_KEY, "player_out", "player_out_kind")


def sixes_with_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every six with its match date and venue."""
    sixes = _load_balls(spark, data_dir).filter(is_six()).select(*BALL_KEY, "batter")
    lookup_columns = {"match_date": "match_date", "venue": "venue"}
    return lookup_join(
        sixes,
        Inputs(spark, data_dir).headers(),
        {"match_id": "match_number"},
        lookup_columns,
    )


def runs_by_player_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs per player id, joining batter totals to the player dimension on name and year."""
    inputs = Inputs(spark, data_dir)
    scores = aggregate_batter_scores(inputs.deliveries(), "season").withColumn(
        "season", F.col("season").cast("string")
    )
    players = dimensions.PLAYERS.build(inputs.players())
    joined = lookup_join(
        scores,
        players,
        {"batter": "player_name", "season": "season_name"},
        {"player_id": "player_id"},
    )
    return joined.select("player_id", "batter", "season", "runs")


def all_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct player names across the players and deliveries tables."""
    inputs = Inputs(spark, data_dir)
    delivery_players = inputs.deliveries().select(F.explode(F.array(*PLAYER_ROLES)))
    return inputs.players().select("player_name").union(delivery_players).distinct()


def team_runs_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum runs off the bat and extras by team and year. The total is null if either column is all null in the group."""
    by_year = _load_balls(spark, data_dir).groupBy("team_name", "season")
    return by_year.agg((F.sum("runs") + F.sum("extras")).alias("runs"))


def teams_by_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List teams by total runs scored, in descending order."""
    totals = (
        _load_balls(spark, data_dir)
        .groupBy("team_name")
        .agg(sum_or_zero("total").alias("runs"))
    )
    return totals.orderBy(F.desc("runs"), "team_name")


def boundaries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fours and sixes per year."""
    by_year = _load_balls(spark, data_dir).groupBy("season")
    return by_year.agg(
        F.count_if(is_four()).alias("fours"), F.count_if(is_six()).alias("sixes")
    )


def par_runs_by_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean runs per six balls for each over number, rounded to an integer."""
    par_runs = F.round(
        F.sum(F.col("runs") + F.col("extras")) * BALLS_PER_OVER / F.count("*")
    )
    return (
        _load_balls(spark, data_dir)
        .groupBy("over_no")
        .agg(par_runs.cast("bigint").alias("par_runs"))
    )


def overs_by_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the overs within each innings by runs scored."""
    overs = (
        _load_balls(spark, data_dir)
        .groupBy(*OVER_KEY)
        .agg(sum_or_zero("total").alias("runs"))
    )
    rank = F.rank().over(Window.partitionBy(*INNINGS_KEY).orderBy(F.desc("runs")))
    return overs.withColumn("place", rank.cast("bigint"))


def record_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's highest innings total and the spread between its highest and lowest totals."""
    innings = (
        _load_balls(spark, data_dir)
        .groupBy("season", *INNINGS_KEY)
        .agg(sum_or_zero("total").alias("runs"))
    )
    yearly_stats = innings.groupBy("season").agg(
        F.max("runs").alias("highest"), F.min("runs").alias("lowest")
    )
    return yearly_stats.select(
        "season", "highest", (F.col("highest") - F.col("lowest")).alias("spread")
    )


def _pivot_by_team(
    spark: SparkSession,
    data_dir: str,
    combine: Callable[..., Column],
    column: str,
    name: str,
) -> DataFrame:
    """Aggregate ``column`` per team and pivot to one row per match, using 0 for a team with no balls."""
    team_stats = (
        _load_balls(spark, data_dir)
        .groupBy("match_id", "team_name")
        .agg(combine(column).alias(column))
    )
    team_columns = {team: team for team in SIDES.values()}
    joined = lookup_join(
        team_stats,
        Inputs(spark, data_dir).headers(),
        {"match_id": "match_number"},
        team_columns,
    )
    side_values = {
        side: F.when(F.col("team_name") == F.col(team), F.col(column)).otherwise(0)
        for side, team in SIDES.items()
    }
    return joined.groupBy("match_id").agg(
        *(combine(value).alias(f"{name}_{side}") for side, value in side_values.items())
    )


def scores_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match with both teams' scores."""
    return _pivot_by_team(spark, data_dir, F.sum, "total", "score")


def last_overs_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match with the highest over number each team reached."""
    return _pivot_by_team(spark, data_dir, F.max, "over_no", "last_over")
