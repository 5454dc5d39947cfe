"""Dashboard queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.analytics import (
    batting,
    bowling,
    estimates,
    fixtures,
    people,
    scorecards,
    teams,
)
from scorebook.sources.inputs import Inputs
from scorebook.sources.tables import Warehouse


def _filter_by_match(deliveries: DataFrame, match_id: int | None) -> DataFrame:
    return (
        deliveries
        if match_id is None
        else deliveries.filter(deliveries.match_id == match_id)
    )


def batter_runs(
    spark: SparkSession, data_dir: str, match_id: int | None = None
) -> DataFrame:
    """Return batting scorecards, optionally filtered to one match."""
    return scorecards.build_batting_scorecards(
        _filter_by_match(Inputs(spark, data_dir).deliveries(), match_id)
    )


def team_totals(
    spark: SparkSession, data_dir: str, match_id: int | None = None
) -> DataFrame:
    """Return team totals per match, optionally filtered to one match."""
    return scorecards.compute_team_scores(
        _filter_by_match(Inputs(spark, data_dir).deliveries(), match_id)
    )


def over_by_over_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative innings score after each over and the runs the chasing team still needs."""
    return scorecards.compute_over_progress(Inputs(spark, data_dir).deliveries())


def batting_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting partnerships in each innings."""
    return scorecards.compute_partnerships(Inputs(spark, data_dir).deliveries())


def batting_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every batter's career record."""
    return batting.compute_career_stats(Inputs(spark, data_dir).deliveries())


def season_top_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten run scorers per competition and season."""
    inputs = Inputs(spark, data_dir)
    return batting.rank_season_batters(inputs.deliveries(), inputs.headers())


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's statistics against each bowler they have faced."""
    return batting.compute_matchup_stats(Inputs(spark, data_dir).deliveries())


def knockout_batting_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batter's scoring in playoff and non-playoff matches."""
    inputs = Inputs(spark, data_dir)
    return batting.compute_playoff_split(inputs.deliveries(), inputs.headers())


def batter_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's recent form and career runs as of the start of each innings."""
    inputs = Inputs(spark, data_dir)
    return batting.compute_pre_innings_form(inputs.deliveries(), inputs.headers())


def bowling_season_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wickets, runs conceded, maidens and economy rate per bowler and year."""
    return bowling.compute_season_bowling_stats(Inputs(spark, data_dir).deliveries())


def fielding_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit catches, stumpings and run-outs to the fielders named in each dismissal."""
    return bowling.compute_fielding_stats(Inputs(spark, data_dir).deliveries())


def points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league standings per competition and season, with points and run rates."""
    inputs = Inputs(spark, data_dir)
    return teams.build_league_tables(inputs.headers(), inputs.deliveries())


def season_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final of each competition and season, with its winner and runner-up."""
    return teams.find_champions(Inputs(spark, data_dir).headers())


def team_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time head-to-head record for each pair of teams that have played each other."""
    return teams.compute_head_to_head(Inputs(spark, data_dir).headers())


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current win streaks."""
    return teams.compute_win_streaks(Inputs(spark, data_dir).headers())


def phase_scoring_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up scoring and extras by team, year and innings phase, with subtotals for drill-down."""
    return teams.rollup_scoring_by_phase(Inputs(spark, data_dir).deliveries())


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's team history from the player lists."""
    return people.compute_team_tenures(Inputs(spark, data_dir).players())


def official_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per official and season, broken down by role."""
    return people.count_official_matches_by_season(Inputs(spark, data_dir).headers())


def venue_toss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often the toss winner wins the match, by venue and toss decision."""
    inputs = Inputs(spark, data_dir)
    return fixtures.compute_toss_impact(
        inputs.headers(), inputs.deliveries(), inputs.venue_rules()
    )


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily match and run totals for each competition and season."""
    inputs = Inputs(spark, data_dir)
    return fixtures.compute_daily_activity(inputs.headers(), inputs.deliveries())


def approx_distinct_players(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store per-year cardinality sketches and use them to estimate distinct batters, bowlers and pairs."""
    deliveries = Inputs(spark, data_dir).deliveries()
    sketches = Warehouse(spark, root).store(
        estimates.SEASON_SKETCHES, lambda: estimates.build_season_sketches(deliveries)
    )
    return estimates.estimate_distinct_players(sketches)


def approx_innings_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of batters' scores per match type and season."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_score_quantiles(inputs.deliveries(), inputs.headers())


def approx_frequent_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the batters who face a large share of all balls."""
    return estimates.find_frequent_batters(Inputs(spark, data_dir).deliveries())
