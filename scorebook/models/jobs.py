"""Rating, forecasting and clustering jobs that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.models import forecasts, identity, networks, ratings, styles, succession
from scorebook.sources.inputs import Inputs
from scorebook.sources.tables import Warehouse


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all teams on a common scale from match results, adjusting for opponent strength."""
    return ratings.fit_team_strengths(Inputs(spark, data_dir).headers())


def team_elo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track both teams' Elo ratings through every match of each competition."""
    return ratings.compute_elo_history(Inputs(spark, data_dir).headers())


def dismissal_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank on the dismissal graph, so that dismissing a highly ranked player is worth more."""
    return networks.compute_dismissal_pagerank(Inputs(spark, data_dir).deliveries())


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into the connected components of the teammate graph."""
    return networks.find_teammate_components(Inputs(spark, data_dir).players())


def chase_win_probability(
    spark: SparkSession, data_dir: str, train_until: str = forecasts.TRAIN_UNTIL
) -> DataFrame:
    """Predict the chasing team's win probability at the start of each over, training on earlier matches."""
    inputs = Inputs(spark, data_dir)
    return forecasts.predict_chase_win_probability(
        inputs.headers(), inputs.deliveries(), train_until
    )


def innings_score_forecast(
    spark: SparkSession, data_dir: str, train_until: str = forecasts.TRAIN_UNTIL
) -> DataFrame:
    """Predict the final first-innings score from the first ten overs, training on earlier matches."""
    inputs = Inputs(spark, data_dir)
    return forecasts.forecast_first_innings_scores(
        inputs.headers(), inputs.deliveries(), train_until
    )


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batters into four styles by their rates of dot balls, fours and sixes."""
    return styles.cluster_batting_styles(Inputs(spark, data_dir).deliveries())


def player_identity_resolution(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Assign each player a stable id across spellings, teams and years, persisted in the warehouse at ``root``."""
    inputs = Inputs(spark, data_dir)
    return identity.resolve_players(
        inputs.players(), inputs.deliveries(), Warehouse(spark, root)
    )


def team_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed teams by squad overlap, and map every team name to its current one."""
    return succession.build_team_lineages(Inputs(spark, data_dir).players())
