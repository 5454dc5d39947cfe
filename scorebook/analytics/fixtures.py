"""Match statistics by venue and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.cricket import is_match_team, is_ball
from scorebook.functions.dates import is_weekend
from scorebook.functions.numbers import ratio, sum_or_zero
from scorebook.operators.joins import lookup_join
from scorebook.plans.matches import clean_venues

DAYS_PER_WEEK = 7


def _add_match_runs(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add each match's total ``runs``, including extras, or null if it has no balls in ``deliveries``."""
    scores = (
        deliveries.filter(is_ball())
        .groupBy("match_id")
        .agg(sum_or_zero("total").alias("runs"))
    )
    return lookup_join(
        matches, scores, {"match_number": "match_id"}, {"runs": "runs"}, "left"
    )


def compute_toss_impact(
    headers: DataFrame, deliveries: DataFrame, venue_rules: DataFrame
) -> DataFrame:
    """Compute the toss winner's win rate and the mean first-innings score by venue and toss decision."""
    decided_matches = headers.dropna(subset=["venue", "toss_decision"]).filter(
        is_match_team("winner") & is_match_team("toss_winner")
    )
    matches = _add_match_runs(
        clean_venues(decided_matches, venue_rules), deliveries.filter("innings_no = 1")
    )
    venue_stats = matches.groupBy("venue", "city", "toss_decision").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("toss_winner") == F.col("winner")).alias("toss_winner_wins"),
        F.avg("runs").alias("mean_first_innings"),
    )
    leading_columns = venue_stats.drop("mean_first_innings").columns
    return venue_stats.select(
        *leading_columns,
        ratio("toss_winner_wins", "matches").alias("win_share"),
        "mean_first_innings",
    )


def compute_daily_activity(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute daily matches, runs and a rolling 7-day run total per competition and season, including rest days."""
    season_keys = ["event_name", "season"]
    matches = _add_match_runs(
        headers.dropna(subset=[*season_keys, "match_date"]), deliveries
    )
    by_day = matches.groupBy(*season_keys, "match_date")
    daily_totals = by_day.agg(
        F.count("*").alias("matches"), sum_or_zero("runs").alias("runs")
    )

    # Fill date gaps by exploding each match date through the day before the next match date.
    range_end = F.date_sub(
        F.lead("match_date").over(
            Window.partitionBy(*season_keys).orderBy("match_date")
        ),
        1,
    )
    days = daily_totals.withColumn("until", F.coalesce(range_end, "match_date"))
    days = days.withColumn("full_dt", F.explode(F.sequence("match_date", "until")))
    zero_filled_measures = (
        F.expr(f"if(full_dt = match_date, {name}, 0)").alias(name)
        for name in ("matches", "runs")
    )
    gap_filled = days.select(
        *season_keys,
        "full_dt",
        is_weekend("full_dt").alias("isweekend"),
        *zero_filled_measures,
    )

    rolling_window = (
        Window.partitionBy(*season_keys)
        .orderBy("full_dt")
        .rowsBetween(1 - DAYS_PER_WEEK, 0)
    )
    return gap_filled.withColumn("runs_7d", F.sum("runs").over(rolling_window))
