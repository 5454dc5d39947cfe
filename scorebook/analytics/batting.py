"""Batting statistics. Deliveries are pre-aggregated by batter and match to reduce the input to joins and windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.cricket import (
    INNINGS_KEY,
    is_ball,
    is_bowler_wicket,
    is_four,
    is_six,
    is_wicket,
    is_distinct_extra_row,
)
from scorebook.functions.dates import truncate_to_week
from scorebook.functions.lists import sum_array
from scorebook.functions.numbers import ratio, sum_or_zero
from scorebook.operators.history import with_history
from scorebook.operators.joins import lookup_join
from scorebook.operators.ranking import top_n_per_group

HALF_CENTURY_RUNS = 50
RECENT_FORM_INNINGS = 5
LEADERBOARD_SIZE = 10

_MATCH_KEY_MAPPING = {"match_id": "match_number"}


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def aggregate_batter_scores(deliveries: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``runs`` and ``balls`` by batter and ``keys``."""
    grouped = deliveries.filter(is_ball()).groupBy("batter", *keys)
    return grouped.agg(sum_or_zero("runs").alias("runs"), F.count("*").alias("balls"))


def compute_career_stats(deliveries: DataFrame) -> DataFrame:
    """Compute career statistics per batter. Balls faced exclude wides, and dismissals exclude retired hurt."""
    innings = deliveries.groupBy("batter", *INNINGS_KEY).agg(
        F.count_if(is_ball()).alias("balls"),
        F.count_if(is_distinct_extra_row() & (F.col("extra_type") == "wides")).alias(
            "wides"
        ),
        sum_or_zero("runs", is_ball()).alias("runs"),
        F.count_if(is_ball() & is_four()).alias("fours"),
        F.count_if(is_ball() & is_six()).alias("sixes"),
    )
    has_batted = F.col("balls") > 0
    totals = innings.groupBy("batter").agg(
        F.count_if(has_batted).alias("innings"),
        *_sum_columns("runs", "fours", "sixes"),
        F.max(F.when(has_batted, F.col("runs"))).alias("highest"),
        F.count_if(F.col("runs") >= HALF_CENTURY_RUNS).alias("fifties"),
        F.sum(F.col("balls") - F.col("wides")).alias("balls_faced"),
    )
    dismissals = deliveries.filter(
        is_wicket() & ~F.col("player_out_kind").eqNullSafe("retired hurt")
    )
    dismissal_counts = dismissals.groupBy(F.col("player_out").alias("batter")).agg(
        F.count("*").alias("dismissals")
    )
    return (
        totals.filter("innings > 0")
        .join(dismissal_counts, "batter", "left")
        .fillna({"dismissals": 0})
        .withColumn("batting_average", ratio("runs", "dismissals"))
        .withColumn("strike_rate", ratio("runs", "balls_faced", per=100))
    )


def rank_season_batters(
    deliveries: DataFrame, headers: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top run scorers per competition and season, including ties at the cutoff."""
    season_keys = ["event_name", "season"]
    valid_headers = headers.dropna(subset=season_keys)
    scores = lookup_join(
        aggregate_batter_scores(deliveries, "match_id"),
        valid_headers,
        _MATCH_KEY_MAPPING,
        {name: name for name in season_keys},
    )
    totals = scores.groupBy(*season_keys, "batter").agg(
        *_sum_columns("runs", "balls"), F.count("*").alias("matches")
    )
    return top_n_per_group(totals, season_keys, [F.desc("runs")], top_n)


def compute_matchup_stats(deliveries: DataFrame) -> DataFrame:
    """Compute head-to-head statistics for each batter against every bowler they have faced."""
    measures = {
        "balls": F.count_if(is_ball()),
        "runs": sum_or_zero("runs", is_ball()),
        "dot_balls": F.count_if(is_ball() & (F.col("total") == 0)),
        "boundaries": F.count_if(is_ball() & (is_four() | is_six())),
        "dismissals": F.count_if(
            is_bowler_wicket() & (F.col("player_out") == F.col("batter"))
        ),
    }
    match_stats = deliveries.groupBy("batter", "bowler", "match_id").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return match_stats.groupBy("batter", "bowler").agg(
        F.count("*").alias("matches"), *_sum_columns(*measures)
    )


def compute_playoff_split(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute each batter's balls and runs, split into playoff and non-playoff matches."""
    playoffs = headers.filter("season_match_number IS NULL")
    scores = lookup_join(
        aggregate_batter_scores(deliveries, "match_id"),
        playoffs,
        _MATCH_KEY_MAPPING,
        {"playoff": "match_number"},
        "left",
    )
    is_playoff = F.isnotnull("playoff")
    return scores.groupBy("batter").agg(
        F.count("playoff").alias("playoff_matches"),
        *(
            sum_or_zero(name, is_playoff).alias(f"playoff_{name}")
            for name in ("balls", "runs")
        ),
        *(
            sum_or_zero(name, ~is_playoff).alias(f"other_{name}")
            for name in ("balls", "runs")
        ),
    )


def compute_pre_innings_form(
    deliveries: DataFrame,
    headers: DataFrame,
    lookback_innings: int = RECENT_FORM_INNINGS,
) -> DataFrame:
    """Compute each batter's running totals and rolling mean score before each innings. Undated matches are excluded."""
    dated_headers = headers.filter("match_date IS NOT NULL")
    scores = lookup_join(
        aggregate_batter_scores(deliveries, *INNINGS_KEY),
        dated_headers,
        _MATCH_KEY_MAPPING,
        {"match_date": "match_date"},
    )
    scores_with_history = with_history(
        scores.select("batter", *INNINGS_KEY, "match_date", "runs"),
        keys=["batter"],
        order=["match_date", *INNINGS_KEY],
        period=truncate_to_week("match_date"),
        totals={"prior_innings": F.lit(1), "prior_runs": F.col("runs")},
        recent={"form": (F.col("runs"), lookback_innings)},
    )
    return scores_with_history.withColumn(
        "form", F.try_divide(sum_array("form"), F.size("form"))
    )
