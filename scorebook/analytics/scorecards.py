"""Match-level and innings-level statistics.

Window functions here run on rows already aggregated to the batters, teams, overs or partnerships of
one match, so partition size is bounded by the match itself, regardless of how often it was ingested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.cricket import (
    INNINGS_KEY,
    OVER_KEY,
    is_ball,
    is_wicket,
    is_distinct_extra_row,
)
from scorebook.functions.numbers import sum_or_zero
from scorebook.plans.repair import keep_first_occurrences, deduplicate_deliveries

OVERS_PER_CHUNK = 100


def _rank_in_match(score_col: str) -> Column:
    return (
        F.rank()
        .over(Window.partitionBy("match_id").orderBy(F.desc_nulls_last(score_col)))
        .cast("bigint")
    )


def build_batting_scorecards(deliveries: DataFrame) -> DataFrame:
    """Sum runs per batter and match over all delivery rows, and rank the batters within each match."""
    batter_totals = deliveries.groupBy("match_id", "team_name", "batter").agg(
        F.sum("runs").alias("runs")
    )
    return batter_totals.withColumn("place", _rank_in_match("runs"))


def compute_team_scores(deliveries: DataFrame) -> DataFrame:
    """Compute each team's score per match.

    ``total_runs`` is the legacy metric, which sums all rows and is null for a team without
    extras. ``corrected_runs`` counts each ball and extra once and is never null.
    """
    scores = deliveries.groupBy("match_id", "team_name").agg(
        (F.sum("runs") + F.sum("extra_runs")).alias("total_runs"),
        (
            sum_or_zero("runs", is_ball())
            + sum_or_zero("extra_runs", is_distinct_extra_row())
        ).alias("corrected_runs"),
    )
    return scores.withColumn("place", _rank_in_match("total_runs"))


def compute_running_scores(
    deliveries: DataFrame, *additional_aggs: Column
) -> DataFrame:
    """Aggregate runs, wickets and ``additional_aggs`` per over, then add running totals and the match ``target``."""
    overs = deliveries.groupBy(*OVER_KEY).agg(
        sum_or_zero("total", is_ball()).alias("over_runs"),
        F.count_if(is_wicket()).alias("over_wickets"),
        *additional_aggs,
    )
    cumulative_window = (
        Window.partitionBy(*INNINGS_KEY)
        .orderBy("over_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_innings_runs = F.sum(
        F.when(F.col("innings_no") == 1, F.col("over_runs"))
    ).over(Window.partitionBy("match_id"))
    # Apply the match-level window first so the innings-level window reuses its partitioning without another shuffle.
    return overs.withColumn("target", first_innings_runs + 1).withColumns(
        {
            "score": F.sum("over_runs").over(cumulative_window),
            "wickets": F.sum("over_wickets").over(cumulative_window),
        }
    )


def compute_over_progress(deliveries: DataFrame) -> DataFrame:
    """Compute the score after each over and the runs the chasing team still needs. Duplicate rows count once."""
    runs_needed = F.expr(
        "CASE WHEN innings_no = 2 AND target IS NOT NULL THEN greatest(target - score, 0) END"
    )
    return (
        compute_running_scores(deduplicate_deliveries(deliveries))
        .withColumn("runs_needed", runs_needed)
        .drop("target")
    )


def _merge_partnership_segments(segments: DataFrame, *chunk_cols: str) -> DataFrame:
    """Merge consecutive segments with the same batting pair and number them within each innings or innings chunk."""
    pair_cols = ("player_a", "player_b")
    segment_window = Window.partitionBy(*INNINGS_KEY, *chunk_cols).orderBy(
        "first_over", "step"
    )
    same_a, same_b = (
        F.lag(name).over(segment_window).eqNullSafe(F.col(name)) for name in pair_cols
    )
    return (
        segments.withColumn("opens", ~(same_a & same_b))
        .withColumn(
            "step",
            F.count_if("opens").over(
                segment_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*INNINGS_KEY, *chunk_cols, "step", *pair_cols)
        .agg(
            F.min("first_over").alias("first_over"),
            F.max("last_over").alias("last_over"),
            F.sum("balls").alias("balls"),
            sum_or_zero("runs").alias("runs"),
        )
    )


def compute_partnerships(deliveries: DataFrame) -> DataFrame:
    """Group consecutive balls of an innings with the same batting pair into partnerships. Duplicate rows count once.

    Balls are pre-aggregated within chunks of overs so that no task has to sort an entire innings.
    """
    balls = deduplicate_deliveries(deliveries.filter(is_ball())).selectExpr(
        *INNINGS_KEY,
        f"over_no DIV {OVERS_PER_CHUNK} AS part",
        "least(batter, non_striker) AS player_a",
        "greatest(batter, non_striker) AS player_b",
        "over_no AS first_over",
        "over_no AS last_over",
        "ball_no AS step",
        "1 AS balls",
        "total AS runs",
    )
    return _merge_partnership_segments(
        _merge_partnership_segments(balls, "part")
    ).withColumnRenamed("step", "partnership_no")


def innings_scoreboard(deliveries: DataFrame) -> DataFrame:
    """Return the current totals and latest ball of each innings. Duplicate rows count once."""
    ball_sort_key = F.struct(
        "over_no", "ball_no", F.bitwise_not("delivery_id"), "team_name", "batter"
    )
    totals = (
        keep_first_occurrences(deliveries)
        .groupBy(*INNINGS_KEY)
        .agg(
            F.count_if(is_ball()).alias("balls"),
            sum_or_zero("total", is_ball()).alias("score"),
            F.count_if(is_wicket()).alias("wickets"),
            F.max(ball_sort_key).alias("latest"),
        )
    )
    return totals.selectExpr(
        *INNINGS_KEY,
        "latest.team_name",
        "balls",
        "score",
        "wickets",
        "latest.over_no AS last_over",
        "latest.ball_no AS last_ball",
        "latest.batter AS last_batter",
    )
