"""Validate declared match results against scores computed from deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.cricket import is_match_team, is_ball
from scorebook.functions.numbers import sum_or_zero
from scorebook.plans.documents import RESULT_DECLARED, RESULT_LABELS
from scorebook.plans.repair import deduplicate_deliveries
from scorebook.schemas.star import SIDES

# Each side bats twice in this match type. In all other types, innings after the second are tiebreakers.
MULTI_DAY_MATCH_TYPE = "MDM"


def audit_match_results(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each match with both scores, the higher-scoring team (``leader``) and a ``verdict`` on its declared result.

    Deliveries are pre-aggregated to a few rows per match before the join with the headers.
    """
    balls = deduplicate_deliveries(deliveries.filter(is_ball())).withColumn(
        "is_late", F.col("innings_no") > 2
    )
    by_side = balls.groupBy(
        F.col("match_id").alias("match_number"), "team_name", "is_late"
    )
    totals = by_side.agg(sum_or_zero("total").alias("score"))
    is_regular_innings = ~F.col("is_late") | (
        F.col("match_type") == MULTI_DAY_MATCH_TYPE
    )
    score_aggs = (
        F.sum(
            F.when(
                is_regular_innings & (F.col("team_name") == F.col(team)), F.col("score")
            )
        ).alias(f"score_{side}")
        for side, team in SIDES.items()
    )
    result_columns = ["match_number", "matach_result", "winner"]
    scores_df = (
        headers.join(totals, "match_number", "left")
        .groupBy(*result_columns, *SIDES.values())
        .agg(*score_aggs)
    )

    is_won, is_tie = (
        F.col("matach_result").eqNullSafe(result)
        for result in (RESULT_DECLARED, RESULT_LABELS["tie"])
    )
    leader = F.expr(
        "CASE WHEN score_a > score_b THEN first_team WHEN score_b > score_a THEN second_team END"
    )
    verdict = (
        F.when(~is_won & ~is_tie, "undecided")
        .when(is_won & ~is_match_team("winner").eqNullSafe(True), "unknown_winner")
        .when(F.isnull("score_a") | F.isnull("score_b"), "missing_scores")
        .when(
            is_tie & F.expr("score_a = score_b") | is_won & (F.col("winner") == leader),
            "agrees",
        )
        .otherwise("differs")
    )
    return scores_df.select(
        *result_columns,
        "score_a",
        "score_b",
        leader.alias("leader"),
        verdict.alias("verdict"),
    )
