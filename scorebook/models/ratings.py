"""Team ratings: Bradley-Terry strengths fitted on all results, and match-by-match Elo ratings."""

from __future__ import annotations

from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.teams import explode_team_appearances
from scorebook.functions.cricket import has_two_teams, is_match_team
from scorebook.operators.graphs import MessagePassingGraph, iterate
from scorebook.operators.joins import with_group_totals
from scorebook.operators.numbering import max_or_zero, with_row_number
from scorebook.operators.ranking import first_per_group
from scorebook.operators.reshape import stack, union_all
from scorebook.operators.updates import update_from
from scorebook.sources.literals import create_literal_df
from scorebook.sources.scratch import truncate_lineage, interim_table

STRENGTH_ITERATIONS = 20

ELO_INITIAL_RATING = 1500.0
ELO_K_FACTOR = 20
ELO_SCALE = 400

# Maximum number of matches from one competition that a task holds in memory at a time.
MATCHES_PER_TASK = 1_000_000

_SIDES = ("first", "second")
_ELO_OUTPUT_COLUMNS = ("expected_first", "first_rating", "second_rating")
_RATING_STATE_COLUMNS = {
    "event_name": "string",
    "team": "string",
    "position": "bigint",
    "rating": "double",
}


def fit_team_strengths(
    headers: DataFrame, iterations: int = STRENGTH_ITERATIONS
) -> DataFrame:
    """Fit Bradley-Terry strengths, where a team of strength s beats one of strength t with probability s / (s + t).

    Uses the minorise-maximise (MM) algorithm (Hunter, 2004). As regularisation, every team gets one win
    and one loss against a virtual team of strength 1. This keeps the estimates for unbeaten and winless
    teams finite and puts disconnected components of the match graph on the same scale.
    """
    appearances = explode_team_appearances(headers.filter(is_match_team("winner")))
    # Each team's self-loop represents the virtual team and does not count as a match.
    edges = appearances.selectExpr(
        "team_name AS target",
        "stack(2, opponent, 1, is_win, team_name, 0, false) AS (source, played, won)",
    )
    graph = MessagePassingGraph(
        edges.groupBy("source", "target").agg(
            F.sum("played").alias("matches"), F.count_if("won").alias("wins")
        )
    )
    denominator_term = "if(source = target, 2 / (own + 1), matches / (own + strength))"
    aggregations = [
        F.sum("matches").alias("matches"),
        F.sum("wins").alias("wins"),
        F.expr(f"(sum(wins) + 1) / sum({denominator_term})").alias("strength"),
    ]

    def update_strengths(teams: DataFrame) -> DataFrame:
        return (
            graph.exchange(teams, "strength")
            .groupBy(F.col("target").alias("node"))
            .agg(*aggregations)
        )

    initial_strengths = graph.senders().withColumn("strength", F.lit(1.0))
    return iterate(initial_strengths, update_strengths, iterations).withColumnRenamed(
        "node", "team_name"
    )


def _compute_elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute Elo ratings per competition in match order, starting from the initial ratings in each row."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def rate_competition(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("match_date", "ascending"), ("match_number", "ascending")]
        )
        inputs = table.select(
            ["first_team", "second_team", "first_opening", "second_opening", "result"]
        )
        ratings, output_rows = {}, []
        for first, second, first_initial, second_initial, result in zip(
            *inputs.to_pydict().values(), strict=True
        ):
            first_rating = ratings.get(first, first_initial)
            second_rating = ratings.get(second, second_initial)
            expected = 1 / (1 + 10 ** ((second_rating - first_rating) / ELO_SCALE))
            delta = ELO_K_FACTOR * (result - expected)
            ratings[first], ratings[second] = (
                first_rating + delta,
                second_rating - delta,
            )
            output_rows.append((expected, ratings[first], ratings[second]))
        for name, values in zip(
            _ELO_OUTPUT_COLUMNS, zip(*output_rows, strict=True), strict=True
        ):
            table = table.append_column(name, pa.array(values))
        return table

    output_template = matches.withColumns(
        dict.fromkeys(_ELO_OUTPUT_COLUMNS, F.lit(None).cast("double"))
    )
    return matches.groupBy("event_name").applyInArrow(
        rate_competition, output_template.schema
    )


def _compute_elo_in_chunks(
    matches: DataFrame, chunk_size: int, num_chunks: int
) -> DataFrame:
    """Compute Elo ratings for long competitions in sequential chunks, carrying ratings forward in a state table."""
    numbered = with_row_number(
        matches, ["event_name", "match_date", "match_number"], "position"
    )
    with_offsets = with_group_totals(
        numbered, ["event_name"], ["position"], minimums={"opener": F.col("position")}
    )
    chunked = interim_table(
        with_offsets.withColumn("leg", F.expr(f"(position - opener) DIV {chunk_size}")),
        "leg",
    )

    state = create_literal_df(matches.sparkSession, _RATING_STATE_COLUMNS)
    results = []
    for chunk_index in range(num_chunks):
        chunk = chunked.filter(F.col("leg") == chunk_index)
        for side in _SIDES:
            join_keys = {"event_name": "event_name", f"{side}_team": "team"}
            chunk = update_from(chunk, state, join_keys, f"{side}_opening", "rating")
        rated = truncate_lineage(_compute_elo_ratings(chunk))
        side_columns = (
            {"team": F.col(f"{side}_team"), "rating": F.col(f"{side}_rating")}
            for side in _SIDES
        )
        all_ratings = state.unionByName(
            rated.select("event_name", "position", stack(*side_columns))
        )
        state = truncate_lineage(
            first_per_group(all_ratings, ["event_name", "team"], [F.desc("position")])
        )
        results.append(rated)
    return union_all(results)


def compute_elo_history(
    headers: DataFrame, matches_per_task: int = MATCHES_PER_TASK
) -> DataFrame:
    """Return both teams' Elo ratings after every decided or tied match. Ratings are separate per competition.

    A match depends on all earlier ones in its competition, so competitions run in parallel but each runs
    sequentially. A competition with more than ``matches_per_task`` matches is processed in chunks of that size.
    """
    is_eligible = has_two_teams() & (
        is_match_team("winner") | (F.col("matach_result") == "Tie")
    )
    matches = (
        headers.dropna(subset=["event_name", "match_date"])
        .filter(is_eligible)
        .selectExpr(
            "event_name",
            "match_date",
            "match_number",
            "first_team",
            "second_team",
            "CASE winner WHEN first_team THEN 1D WHEN second_team THEN 0D ELSE 0.5D END AS result",
        )
        .withColumns({f"{side}_opening": F.lit(ELO_INITIAL_RATING) for side in _SIDES})
    )
    num_chunks = ceil(
        max_or_zero(matches.groupBy("event_name").count(), "count") / matches_per_task
    )
    rated = (
        _compute_elo_ratings(matches)
        if num_chunks <= 1
        else _compute_elo_in_chunks(matches, matches_per_task, num_chunks)
    )
    return rated.select("match_number", "event_name", *_ELO_OUTPUT_COLUMNS)
