"""Team standings and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.cricket import (
    BALLS_PER_OVER,
    has_two_teams,
    is_ball,
    is_wide_or_no_ball,
    is_wicket,
    is_distinct_extra_row,
)
from scorebook.functions.dates import truncate_to_week
from scorebook.functions.numbers import ratio, sum_or_zero
from scorebook.operators.history import with_history
from scorebook.operators.joins import lookup_join
from scorebook.operators.ranking import with_rank
from scorebook.operators.reshape import stack
from scorebook.plans.matches import FINAL, find_playoff_matches

WIN_POINTS = 2
UNDECIDED_POINTS = 1

# Exclusive upper bound of each phase, as a zero-based over number.
POWERPLAY_END_OVER = 6
MIDDLE_PHASE_END_OVER = 15

EXTRA_TYPES = ("wides", "noballs", "byes", "legbyes")


def explode_team_appearances(matches: DataFrame) -> DataFrame:
    """Explode each match between two distinct teams into one row per ``team_name``, with its ``opponent``."""
    first_team = F.col("first_team")
    second_team = F.col("second_team")
    team_rows = stack(
        {"team_name": first_team, "opponent": second_team},
        {"team_name": second_team, "opponent": first_team},
    )
    return (
        matches.filter(has_two_teams())
        .select("*", team_rows)
        .withColumn("is_win", F.expr("winner <=> team_name"))
    )


def _compute_standings(league_matches: DataFrame, season_keys: list[str]) -> DataFrame:
    records = (
        explode_team_appearances(league_matches)
        .groupBy(*season_keys, "team_name")
        .agg(
            F.count("*").alias("played"),
            F.count_if("is_win").alias("won"),
            F.count_if(F.col("winner") == F.col("opponent")).alias("lost"),
        )
    )
    points = F.expr(f"won * {WIN_POINTS} + (played - won - lost) * {UNDECIDED_POINTS}")
    return with_rank(records.withColumn("points", points), season_keys, "points")


def _compute_run_rates(
    league_matches: DataFrame, deliveries: DataFrame, season_keys: list[str]
) -> DataFrame:
    regular_deliveries = deliveries.filter(
        F.col("innings_no").isin(1, 2) & is_distinct_extra_row()
    )
    batting_totals = regular_deliveries.groupBy("match_id", "team_name").agg(
        sum_or_zero("total", is_ball()).alias("runs"),
        (F.count_if(is_ball()) - F.count_if(is_wide_or_no_ball())).alias("balls"),
    )
    lookup_cols = {"batting": "team_name", "runs": "runs", "balls": "balls"}
    innings = explode_team_appearances(
        lookup_join(
            league_matches, batting_totals, {"match_number": "match_id"}, lookup_cols
        )
    )
    team_col_by_suffix = {"for": "team_name", "against": "opponent"}
    totals = innings.groupBy(*season_keys, "team_name").agg(
        *(
            sum_or_zero(measure, F.col("batting") == F.col(team_col)).alias(
                f"{measure}_{suffix}"
            )
            for suffix, team_col in team_col_by_suffix.items()
            for measure in ("runs", "balls")
        )
    )
    run_rates = (
        ratio(f"runs_{suffix}", f"balls_{suffix}", per=BALLS_PER_OVER).alias(
            f"run_rate_{suffix}"
        )
        for suffix in team_col_by_suffix
    )
    return totals.select(*season_keys, "team_name", *run_rates)


def build_league_tables(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build standings per competition and season from league matches. Run rates exclude tie-breaker innings."""
    season_keys = ["event_name", "season"]
    league_matches = headers.dropna(subset=[*season_keys, "season_match_number"])
    return _compute_standings(league_matches, season_keys).join(
        _compute_run_rates(league_matches, deliveries, season_keys),
        [*season_keys, "team_name"],
        "left",
    )


def find_champions(headers: DataFrame) -> DataFrame:
    """Return the final of each competition and season. Champion and runner-up are null if neither team won."""
    finals = find_playoff_matches(headers).filter(F.col("play_offs") == FINAL)
    return finals.selectExpr(
        "event_name",
        "season",
        "match_number",
        "match_date",
        "CASE WHEN winner IN (first_team, second_team) THEN winner END AS champion",
        "CASE winner WHEN first_team THEN second_team WHEN second_team THEN first_team END AS runner_up",
    )


def compute_head_to_head(headers: DataFrame) -> DataFrame:
    """Compute the all-time record and latest match for each pair of teams that have played each other."""
    pair_cols = F.least("first_team", "second_team").alias("team_a"), F.greatest(
        "first_team", "second_team"
    ).alias("team_b")
    matchups = headers.filter(has_two_teams()).select("*", *pair_cols)
    records = matchups.groupBy("team_a", "team_b").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("winner") == F.col("team_a")).alias("wins_a"),
        F.count_if(F.col("winner") == F.col("team_b")).alias("wins_b"),
        F.max(F.struct("match_date", "match_number", "winner")).alias("latest"),
    )
    return records.selectExpr(
        "* EXCEPT (latest)",
        "matches - wins_a - wins_b AS undecided",
        "latest.match_number AS last_match_number",
        "latest.winner AS last_winner",
    )


def compute_win_streaks(headers: DataFrame) -> DataFrame:
    """Compute each team's longest and current win streaks. Ties for longest go to the earliest streak."""
    results = explode_team_appearances(headers.filter("match_date IS NOT NULL"))
    # Gaps and islands: a streak and the match that ends it share the same count of prior non-wins ("setbacks").
    results_with_history = with_history(
        results.select("team_name", "match_date", "match_number", "is_win"),
        keys=["team_name"],
        order=["match_date", "match_number"],
        period=truncate_to_week("match_date"),
        totals={"setbacks": (~F.col("is_win")).cast("bigint")},
    )
    win_date = F.when(F.col("is_win"), F.col("match_date"))
    streaks = results_with_history.groupBy("team_name", "setbacks").agg(
        F.count("*").alias("matches"),
        F.count_if("is_win").alias("wins"),
        F.min(win_date).alias("streak_start"),
        F.max(win_date).alias("streak_end"),
    )
    streak_sort_key = F.struct("wins", -F.col("setbacks"))
    return streaks.groupBy("team_name").agg(
        F.sum("matches").alias("matches"),
        F.max("wins").alias("longest_streak"),
        *(
            F.max_by(name, streak_sort_key).alias(name)
            for name in ("streak_start", "streak_end")
        ),
        sum_or_zero("wins", where=F.col("wins") == F.col("matches")).alias(
            "current_streak"
        ),
    )


def rollup_scoring_by_phase(deliveries: DataFrame) -> DataFrame:
    """Roll up scoring by team, year and innings phase. ``depth`` is the number of grouping columns for the row."""
    over_no = F.col("over_no")
    phase = (
        F.when(over_no < POWERPLAY_END_OVER, "powerplay")
        .when(over_no < MIDDLE_PHASE_END_OVER, "middle")
        .otherwise("death")
    )
    extra_category = F.when(
        F.col("extra_type").isin(*EXTRA_TYPES), F.col("extra_type")
    ).otherwise("other_extras")
    measures = {
        "balls": F.count_if(is_ball()),
        "runs": sum_or_zero("runs", is_ball()),
        "wickets": F.count_if(is_wicket()),
        **{
            name: sum_or_zero(
                "extra_runs", is_distinct_extra_row() & (extra_category == name)
            )
            for name in (*EXTRA_TYPES, "other_extras")
        },
    }
    dimensions = ["team_name", "season", "phase"]
    # Pre-aggregate at the finest grain so the rollup does not expand every delivery into four rows.
    phase_totals = deliveries.withColumn("phase", phase).groupBy(*dimensions)
    phase_totals = phase_totals.agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    depth = (len(dimensions) - F.bit_count(F.grouping_id())).cast("bigint")
    totals = phase_totals.rollup(*dimensions).agg(
        depth.alias("depth"), *(F.sum(name).alias(name) for name in measures)
    )
    return totals.select("depth", *dimensions, *measures)
