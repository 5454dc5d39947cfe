"""Detect rows that are well-formed but implausible under the rules of cricket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.labels import collect_matching_labels
from scorebook.functions.lists import sum_array
from scorebook.operators.joins import lookup_join, with_group_totals
from scorebook.plans.documents import explode_balls
from scorebook.schemas.documents import VERSION_KEY

# A standard match has eleven players and twenty six-ball overs per side.
EXPECTED_PLAYERS = 22
EXPECTED_DELIVERIES = 240


def _count_deliveries_per_match(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("match_id").agg(F.count("*").alias("delivery_rows"))


def compute_match_size_deviations(
    headers: DataFrame, players: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compute the deviation from the expected player and delivery counts for every match in any input table."""
    player_counts = players.groupBy(F.col("match_number").alias("match_id")).agg(
        F.count("*").alias("player_rows"),
        F.count_distinct("team", "player_name").alias("distinct_players"),
    )
    return (
        headers.selectExpr("match_number AS match_id", "true AS has_header")
        .join(player_counts, "match_id", "full")
        .join(_count_deliveries_per_match(deliveries), "match_id", "full")
        .fillna(
            {
                "has_header": False,
                "player_rows": 0,
                "distinct_players": 0,
                "delivery_rows": 0,
            }
        )
        .withColumn("player_gap", F.col("player_rows") - EXPECTED_PLAYERS)
        .withColumn("delivery_gap", F.col("delivery_rows") - EXPECTED_DELIVERIES)
    )


def find_invalid_balls(documents: DataFrame) -> DataFrame:
    """Return the position of each ball with missing or inconsistent runs, or whose dismissed player was not batting.

    Deduplication runs after validation, so only the few violations are shuffled.
    """
    batter_runs, extras, total = (
        F.col(f"ball.runs.{name}") for name in ("batter", "extras", "total")
    )

    def is_not_batting(name: Column) -> Column:
        return (
            name.isNotNull()
            & ~name.eqNullSafe(F.col("ball.batter"))
            & ~name.eqNullSafe(F.col("ball.non_striker"))
        )

    checks = {
        "missing_runs": batter_runs.isNull() | extras.isNull() | total.isNull(),
        "total_mismatch": total != batter_runs + extras,
        "extras_mismatch": extras != sum_array(F.map_values("ball.extras")),
        "stranger_out": F.exists("ball.wickets.player_out", is_not_batting),
    }
    problem = F.explode(collect_matching_labels(checks)).alias("problem")
    return (
        explode_balls(documents)
        .select(*VERSION_KEY, "innings_no", "over_pos", "ball_no", problem)
        .distinct()
    )


def find_ambiguous_players(players: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find player names listed by multiple teams in a season, and count the delivery rows that would fan out."""
    key = ["season", "player_name"]
    roles = ("batter", "bowler", "non_striker")
    by_player = players.select(*key, "team").distinct().groupBy(*key)
    player_teams = by_player.agg(
        F.count("*").alias("team_count"),
        F.array_join(F.sort_array(F.collect_list("team")), "|").alias("teams"),
    )
    player_deliveries = deliveries.withColumn(
        "player_name", F.explode(F.array_distinct(F.array(*roles)))
    )
    counts = player_deliveries.groupBy(*key).agg(
        *(
            F.count_if(F.col(role) == F.col("player_name")).alias(f"rows_as_{role}")
            for role in roles
        ),
        F.count("*").alias("affected_rows"),
    )
    return player_teams.filter("team_count > 1").join(counts, key, "left").fillna(0)


def find_duplicate_matches(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find duplicates of an earlier match with the same event, date, season match number and pair of teams."""
    keyed_df = headers.dropna(
        subset=["match_date", "first_team", "second_team"]
    ).withColumns(
        {
            "team_a": F.least("first_team", "second_team"),
            "team_b": F.greatest("first_team", "second_team"),
        }
    )
    fixtures = with_group_totals(
        keyed_df,
        keys=["event_name", "match_date", "season_match_number", "team_a", "team_b"],
        spread_by=["match_number"],
        sums={"copies": F.lit(1)},
        minimums={"kept": F.struct("match_number", "stg_file_hashkey")},
    )
    duplicates = fixtures.filter(
        "copies > 1 AND match_number <> kept.match_number"
    ).selectExpr(
        "match_number",
        "kept.match_number AS kept_match_number",
        "copies",
        "stg_file_hashkey = kept.stg_file_hashkey AS same_content",
    )
    delivery_counts = _count_deliveries_per_match(deliveries)
    return lookup_join(
        duplicates,
        delivery_counts,
        {"match_number": "match_id"},
        {"delivery_rows": "delivery_rows"},
        "left",
    ).fillna(0)
