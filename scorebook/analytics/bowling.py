"""Bowling and fielding statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.cricket import (
    BALLS_PER_OVER,
    OVER_KEY,
    is_ball,
    is_bowler_wicket,
    is_wide_or_no_ball,
    is_wicket,
)
from scorebook.functions.numbers import ratio, sum_or_zero

# Output column -> dismissal type, for the types that are counted separately.
FIELDING_DISMISSAL_TYPES = {
    "catches": "caught",
    "stumpings": "stumped",
    "run_outs": "run out",
}


def compute_season_bowling_stats(deliveries: DataFrame) -> DataFrame:
    """Compute statistics per bowler and year. Runs conceded include wides and no-balls but no other extras."""
    over_stats = deliveries.groupBy("season", "bowler", *OVER_KEY).agg(
        (F.count_if(is_ball()) - F.count_if(is_wide_or_no_ball())).alias("legal_balls"),
        (
            sum_or_zero("runs", is_ball())
            + sum_or_zero("extra_runs", is_wide_or_no_ball())
        ).alias("runs_conceded"),
        F.count_if(is_bowler_wicket()).alias("wickets"),
    )
    season_stats = over_stats.groupBy("season", "bowler").agg(
        *(
            F.sum(name).alias(name)
            for name in ("legal_balls", "runs_conceded", "wickets")
        ),
        F.count_if(
            (F.col("legal_balls") >= BALLS_PER_OVER) & (F.col("runs_conceded") == 0)
        ).alias("maidens"),
    )
    return season_stats.withColumn(
        "economy", ratio("runs_conceded", "legal_balls", per=BALLS_PER_OVER)
    )


def compute_fielding_stats(deliveries: DataFrame) -> DataFrame:
    """Count dismissal credits per fielder and year. Fielder names are deduplicated within each dismissal."""
    fielder_names = F.array_distinct(F.array_compact("player_out_fielders"))
    dismissals = deliveries.filter(is_wicket()).select(
        "season", "player_out_kind", fielder_names.alias("names")
    )
    fielder_credits = dismissals.withColumn("fielder", F.explode("names"))
    dismissal_type = F.col("player_out_kind")
    return fielder_credits.groupBy("season", "fielder").agg(
        *(
            F.count_if(dismissal_type == value).alias(name)
            for name, value in FIELDING_DISMISSAL_TYPES.items()
        ),
        (
            F.count("*")
            - F.count_if(dismissal_type.isin(*FIELDING_DISMISSAL_TYPES.values()))
        ).alias("other_credits"),
        F.count_if(F.size("names") > 1).alias("shared_credits"),
    )
