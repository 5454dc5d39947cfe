"""Approximate aggregations over large numbers of players or innings, where a bounded error is acceptable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.batting import aggregate_batter_scores
from scorebook.functions.cricket import INNINGS_KEY, is_ball
from scorebook.functions.numbers import sum_or_zero
from scorebook.operators.joins import lookup_join
from scorebook.schemas.spec import TableSpec, bigints

# 2^14 registers give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
DISTINCT_COUNT_COLUMNS = {
    "batters": ("batter",),
    "bowlers": ("bowler",),
    "pairs": ("batter", "bowler"),
}
SEASON_SKETCHES = TableSpec(
    "summaries",
    "season_player_sketches",
    {
        **bigints("season", "delivery_rows"),
        **dict.fromkeys(DISTINCT_COUNT_COLUMNS, "binary"),
    },
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the number of scores divided by this value.
QUANTILE_ACCURACY = 2000

MIN_FREQUENT_SHARE = 0.0015


def build_season_sketches(deliveries: DataFrame) -> DataFrame:
    """Build yearly HyperLogLog sketches of batters, bowlers and batter-bowler pairs, mergeable across any years."""
    # Hash the names first because the sketch accepts a single column and ignores empty strings.
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*columns), HLL_LG_CONFIG_K).alias(name)
        for name, columns in DISTINCT_COUNT_COLUMNS.items()
    )
    return deliveries.groupBy("season").agg(
        F.count("*").alias("delivery_rows"), *sketches
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per year, plus a row with scope ``all`` for the union of the sketches."""
    by_year = sketches.select(
        F.col("season").cast("string").alias("scope"),
        "delivery_rows",
        *DISTINCT_COUNT_COLUMNS,
    )
    overall = sketches.select(
        F.lit("all"),
        sum_or_zero("delivery_rows"),
        *(F.hll_union_agg(name) for name in DISTINCT_COUNT_COLUMNS),
    )
    return by_year.union(overall).withColumns(
        {name: F.hll_sketch_estimate(name) for name in DISTINCT_COUNT_COLUMNS}
    )


def estimate_score_quantiles(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of batters' innings scores by match type and season."""
    group_columns = {"match_type": "match_type", "season": "season"}
    scores = lookup_join(
        aggregate_batter_scores(deliveries, *INNINGS_KEY),
        headers,
        {"match_id": "match_number"},
        group_columns,
    )
    quantiles = F.percentile_approx("runs", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return scores.groupBy(*group_columns).agg(
        F.count("*").alias("scores"),
        F.max("runs").alias("max_score"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_frequent_batters(
    deliveries: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return the batters who faced at least ``min_share`` of all balls.

    The counts are exact. Each task shuffles one partial count per batter, which is no more data than
    a frequent-items sketch, and unlike sketches the counts need not be merged in a single partition.
    """
    counts = (
        deliveries.filter(is_ball())
        .groupBy("batter")
        .agg(F.count("*").alias("balls_estimate"))
    )
    counts_with_total = counts.withColumn(
        "total_balls", counts.select(F.sum("balls_estimate")).scalar()
    )
    return counts_with_total.filter(
        F.col("balls_estimate") >= F.col("total_balls") * min_share
    )
