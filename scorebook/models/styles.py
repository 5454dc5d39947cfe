"""K-means clustering of batters by scoring style."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.cricket import is_ball, is_four, is_six
from scorebook.sources.scratch import truncate_lineage

NUM_STYLES = 4
MIN_BALLS = 60
SEED = 7


def _standardise_columns(df: DataFrame, columns: list[str]) -> list[Column]:
    """Return the columns scaled to mean 0 and variance 1, omitting constant ones."""
    stats = df.select(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in columns
        )
    )
    column_stats = zip(columns, stats.first(), strict=True)
    return [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in column_stats
        if has_variance
    ]


def cluster_batting_styles(
    deliveries: DataFrame, num_clusters: int = NUM_STYLES, min_balls: int = MIN_BALLS
) -> DataFrame:
    """Return the dot ball, four and six shares and k-means ``cluster_id`` of batters with at least ``min_balls``.

    Features are standardised so that rare sixes carry as much weight as common dot balls.
    """
    outcomes = {
        "dot_share": F.expr("coalesce(runs, 0) = 0"),
        "four_share": is_four(),
        "six_share": is_six(),
    }
    shares = (
        (F.count_if(outcome) / F.count("*")).alias(name)
        for name, outcome in outcomes.items()
    )
    batters = (
        deliveries.filter(is_ball())
        .groupBy("batter")
        .agg(F.count("*").alias("balls"), *shares)
    )
    batters = truncate_lineage(batters.filter(F.col("balls") >= min_balls))

    feature_columns = _standardise_columns(batters, list(outcomes))
    if not feature_columns:
        return batters.withColumn("cluster_id", F.lit(0).cast("bigint"))
    features_df = batters.withColumn(
        "features", array_to_vector(F.array(*feature_columns))
    )
    clustered = (
        KMeans(k=num_clusters, seed=SEED).fit(features_df).transform(features_df)
    )
    return clustered.select(
        *batters.columns, F.col("prediction").cast("bigint").alias("cluster_id")
    )
