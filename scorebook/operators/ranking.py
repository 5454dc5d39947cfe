"""Ranking within groups.

Filtering on a rank immediately after computing it lets Spark apply the limit in each task before the
shuffle, so groups can be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the rows ranked up to ``n`` in each group, with the rank in ``rank_column``. Ties share a rank."""
    ranked_df = df.withColumn(
        rank_column, F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_column) <= n).withColumn(
        rank_column, F.col(rank_column).cast("bigint")
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return exactly one row per group: the first according to ``order_by``."""
    numbered_df = df.withColumn(
        "_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered_df.filter("_place = 1").drop("_place")


def with_rank(df: DataFrame, keys: Sequence[str], score_column: str) -> DataFrame:
    """Add each row's rank in its group by descending score as ``place``. Keys and scores must not be null.

    Ties share a rank. Only distinct scores are sorted, which suits large groups with low-cardinality scores.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(score_column))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank = F.sum("count").over(window) - F.col("count") + 1
    ranks_df = (
        df.groupBy(*keys, score_column)
        .count()
        .select(*keys, score_column, rank.alias("place"))
    )
    return df.join(ranks_df, [*keys, score_column]).select(*df.columns, "place")
