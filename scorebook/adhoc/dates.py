"""Ad hoc queries on match dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.dates import is_weekend, iso_weekday
from scorebook.plans.dimensions import calendar
from scorebook.sources.inputs import Inputs


def _count_matches_by(spark: SparkSession, data_dir: str, **keys: Column) -> DataFrame:
    grouped = (
        Inputs(spark, data_dir)
        .headers()
        .groupBy(*(key.alias(name) for name, key in keys.items()))
    )
    return grouped.agg(F.count("*").alias("matches"))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest match dates."""
    headers = Inputs(spark, data_dir).headers()
    return headers.select(
        F.min("match_date").alias("first_day"), F.max("match_date").alias("last_day")
    )


def days_without_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates between the first and last match on which no match started."""
    headers = Inputs(spark, data_dir).headers()
    return (
        calendar(headers)
        .select("full_dt")
        .subtract(headers.select("match_date").distinct())
    )


def matches_by_season_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per season label, including the year used as the season in player records."""
    return _count_matches_by(
        spark, data_dir, year=F.substring("season", 1, 4), season=F.col("season")
    )


def matches_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by year, quarter and month."""
    date_parts = {"year": F.year, "quarter": F.quarter, "month": F.month}
    return _count_matches_by(
        spark,
        data_dir,
        **{name: fn("match_date").cast("bigint") for name, fn in date_parts.items()},
    )


def matches_by_day_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by day of year to show when seasons run."""
    return _count_matches_by(
        spark, data_dir, day_of_year=F.dayofyear("match_date").cast("bigint")
    )


def formats_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by match type and ISO weekday (Monday = 1)."""
    weekday = iso_weekday("match_date").cast("bigint")
    return _count_matches_by(
        spark, data_dir, match_type=F.col("match_type"), weekday=weekday
    )


def matches_by_day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by day name, with a weekend flag."""
    return _count_matches_by(
        spark,
        data_dir,
        day_name=F.dayname("match_date"),
        isweekend=is_weekend("match_date"),
    )


def overdue_uploads(
    spark: SparkSession, data_dir: str, days_allowed: int = 1
) -> DataFrame:
    """List matches whose file arrived more than ``days_allowed`` days after the match date."""
    matches = (
        Inputs(spark, data_dir)
        .headers()
        .withColumn("due", F.date_add("match_date", days_allowed))
    )
    return matches.filter(F.to_date("stg_modified_ts") > F.col("due")).select(
        "match_number", "due", "stg_modified_ts"
    )
