"""Profiling reports for maintaining the venue cleaning rules."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.joins import lookup_join, with_group_totals
from scorebook.operators.similarity import edit_distance_self_join
from scorebook.plans.matches import clean_venues
from scorebook.sources.scratch import truncate_lineage

MAX_ALIAS_EDIT_DISTANCE = 2


def _clean_spellings(headers: DataFrame, rules: DataFrame) -> DataFrame:
    spellings = headers.groupBy("venue", "city").agg(F.count("*").alias("matches"))
    with_raw_values = spellings.selectExpr(
        "venue AS raw_venue", "city AS raw_city", "matches", "venue", "city"
    )
    return clean_venues(with_raw_values, rules)


def profile_spellings(headers: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each raw (venue, city) pair with its cleaned form and the number of spellings that map to it."""
    spellings = _clean_spellings(headers, rules).withColumn(
        "changed",
        F.expr("venue IS DISTINCT FROM raw_venue OR city IS DISTINCT FROM raw_city"),
    )
    return with_group_totals(
        spellings,
        ["venue", "city"],
        ["raw_venue", "raw_city"],
        sums={"spellings": F.lit(1)},
    )


def find_alias_candidates(
    headers: DataFrame, rules: DataFrame, max_distance: int = MAX_ALIAS_EDIT_DISTANCE
) -> DataFrame:
    """Find cleaned venue pairs in the same city within ``max_distance`` edits, ignoring case and punctuation."""
    normalized_name = F.regexp_replace(
        F.translate("venue", ascii_uppercase, ascii_lowercase), "[^a-z0-9]", ""
    )
    cleaned = _clean_spellings(headers, rules).dropna(subset=["venue", "city"])
    match_counts = cleaned.groupBy("venue", "city").agg(
        F.sum("matches").alias("matches")
    )
    normalized = match_counts.select(
        "city", normalized_name, F.struct("venue", "matches")
    ).toDF("block", "text", "ground")
    venues = truncate_lineage(normalized.filter("text <> ''"))

    name_counts = venues.groupBy("block", "text").count()
    exact_pairs = name_counts.filter("count > 1").selectExpr(
        "block", "text AS text_a", "text AS text_b", "0L AS distance"
    )
    pairs = edit_distance_self_join(
        name_counts.drop("count"), max_distance
    ).unionByName(exact_pairs)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, venues, {"block": "block", f"text_{side}": "text"}, {side: "ground"}
        )
    return pairs.filter("distance > 0 OR a < b").selectExpr(
        "block AS city",
        "least(a, b).venue AS venue_a",
        "greatest(a, b).venue AS venue_b",
        "distance",
        "least(a, b).matches AS matches_a",
        "greatest(a, b).matches AS matches_b",
    )
