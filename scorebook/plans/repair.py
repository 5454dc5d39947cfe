"""Deduplicate deliveries that were inserted more than once, keeping the earliest row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.cricket import DELIVERY_KEY, INNINGS_KEY
from scorebook.operators.joins import fits_in_broadcast
from scorebook.operators.ranking import first_per_group
from scorebook.schemas.inputs import MATCH_DELIVERIES
from scorebook.schemas.spec import TableSpec
from scorebook.sources.scratch import truncate_lineage, interim_table
from scorebook.sources.tables import Table

DELIVERIES_BY_SEASON = TableSpec(
    "clean", "deliveries_by_season", MATCH_DELIVERIES.columns, key="delivery_id"
)

_SEASON_KEY = ["season", *DELIVERY_KEY]

_OVERS_PER_WORD = 5
_BITS_PER_OVER = 12


def _find_candidate_matches(deliveries: DataFrame) -> DataFrame:
    """Return the ids of matches that may contain duplicates, shuffling only about one row in twenty.

    Each ball in a bucket of consecutive overs sets one bit of a bitmap, and a bucket with fewer set
    bits than rows is flagged. Distinct balls collide only in an unusually long over, which causes a
    harmless false positive.
    """
    bit_index = f"pmod(over_no, {_OVERS_PER_WORD}) * {_BITS_PER_OVER} + pmod(ball_no, {_BITS_PER_OVER})"
    buckets = deliveries.groupBy(
        *INNINGS_KEY, "extra_no", "wicket_no", F.expr(f"over_no DIV {_OVERS_PER_WORD}")
    )
    flagged = buckets.agg(
        F.expr(f"bit_count(bit_or(shiftleft(1L, int({bit_index})))) < count(*)").alias(
            "is_suspect"
        )
    )
    return truncate_lineage(flagged.filter("is_suspect").select("match_id").distinct())


def _split_by_candidate_matches(
    deliveries: DataFrame, candidate_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into (unique, candidate) rows. If the ids are too large to broadcast, all are candidates."""
    if not fits_in_broadcast(candidate_ids):
        return deliveries.filter("false"), deliveries
    candidate_ids = F.broadcast(candidate_ids)
    return deliveries.join(candidate_ids, "match_id", "left_anti"), deliveries.join(
        candidate_ids, "match_id", "left_semi"
    )


def find_duplicate_candidates(deliveries: DataFrame) -> DataFrame:
    """Return a subset of the deliveries, usually small, that includes every row with a duplicate key."""
    return _split_by_candidate_matches(deliveries, _find_candidate_matches(deliveries))[
        1
    ]


def keep_first_occurrences(deliveries: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``delivery_id`` for each combination of ball, extra and wicket."""
    return first_per_group(deliveries, DELIVERY_KEY, ["delivery_id"])


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate a full table like :func:`keep_first_occurrences`.

    Duplicates are rare, so only candidate matches are shuffled.
    """
    unique_rows, candidate_rows = _split_by_candidate_matches(
        deliveries, _find_candidate_matches(deliveries)
    )
    return unique_rows.unionByName(keep_first_occurrences(candidate_rows))


def _drop_duplicates_for_keys(
    deliveries: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Keep only the ``first_id`` row for each of the ``duplicate_keys``. Unaffected matches are not shuffled."""
    is_first = "first_id IS NULL OR first_id = delivery_id"
    if fits_in_broadcast(duplicate_keys):
        return (
            deliveries.join(F.broadcast(duplicate_keys), _SEASON_KEY, "left")
            .filter(is_first)
            .select(deliveries.columns)
        )
    unique_rows, candidate_rows = _split_by_candidate_matches(
        deliveries, duplicate_keys.select("match_id").distinct()
    )
    return unique_rows.unionByName(
        candidate_rows.join(duplicate_keys, _SEASON_KEY, "left")
        .filter(is_first)
        .select(deliveries.columns)
    )


def deduplicate_table(table: Table) -> list[int]:
    """Deduplicate a delivery table partitioned by season and return the seasons that were rewritten.

    Duplicate detection reads only key columns, and partitions without duplicates are not rewritten.
    """
    candidate_rows = find_duplicate_candidates(table.read())
    key_counts = candidate_rows.groupBy(*_SEASON_KEY).agg(
        F.min("delivery_id").alias("first_id"), F.count("*").alias("copies")
    )
    duplicate_keys = interim_table(key_counts.filter("copies > 1"))
    seasons = sorted(
        season for (season,) in duplicate_keys.select("season").distinct().collect()
    )
    if seasons:
        table.replace_partitions(
            _drop_duplicates_for_keys(table.read(map(str, seasons)), duplicate_keys),
            "season",
        )
    return seasons
