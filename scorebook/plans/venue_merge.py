"""Apply venue cleaning rules to an existing star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.joins import with_group_totals
from scorebook.operators.updates import update_from
from scorebook.plans.dimensions import with_id_high_water_mark
from scorebook.plans.matches import clean_venues
from scorebook.schemas.layers import CLEAN_MATCHES
from scorebook.schemas.spec import TableSpec, bigints
from scorebook.schemas.star import MATCH_FACT, VENUE_DIM
from scorebook.sources.scratch import interim_table
from scorebook.sources.tables import Table, Warehouse

RETIRED_VENUES = TableSpec(
    "audit", "retired_venues", bigints("retired_id", "venue_id"), key="retired_id"
)


def merge_venues(rules: DataFrame, warehouse: Warehouse) -> None:
    """Normalize stored venue names and merge the resulting duplicates into the venue with the lowest ID.

    Only fact files containing a retired ID are rewritten. The dimension is updated last, so facts
    never reference a missing member and an interrupted merge is safe to rerun.
    """
    venue_table, fact_table, id_map = map(
        warehouse.table, (VENUE_DIM, MATCH_FACT, RETIRED_VENUES)
    )
    existing_df = venue_table.read().withColumnRenamed("venue_name", "venue")
    cleaned_df = clean_venues(
        existing_df.withColumn("written", F.struct("venue", "city")), rules
    )
    with_survivor = with_group_totals(
        cleaned_df,
        ["venue", "city"],
        ["venue_id"],
        minimums={"survivor": F.col("venue_id")},
    )
    members = interim_table(with_survivor.withColumnRenamed("venue", "venue_name"))
    retired_df = members.filter("venue_id <> survivor").select("venue_id", "survivor")

    def remap_venue_ids(df: DataFrame) -> DataFrame:
        return update_from(
            df, retired_df, {"venue_id": "venue_id"}, "venue_id", "survivor"
        )

    id_map.replace(remap_venue_ids(id_map.read()).union(retired_df).distinct())
    retired_ids = retired_df.select("venue_id")
    fact_table.noting(**fact_table.notes()).merge(
        remap_venue_ids(fact_table.read_matching(retired_ids)), retired_ids
    )
    _rename_venues_in_matches(
        members, venue_table.version(), warehouse.table(CLEAN_MATCHES)
    )
    with_id_high_water_mark(venue_table).replace(members.filter("venue_id = survivor"))


def _rename_venues_in_matches(
    members: DataFrame, venues_version: int, match_table: Table
) -> None:
    """Rename venues in the match table, if any, once per dimension version, so later refreshes still resolve them."""
    name_map = members.select("written.*", F.struct("venue_name", "city").alias("new"))
    name_map = name_map.filter("venue <> new.venue_name OR city <> new.city")
    if (
        match_table.segments()
        and match_table.notes().get("venues_version") != venues_version
    ):
        old_names = name_map.drop("new")
        updates_df = match_table.read_matching(old_names).join(
            name_map, old_names.columns
        )
        updates_df = updates_df.withColumns(
            {"venue": F.col("new.venue_name"), "city": F.col("new.city")}
        )
        match_table.noting(
            **match_table.notes() | {"venues_version": venues_version}
        ).merge(updates_df, old_names)


def merge_report(
    old_venues: DataFrame, old_facts: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return each pre-merge venue with its surviving venue and its match counts before and after the merge."""
    old_df = old_venues.selectExpr(
        *(f"{name} AS old_{name}" for name in VENUE_DIM.required), "venue_id"
    )
    report = update_from(
        old_df,
        warehouse.read(RETIRED_VENUES),
        {"old_venue_id": "retired_id"},
        "venue_id",
        "venue_id",
    )
    report = report.join(warehouse.read(VENUE_DIM), "venue_id")
    fact_snapshots = {
        "matches_before": old_facts,
        "matches_after": warehouse.read(MATCH_FACT),
    }
    for name, facts in fact_snapshots.items():
        report = report.join(
            facts.groupBy("venue_id").count().toDF("old_venue_id", name),
            "old_venue_id",
            "left",
        )
    return report.select(*old_df.columns, "venue_name", "city", *fact_snapshots).fillna(
        0, list(fact_snapshots)
    )
