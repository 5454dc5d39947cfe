"""Incrementally refresh a stored star schema, preserving the surrogate keys that dashboards already use."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.concurrency import map_concurrently, run_concurrently
from scorebook.functions.cricket import PLAYER_ROLES
from scorebook.operators.joins import lookup_join
from scorebook.operators.reshape import conform_to_schema, union_all
from scorebook.plans import dimensions
from scorebook.plans.delivery_facts import (
    build_delivery_fact,
    build_corrected_delivery_fact,
)
from scorebook.plans.dimensions import (
    Dimension,
    extend_dimension,
    for_each_dimension,
    read_added_members,
    delete_members,
)
from scorebook.plans.match_facts import build_match_fact
from scorebook.plans.star import StarSources, get_fact_table
from scorebook.schemas.layers import CLEAN_MATCHES
from scorebook.schemas.spec import TableSpec
from scorebook.schemas.star import (
    DELIVERY_FACT,
    MATCH_FACT,
    PLAYER_DIM,
    TEAM_DIM,
    UNRESOLVED_DELIVERIES,
)
from scorebook.sources.scratch import truncate_lineage, interim_table
from scorebook.sources.tables import REJECTED_SEGMENT, Warehouse


class ChangedIdError(RuntimeError):
    """Raised when an existing dimension member does not keep its surrogate key."""


def refresh_star(
    sources: StarSources,
    is_new: Column,
    warehouse: Warehouse,
    prune: bool = False,
    **metadata: Any,
) -> None:
    """Sync a stored star schema with ``sources``, recomputing only the affected matches.

    Changes are detected by comparing with the warehouse's match table, which covers new matches,
    playoffs relabelled by late-arriving data and venues corrected by a new rule. That table is
    written last, so an interrupted refresh is safe to rerun.

    Args:
        sources: All source rows, both existing and new.
        is_new: Predicate selecting the player and delivery rows added since the last refresh.
            Selecting extra rows is slower but does not affect the result.
        warehouse: Holds the star schema and the match table that it was built from.
        prune: Also delete dimension members that are no longer referenced. Use this when rows may
            have been removed from ``sources``.
        metadata: Values committed with the match table, and therefore only if the whole refresh succeeds.
    """
    match_table = warehouse.table(CLEAN_MATCHES)
    stored_matches = match_table.read()
    match_diff = interim_table(
        _diff_matches(
            stored_matches, conform_to_schema(sources.matches, match_table.columns())
        )
    )
    changed_keys = match_diff.select("match_number")
    changed_matches = match_diff.filter("now IS NOT NULL").select("now.*")
    sources = sources._replace(
        matches=stored_matches.join(
            changed_keys, "match_number", "left_anti"
        ).unionByName(changed_matches)
    )

    dims_before = warehouse.read_all(
        dimension.spec for dimension in dimensions.ALL_DIMENSIONS
    )
    extend = partial(extend_dimension, warehouse=warehouse)
    dims_after = for_each_dimension(
        extend,
        dimensions.ALL_DIMENSIONS,
        changed_matches,
        sources.players.filter(is_new),
    )

    def find_orphaned_members(dimension: Dimension, source: DataFrame) -> DataFrame:
        return truncate_lineage(
            dims_after[dimension.spec].join(
                dimension.members(source), dimension.natural_key, "left_anti"
            )
        )

    orphaned_members = for_each_dimension(
        find_orphaned_members,
        dimensions.ALL_DIMENSIONS if prune else (),
        sources.matches,
        sources.players,
    )
    pruned_dims = dims_after | {
        spec: dims_after[spec].join(orphans, spec.key, "left_anti")
        for spec, orphans in orphaned_members.items()
    }

    def find_affected_match_ids() -> DataFrame:
        match_id_dfs = (
            changed_keys.toDF("match_id"),
            sources.deliveries.filter(is_new).select("match_id"),
            *_find_matches_with_changed_members(
                sources._replace(deliveries=sources.deliveries.filter(~is_new)),
                orphaned_members,
                warehouse,
            ),
        )
        return interim_table(union_all(match_id_dfs).distinct())

    affected_ids, _ = run_concurrently(
        warehouse.spark,
        find_affected_match_ids,
        lambda: _verify_ids_unchanged(dims_before, dims_after),
    )
    _merge_facts(sources, affected_ids, pruned_dims, warehouse)
    map_concurrently(
        warehouse.spark,
        lambda spec: delete_members(warehouse.table(spec), orphaned_members[spec]),
        orphaned_members,
    )
    match_table.noting(**metadata).merge(changed_matches, changed_keys)


def _diff_matches(stored_matches: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each inserted, updated or deleted ``match_number``, with its current row in ``now`` (null if deleted)."""
    current_rows = matches.select("match_number", F.struct("*").alias("now"))
    stored_hashes = stored_matches.select(
        "match_number", F.md5(F.to_json(F.struct("*"))).alias("fingerprint")
    )
    joined = current_rows.join(stored_hashes, "match_number", "full")
    return joined.filter("NOT fingerprint <=> md5(to_json(now))").drop("fingerprint")


def _verify_ids_unchanged(
    before: Mapping[TableSpec, DataFrame], after: Mapping[TableSpec, DataFrame]
) -> None:
    def serialise_members(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
        return union_all(
            df.select(F.to_json(F.struct(*spec.required)).alias("member"))
            for spec, df in tables.items()
        )

    missing_member = (
        serialise_members(before)
        .join(serialise_members(after), "member", "left_anti")
        .select(F.min("member"))
        .first()[0]
    )
    if missing_member is not None:
        raise ChangedIdError(f"the stored member {missing_member} is gone")


def _find_matches_with_changed_members(
    sources: StarSources,
    orphaned_members: Mapping[TableSpec, DataFrame],
    warehouse: Warehouse,
) -> Iterator[DataFrame]:
    """Yield ids of matches that reference a team or player added since the facts were written, or being pruned.

    These members determine whether fact rows are dropped by a failed lookup or fan out on a duplicate
    name. If no members changed, no existing deliveries are read. For changed players, only the
    deliveries of their seasons are read.
    """
    processed_versions = warehouse.table(MATCH_FACT).notes()

    def get_changed_members(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        added = read_added_members(
            table, range(processed_versions.get(spec.name, 0) + 1, table.version() + 1)
        )
        return (
            added.unionByName(orphaned_members[spec])
            if spec in orphaned_members
            else added
        )

    changed_teams = get_changed_members(TEAM_DIM)
    if not changed_teams.isEmpty():
        winners = sources.matches.select(
            "match_number", F.explode(F.array("toss_winner", "winner"))
        )
        references = sources.deliveries.select("match_id", "team_name").union(winners)
        yield references.distinct().join(
            changed_teams, "team_name", "left_semi"
        ).select("match_id")

    changed_players = get_changed_members(PLAYER_DIM).withColumn(
        "season", F.col("season_name").try_cast("bigint")
    )
    seasons = [
        season for (season,) in changed_players.select("season").distinct().collect()
    ]
    if seasons:
        player_name = F.explode(F.array(*PLAYER_ROLES)).alias("player_name")
        references = sources.deliveries.filter(F.col("season").isin(seasons)).select(
            "match_id", "season", player_name
        )
        yield references.distinct().join(
            changed_players, ["season", "player_name"], "left_semi"
        ).select("match_id")


def _merge_facts(
    sources: StarSources,
    affected_ids: DataFrame,
    dims: Mapping[TableSpec, DataFrame],
    warehouse: Warehouse,
) -> None:
    """Replace the affected matches' fact rows. The match fact is written last because its metadata tracks progress."""
    corrected = warehouse.table(MATCH_FACT).notes().get("corrected", False)
    matches = lookup_join(
        sources.matches, affected_ids, {"match_number": "match_id"}, {}, "left_semi"
    )
    deliveries = sources.deliveries.join(affected_ids, "match_id", "left_semi")

    def merge_deliveries() -> None:
        if corrected:
            resolved = interim_table(
                build_corrected_delivery_fact(deliveries, matches, dims)
            )
            warehouse.table(UNRESOLVED_DELIVERIES).merge(
                resolved.filter(REJECTED_SEGMENT), affected_ids
            )
            delivery_facts = resolved.filter(f"NOT {REJECTED_SEGMENT}")
        else:
            delivery_facts = build_delivery_fact(deliveries, dims)
        get_fact_table(warehouse, DELIVERY_FACT, corrected).merge(
            delivery_facts, affected_ids
        )

    _, match_facts = run_concurrently(
        warehouse.spark,
        merge_deliveries,
        lambda: truncate_lineage(
            build_match_fact(matches, deliveries, dims, corrected)
        ),
    )
    get_fact_table(warehouse, MATCH_FACT, corrected).merge(match_facts, affected_ids)
