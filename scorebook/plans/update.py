"""Scheduled incremental update: process only new and corrected files through all layers.

A resent file replaces all rows from its previous version, and its matches keep their numbers. New
matches, players and deliveries get IDs after the existing ones. Apart from those IDs, the star schema
is identical to a full build from the same files. A file removed from the landing area is treated as
archived, and its matches are retained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.concurrency import map_concurrently, run_concurrently
from scorebook.operators.joins import join_null_safe
from scorebook.operators.numbering import max_or_zero
from scorebook.operators.updates import update_from
from scorebook.plans.clean import (
    CLEAN_TABLES,
    DETAIL_TABLES,
    DetailTable,
    append_detail,
    audit_clean_tables,
    flatten_matches,
    number_documents,
)
from scorebook.plans.matches import clean_matches, label_playoffs
from scorebook.plans.parsing import apply_document_schema
from scorebook.plans.raw import (
    FILE_KEY,
    LoadResult,
    get_latest_file_states,
    load_new_files,
)
from scorebook.plans.refresh import refresh_star
from scorebook.plans.star import StarSources, audit_star
from scorebook.schemas.documents import VERSION_KEY
from scorebook.schemas.layers import CLEAN_MATCHES, LOAD_HISTORY, RAW_MATCHES
from scorebook.sources.landing import LandingSource
from scorebook.sources.scratch import interim_table
from scorebook.sources.tables import Warehouse

_FIXTURE_KEY = ("stg_file_name", "match_date", "first_team", "second_team")


def update_warehouse(
    files: DataFrame | LandingSource,
    venue_rules: DataFrame,
    warehouse: Warehouse,
    trust_times: bool = False,
) -> LoadResult:
    """Load new and changed ``files``, then update the clean tables, the star schema and the audits.

    The match table is written last and checkpoints the loads it covers. An interrupted update is
    retried from the previous checkpoint and overwrites the rows from the failed attempt.
    """
    result = load_new_files(files, warehouse, trust_times)
    match_table = warehouse.table(CLEAN_MATCHES)
    load_versions = [
        warehouse.table(spec).version() for spec in (RAW_MATCHES, LOAD_HISTORY)
    ]
    if match_table.notes().get("loads", [0, 0]) != load_versions:
        _apply_loads(venue_rules, warehouse, load_versions)

    # Name the build after the match table version so that audits are skipped when already up to date.
    audit_warehouse = Warehouse(
        warehouse.spark, warehouse.root.path, f"audit-{match_table.version()}"
    )
    sources = StarSources(*warehouse.read_all(CLEAN_TABLES).values())
    run_concurrently(
        warehouse.spark,
        lambda: audit_clean_tables(audit_warehouse),
        lambda: audit_star(sources, audit_warehouse),
    )
    return result


def _pair_matches_by_position(
    new_df: DataFrame, old_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pair the n-th new match with the n-th old match within each group of ``keys``."""
    position = (
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy("stg_file_row_number"))
        .alias("turn")
    )
    old_numbers = old_df.select(
        *keys, position, F.col("match_number").alias("kept_number")
    )
    pairs = join_null_safe(
        new_df.select(*keys, position, "match_number"), old_numbers, [*keys, "turn"]
    )
    return pairs.select("match_number", "kept_number")


def _inherit_match_numbers(new_df: DataFrame, superseded_df: DataFrame) -> DataFrame:
    """Map new matches to superseded numbers (``kept_number``) by fixture key, falling back to leftovers from the same file."""
    exact_pairs = interim_table(
        _pair_matches_by_position(new_df, superseded_df, _FIXTURE_KEY)
    )
    unmatched_df = superseded_df.join(
        exact_pairs.selectExpr("kept_number AS match_number"),
        "match_number",
        "left_anti",
    )
    fallback_pairs = _pair_matches_by_position(
        new_df.join(exact_pairs, "match_number", "left_anti"),
        unmatched_df,
        ["stg_file_name"],
    )
    return interim_table(exact_pairs.union(fallback_pairs))


def _apply_loads(
    venue_rules: DataFrame, warehouse: Warehouse, load_versions: list[int]
) -> None:
    match_table = warehouse.table(CLEAN_MATCHES)
    existing_df = match_table.read()
    segment = f"update-{match_table.version()}"
    current_files = interim_table(get_latest_file_states(warehouse).select(*FILE_KEY))
    superseded_df = interim_table(
        existing_df.join(current_files, FILE_KEY, "left_anti")
    )
    has_superseded = not superseded_df.isEmpty()

    incoming_df = warehouse.table(RAW_MATCHES).read_matching(
        interim_table(current_files.join(existing_df, FILE_KEY, "left_anti"))
    )
    last_match = max(
        max_or_zero(existing_df, "match_number"),
        match_table.notes().get("last_match", 0),
    )
    numbered_df = number_documents(
        interim_table(apply_document_schema(incoming_df)),
        DETAIL_TABLES,
        after=last_match,
    )
    if has_superseded:
        number_map = _inherit_match_numbers(flatten_matches(numbered_df), superseded_df)
        numbered_df = update_from(
            numbered_df,
            number_map,
            {"match_number": "match_number"},
            "match_number",
            "kept_number",
        )
        existing_df = existing_df.join(superseded_df, "match_number", "left_anti")

    def upsert_detail(detail: DetailTable) -> DataFrame:
        table = warehouse.table(detail.spec)
        for target in (table, warehouse.table(detail.quarantine)):
            target.drop_segment(segment)
            if has_superseded:
                target.delete(
                    superseded_df.select(
                        F.col("match_number").alias(detail.match_column)
                    )
                )
        append_detail(numbered_df, detail, warehouse, segment)
        previous_df = table.read_except(segment).withColumn("is_new", F.lit(False))
        return previous_df.union(
            table.read([segment]).withColumn("is_new", F.lit(True))
        )

    players, deliveries = map_concurrently(
        warehouse.spark, upsert_detail, DETAIL_TABLES
    )
    new_matches = clean_matches(flatten_matches(numbered_df), venue_rules)
    matches = existing_df.drop("play_offs").unionByName(
        new_matches, allowMissingColumns=True
    )
    # Late-arriving files get higher match numbers, so the number alone no longer gives the playoff order.
    labelled_df = label_playoffs(
        matches, order=[F.asc_nulls_last("match_date"), *VERSION_KEY, "match_number"]
    )
    sources = StarSources(labelled_df, players, deliveries)
    refresh_star(
        sources,
        F.col("is_new"),
        warehouse,
        prune=has_superseded,
        loads=load_versions,
        last_match=last_match,
    )
