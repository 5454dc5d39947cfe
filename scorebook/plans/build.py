"""The end-to-end batch job: load landing files into raw, clean and star tables, then export to CSV."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scorebook.concurrency import run_concurrently
from scorebook.plans.clean import CLEAN_TABLES, audit_clean_tables, write_clean_tables
from scorebook.plans.export import Export
from scorebook.plans.matches import built_in_venue_rules
from scorebook.plans.parsing import apply_document_schema
from scorebook.plans.raw import load_files
from scorebook.plans.star import StarSources, audit_star, write_star
from scorebook.schemas.layers import RAW_MATCHES
from scorebook.schemas.star import STAR_TABLES
from scorebook.sources.files import CommitLog, Location
from scorebook.sources.landing import read_landing
from scorebook.sources.scratch import interim_table
from scorebook.sources.tables import Warehouse


def build_warehouse(
    spark: SparkSession,
    landing: str | DataFrame,
    warehouse: str,
    export_path: str,
    venue_rules: DataFrame | None = None,
    corrected: bool = False,
    resume: bool = False,
) -> None:
    """Build every layer from the files in ``landing`` and publish the star schema as CSV.

    Args:
        spark: The Spark session.
        landing: A directory of plain or gzipped JSON files, or a DataFrame of file_name, file_text and modified_ts.
        warehouse: Output path for the tables, quarantine tables and audit reports.
        export_path: Output path for the CSV directories.
        venue_rules: Correction rules for venue and city names. Defaults to the built-in rules.
        corrected: Whether the fact tables count each ball once and resolve players by team.
        resume: Whether to resume the latest build of this warehouse, keeping its completed tables.
    """
    rules_df = built_in_venue_rules(spark) if venue_rules is None else venue_rules
    build_id = begin_build(spark, warehouse, resume)
    run_build(
        landing,
        rules_df,
        Warehouse(spark, warehouse, build_id),
        Export(spark, export_path),
        corrected,
    )


def begin_build(spark: SparkSession, warehouse: str, resume: bool = False) -> str:
    """Register a new build and return its id or, with ``resume``, return the latest build's id if one exists."""
    build_log = CommitLog(Location(spark, warehouse) / "_builds")
    if not (resume and build_log.length()):
        build_log.add({"build": uuid4().hex})
    return build_log.latest()["build"]


def run_build(
    landing: str | DataFrame,
    venue_rules: DataFrame,
    warehouse: Warehouse,
    export: Export,
    corrected: bool = False,
) -> None:
    """Run the remaining steps of the warehouse's current build.

    Each layer reads the persisted upstream layer and all ids are deterministic, so the output is
    the same no matter how often the build is interrupted.
    """
    if not warehouse.is_finished(RAW_MATCHES):
        load_files(
            (
                read_landing(warehouse.spark, landing)
                if isinstance(landing, str)
                else landing
            ),
            warehouse,
        )
    if not all(warehouse.is_finished(spec) for spec in CLEAN_TABLES):
        # Applying the schema is the costliest step per ball, so materialize the result once.
        # Each clean table then reads only the columns it needs.
        documents_df = interim_table(apply_document_schema(warehouse.read(RAW_MATCHES)))
        write_clean_tables(documents_df, venue_rules, warehouse)

    sources = StarSources(*warehouse.read_all(CLEAN_TABLES).values())
    run_concurrently(
        warehouse.spark,
        lambda: write_star(sources, warehouse, corrected),
        lambda: audit_clean_tables(warehouse),
    )

    def publish_export() -> None:
        if warehouse.build is None or export.build() != warehouse.build:
            export.publish(warehouse.read_all(STAR_TABLES), warehouse.build)

    run_concurrently(
        warehouse.spark, publish_export, lambda: audit_star(sources, warehouse)
    )
