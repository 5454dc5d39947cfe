"""Build and audit the full star schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.concurrency import run_concurrently
from scorebook.operators.constraints import profile_ids, key_report, width_report
from scorebook.operators.reshape import conform_to_schema, stack, union_all
from scorebook.plans import dimensions
from scorebook.plans.delivery_facts import (
    build_delivery_fact,
    build_corrected_delivery_fact,
)
from scorebook.plans.dimensions import (
    Dimension,
    for_each_dimension,
    incomplete_venues,
    store_dimension,
)
from scorebook.plans.match_facts import dropped_matches, build_match_fact
from scorebook.schemas.audit import (
    DROPPED_MATCHES,
    FINDING_COLUMNS,
    INCOMPLETE_VENUES,
    STAR_CHECKS,
)
from scorebook.schemas.spec import TableSpec
from scorebook.schemas.star import (
    DELIVERY_FACT,
    MATCH_FACT,
    STAR_TABLES,
    TEAM_DIM,
    UNRESOLVED_DELIVERIES,
)
from scorebook.sources.tables import Table, Warehouse


class StarSources(NamedTuple):
    """Flat source tables for the star schema. ``matches`` is already labelled and cleaned."""

    matches: DataFrame
    players: DataFrame
    deliveries: DataFrame


def build_star_tables(sources: StarSources) -> dict[TableSpec, DataFrame]:
    """Build all twelve tables without writing them, for jobs that only pass them downstream."""
    tables = for_each_dimension(
        Dimension.build, dimensions.ALL_DIMENSIONS, sources.matches, sources.players
    )
    tables[MATCH_FACT] = build_match_fact(sources.matches, sources.deliveries, tables)
    tables[DELIVERY_FACT] = build_delivery_fact(sources.deliveries, tables)
    return {spec: tables[spec] for spec in STAR_TABLES}


def get_fact_table(warehouse: Warehouse, spec: TableSpec, corrected: bool) -> Table:
    """Return a fact table whose writes record the build mode and the team and player dimension versions."""
    versions = {
        dim.spec.name: warehouse.table(dim.spec).version()
        for dim in dimensions.DELIVERY_DIMENSIONS
    }
    return warehouse.table(spec).noting(corrected=corrected, **versions)


def write_star(
    sources: StarSources, warehouse: Warehouse, corrected: bool = False
) -> None:
    """Overwrite the ten dimensions and both fact tables, skipping any that the current build has completed.

    With ``corrected``, the match fact counts each ball once and the delivery fact has no join fan-out.
    """
    matches, players, deliveries = sources
    dim_tables = for_each_dimension(
        partial(store_dimension, warehouse=warehouse),
        dimensions.ALL_DIMENSIONS,
        matches,
        players,
    )

    def write_match_fact(table: Table) -> None:
        table.replace(build_match_fact(matches, deliveries, dim_tables, corrected))

    def write_delivery_fact(table: Table) -> None:
        if corrected:
            table.replace(
                build_corrected_delivery_fact(deliveries, matches, dim_tables),
                warehouse.table(UNRESOLVED_DELIVERIES),
            )
        else:
            table.replace(build_delivery_fact(deliveries, dim_tables))

    writers = {MATCH_FACT: write_match_fact, DELIVERY_FACT: write_delivery_fact}
    pending = [spec for spec in writers if not warehouse.is_finished(spec)]
    run_concurrently(
        warehouse.spark,
        *(
            partial(writers[spec], get_fact_table(warehouse, spec, corrected))
            for spec in pending
        ),
    )


def _count_lookup_loss_and_fanout(
    source: DataFrame, fact: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count the source rows dropped by lookup joins and the extra rows produced by join fan-out."""
    counts = profile_ids({spec: fact}).withColumn(
        "source_rows", source.select(F.count("*")).scalar()
    )
    checks = {
        "rows_lost": "source_rows - distinct_ids",
        "rows_multiplied": "row_count - distinct_ids",
    }
    records = (
        {"check_name": F.lit(name), "violations": F.expr(expr)}
        for name, expr in checks.items()
    )
    return counts.select(stack(*records), "table_name")


def _collect_audit_findings(
    sources: StarSources, tables: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    widths = union_all(
        width_report(df, spec) for spec, df in tables.items() if spec.widths
    )
    reports = (
        key_report(tables),
        widths.withColumn("check_name", F.lit("width")),
        _count_lookup_loss_and_fanout(sources.matches, tables[MATCH_FACT], MATCH_FACT),
        _count_lookup_loss_and_fanout(
            sources.deliveries, tables[DELIVERY_FACT], DELIVERY_FACT
        ),
    )
    return union_all(
        conform_to_schema(report, FINDING_COLUMNS) for report in reports
    ).coalesce(1)


def audit_star(sources: StarSources, warehouse: Warehouse) -> None:
    """Write the audit reports for the stored star schema. Violations are reported but never fail the build."""
    tables = warehouse.read_all(STAR_TABLES)
    report_builders = {
        STAR_CHECKS: partial(_collect_audit_findings, sources, tables),
        DROPPED_MATCHES: partial(
            dropped_matches, sources.matches, sources.deliveries, tables[TEAM_DIM]
        ),
        INCOMPLETE_VENUES: partial(incomplete_venues, sources.matches),
    }
    run_concurrently(
        warehouse.spark,
        *(
            partial(warehouse.store, spec, builder)
            for spec, builder in report_builders.items()
        ),
    )
