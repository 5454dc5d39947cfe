"""Summaries of stored tables, used by the build jobs to report their results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.joins import lookup_join
from scorebook.operators.reshape import union_all
from scorebook.plans.clean import CLEAN_TABLES
from scorebook.plans.export import Export
from scorebook.schemas import layers, star
from scorebook.schemas.spec import TableSpec, strings
from scorebook.sources.literals import create_literal_df
from scorebook.sources.tables import Warehouse


def _total_match_score() -> Column:
    return F.expr(
        "coalesce(total_score_by_team_a, 0) + coalesce(total_score_by_team_b, 0)"
    )


def summarize_clean_layer_by_match(warehouse: Warehouse) -> DataFrame:
    """Return each clean match with its player, delivery and quarantined row counts."""

    def read_tagged(
        spec: TableSpec, match_column: str, kind: str, delivery_id: str = "NULL"
    ) -> DataFrame:
        return warehouse.read(spec).selectExpr(
            f"{match_column} AS match_number",
            f"'{kind}' AS kind",
            f"{delivery_id} AS id",
        )

    tagged_df = union_all(
        [
            read_tagged(layers.CLEAN_PLAYERS, "match_number", "player"),
            read_tagged(layers.CLEAN_DELIVERIES, "match_id", "delivery", "delivery_id"),
            read_tagged(layers.REJECTED_PLAYERS, "match_number", "rejected"),
            read_tagged(layers.REJECTED_DELIVERIES, "match_id", "rejected"),
        ]
    )
    counts = tagged_df.groupBy("match_number").agg(
        F.count_if(F.col("kind") == "player").alias("player_rows"),
        F.count_if(F.col("kind") == "delivery").alias("delivery_rows"),
        F.min("id").alias("first_delivery_id"),
        F.count_if(F.col("kind") == "rejected").alias("rejected_rows"),
    )
    matches = warehouse.read(layers.CLEAN_MATCHES)
    return (
        matches.select(
            "match_number", "stg_file_name", "play_offs", "venue", "city", "tv_umpire"
        )
        .join(counts, "match_number", "left")
        .fillna(0, ["player_rows", "delivery_rows", "rejected_rows"])
    )


def warehouse_inventory(warehouse: Warehouse, export: Export) -> DataFrame:
    """List the raw, clean and star tables with their stored and exported row counts and total runs."""
    run_columns = {
        layers.CLEAN_DELIVERIES: F.col("runs"),
        star.DELIVERY_FACT: F.col("runs"),
        star.MATCH_FACT: _total_match_score(),
    }
    tables = warehouse.read_all([layers.RAW_MATCHES, *CLEAN_TABLES, *star.STAR_TABLES])
    stored_df = union_all(
        df.select(
            F.lit(spec.name).alias("table_name"),
            F.lit(run_columns.get(spec)).alias("runs"),
        )
        for spec, df in tables.items()
    )
    totals = stored_df.groupBy("table_name").agg(
        F.count("*").alias("row_count"), F.sum("runs").alias("runs")
    )
    table_metadata = create_literal_df(
        warehouse.spark,
        {**strings("table_name", "layer"), "holds_runs": "boolean"},
        ((spec.name, spec.layer, spec in run_columns) for spec in tables),
    )
    export_counts = export.receipts().selectExpr(
        "table_name", "row_count AS exported_rows"
    )
    inventory = (
        table_metadata.join(totals, "table_name", "left")
        .fillna(0)
        .join(export_counts, "table_name", "left")
    )
    return inventory.selectExpr(
        "table_name",
        "layer",
        "row_count",
        "exported_rows",
        "if(holds_runs, runs, NULL) AS run_total",
    )


def _summarize_deliveries_by_match(warehouse: Warehouse) -> DataFrame:
    by_match = warehouse.read(star.DELIVERY_FACT).groupBy("match_id")
    return by_match.agg(
        F.count("*").alias("delivery_rows"), F.sum("runs").alias("runs")
    )


def summarize_star_by_season(warehouse: Warehouse) -> DataFrame:
    """Return each season in the stored star schema with totals from both fact tables."""
    matches = warehouse.read(star.MATCH_FACT).join(
        _summarize_deliveries_by_match(warehouse), "match_id", "left"
    )
    totals = matches.groupBy("season_id").agg(
        F.count("*").alias("matches"),
        F.sum(_total_match_score()).alias("total_score"),
        F.sum("delivery_rows").alias("delivery_rows"),
        F.sum("runs").alias("runs"),
    )
    return warehouse.read(star.SEASON_DIM).join(totals, "season_id", "left").fillna(0)


def summarize_star_by_match(warehouse: Warehouse) -> DataFrame:
    """Return each match in the stored star schema with its dimension attributes, scores and delivery row count."""
    lookups = {
        "season_id": {"season": "season"},
        "play_off_id": {"play_offs": "play_offs"},
        "date_id": {"match_date": "full_dt"},
        "team_a_id": {"team_a": "team_name"},
        "team_b_id": {"team_b": "team_name"},
        "venue_id": {"venue_name": "venue_name", "city": "city"},
    }
    matches = warehouse.read(star.MATCH_FACT).join(
        _summarize_deliveries_by_match(warehouse), "match_id", "left"
    )
    for id_column, column_map in lookups.items():
        dimension = star.MATCH_FACT.parents[id_column]
        matches = lookup_join(
            matches, warehouse.read(dimension), {id_column: dimension.key}, column_map
        )
    attribute_columns = [name for column_map in lookups.values() for name in column_map]
    score_columns = ["total_score_by_team_a", "total_score_by_team_b"]
    return matches.select(
        "match_id", *attribute_columns, *score_columns, "delivery_rows"
    ).fillna({"delivery_rows": 0})
