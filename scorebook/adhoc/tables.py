"""Ad hoc table operations: row counts, constraint checks, copies, updates and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.cricket import NOT_APPLICABLE, is_match_team
from scorebook.functions.text import to_count
from scorebook.operators.constraints import find_primary_key_violations, key_report
from scorebook.operators.reshape import conform_to_schema_by_position, union_all
from scorebook.operators.updates import update_from, update_where
from scorebook.plans.clean import CLEAN_TABLES
from scorebook.plans.matches import (
    apply_rules,
    find_playoff_matches,
    resolve_rule_conflicts,
)
from scorebook.plans.sheets import get_latest_sheets
from scorebook.schemas.inputs import (
    MATCH_DELIVERIES,
    MATCH_HEADERS,
    MATCH_PLAYERS,
    VENUE_RULES,
    VENUE_SHEETS,
)
from scorebook.schemas.spec import TableSpec, strings
from scorebook.sources.csv_folders import read_csv, write_csv
from scorebook.sources.inputs import Inputs
from scorebook.sources.scratch import new_scratch_path
from scorebook.sources.tables import Warehouse

RESULTS_TABLE = TableSpec(
    "adhoc",
    "match_results",
    {"match_number": "bigint", **strings("season", "winner")},
    required=("match_number",),
)
SQUADS_TABLE = TableSpec(
    "adhoc",
    "squads",
    {**strings("team", "season", "player_name"), "shirt_number": "bigint"},
    required=("player_name",),
)


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the raw documents table and the three flattened tables."""
    inputs = Inputs(spark, data_dir)
    tables = {
        "match_raw": inputs.documents(),
        "match_headers": inputs.headers(),
        "match_players": inputs.players(),
        "match_deliveries": inputs.deliveries(),
    }
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null or duplicate primary keys in the input tables."""
    inputs = Inputs(spark, data_dir)
    tables = {
        MATCH_HEADERS: inputs.headers(),
        MATCH_PLAYERS: inputs.players(),
        MATCH_DELIVERIES: inputs.deliveries(),
        VENUE_RULES: inputs.venue_rules(),
        VENUE_SHEETS: inputs.venue_sheets(),
    }
    return union_all(
        find_primary_key_violations(df, spec) for spec, df in tables.items()
    )


def rows_without_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned player and delivery rows, whose match has no header row."""
    inputs = Inputs(spark, data_dir)
    report = key_report(
        dict(
            zip(
                CLEAN_TABLES,
                (inputs.headers(), inputs.players(), inputs.deliveries()),
                strict=True,
            )
        )
    )
    return report.filter("check_name = 'foreign_key'").drop("check_name")


def seats_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum capacity by country using the latest sheet for each venue, ignoring non-numeric values."""
    by_country = get_latest_sheets(Inputs(spark, data_dir).venue_sheets()).groupBy(
        "country"
    )
    return by_country.agg(F.sum(to_count(F.trim("capacity"))).alias("seats"))


def store_results(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create or replace the match results table."""
    return Warehouse(spark, root).store(RESULTS_TABLE, Inputs(spark, data_dir).headers)


def results_with_margin(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the match results table, then add a null ``margin`` column without rewriting data files."""
    warehouse = Warehouse(spark, root)
    warehouse.table(RESULTS_TABLE).replace(Inputs(spark, data_dir).headers())
    warehouse.table(RESULTS_TABLE).add_column("margin", "string")
    return warehouse.read(RESULTS_TABLE)


def insert_results(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append matches that have a winner to the results table, resolving columns by position."""
    decided_matches = Inputs(spark, data_dir).headers().filter(is_match_team("winner"))
    results = decided_matches.select("match_number", F.year("match_date"), "winner")
    table = Warehouse(spark, root).table(RESULTS_TABLE)
    table.append(conform_to_schema_by_position(results, RESULTS_TABLE.columns))
    return table.read()


def insert_squads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append each year's squads to the squads table, resolving columns by name and leaving ``shirt_number`` null."""
    table = Warehouse(spark, root).table(SQUADS_TABLE)
    table.append(
        Inputs(spark, data_dir)
        .players()
        .select("player_name", "season", "team")
        .distinct()
    )
    return table.read()


def unload_matches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the match headers to a new CSV directory and read them back."""
    output_dir = root or new_scratch_path(spark, "matches")
    write_csv(Inputs(spark, data_dir).headers(), MATCH_HEADERS, output_dir)
    return read_csv(spark, MATCH_HEADERS, output_dir)


def shorten_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each venue name at its first comma."""
    matches = Inputs(spark, data_dir).headers().select("match_number", "venue")
    return matches.withColumn("venue", F.substring_index("venue", ",", 1))


def void_unknown_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the winner to ``NA`` where it is known to be neither of the two teams."""
    corrected = update_where(
        Inputs(spark, data_dir).headers(),
        ~is_match_team("winner"),
        {"winner": F.lit(NOT_APPLICABLE)},
    )
    return corrected.select("match_number", "winner")


def fill_missing_officials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null referee and umpire names with ``NA``."""
    headers = Inputs(spark, data_dir).headers()
    return headers.select(
        "match_number", "match_refree", "tv_umpire", "umpire1", "umpire2"
    ).fillna(NOT_APPLICABLE)


def cities_from_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the city of each match whose raw venue name has a ``city_of_venue`` rule."""
    inputs = Inputs(spark, data_dir)
    matches = inputs.headers().select("match_number", "venue", "city")
    return apply_rules(
        matches, resolve_rule_conflicts(inputs.venue_rules()), "city_of_venue"
    )


def match_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a title for each match from its number (league matches) or its stage (playoffs)."""
    headers = Inputs(spark, data_dir).headers()
    titles = headers.select(
        "match_number", F.concat(F.lit("Match "), "season_match_number").alias("title")
    )
    return update_from(
        titles,
        find_playoff_matches(headers),
        {"match_number": "match_number"},
        "title",
        "play_offs",
    )
