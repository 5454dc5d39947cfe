"""Data quality jobs that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.functions.cricket import DELIVERY_KEY, PLAYER_ROLES
from scorebook.plans import dimensions
from scorebook.plans.match_facts import dropped_matches
from scorebook.plans.matches import clean_venues, prepare_matches
from scorebook.plans.repair import find_duplicate_candidates
from scorebook.plans.star import StarSources
from scorebook.quality import anomalies, integrity, landed, results, venues
from scorebook.schemas.documents import DOCUMENT_KEY
from scorebook.sources.inputs import Inputs
from scorebook.sources.scratch import interim_table


def document_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the format version, creation date and revision of every landed document."""
    return landed.extract_format_versions(Inputs(spark, data_dir).files())


def staged_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file with its loadable document count and the file it duplicates, if any."""
    return landed.build_file_inventory(Inputs(spark, data_dir).files())


def staged_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each team's runs directly from landed files, including numbers encoded as strings."""
    return landed.compute_run_totals(Inputs(spark, data_dir).files())


def staged_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in landed documents to detect new fields and type mismatches."""
    return landed.profile_json_keys(Inputs(spark, data_dir).files())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column that the clean and star tables require."""
    inputs = Inputs(spark, data_dir)
    return integrity.count_required_nulls(
        inputs.headers(), inputs.documents(PLAYER_ROLES)
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key values that violate a uniqueness constraint."""
    inputs = Inputs(spark, data_dir)
    return integrity.duplicate_keys(
        {
            "match_raw": (inputs.documents(), DOCUMENT_KEY),
            "match_players": (
                inputs.players(),
                ("match_number", "team", "player_name"),
            ),
            "match_deliveries": (
                find_duplicate_candidates(inputs.deliveries()),
                DELIVERY_KEY,
            ),
            "venue_sheets": (inputs.venue_sheets(), ("sheet_id",)),
        }
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the match, team and player foreign keys that have no parent row."""
    inputs = Inputs(spark, data_dir)
    return integrity.find_orphan_keys(
        inputs.headers(), inputs.players(), inputs.deliveries()
    )


def _star_sources(inputs: Inputs) -> StarSources:
    matches = interim_table(prepare_matches(inputs.headers(), inputs.venue_rules()))
    return StarSources(matches, inputs.players(), inputs.deliveries())


def check_declared_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact values that exceed the digit or character limits declared in the star schema."""
    return integrity.count_oversized_values(_star_sources(Inputs(spark, data_dir)))


def reconcile_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the input and output row counts of each build step to detect dropped rows and join fan-out."""
    inputs = Inputs(spark, data_dir)
    return integrity.reconcile_row_counts(inputs.documents(), _star_sources(inputs))


def dropped_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches excluded from the match fact table, with the reason for each."""
    inputs = Inputs(spark, data_dir)
    headers = inputs.headers()
    teams = dimensions.TEAMS.without_ids(headers)
    return dropped_matches(
        clean_venues(headers, inputs.venue_rules()), inputs.deliveries(), teams
    )


def match_size_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each match's deviation from 22 players and 240 deliveries, including matches missing from a table."""
    inputs = Inputs(spark, data_dir)
    return anomalies.compute_match_size_deviations(
        inputs.headers(), inputs.players(), inputs.deliveries()
    )


def ball_arithmetic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balls in raw documents with inconsistent runs or dismissals."""
    ball_fields = ["batter", "non_striker", "runs", "extras", "wickets"]
    return anomalies.find_invalid_balls(Inputs(spark, data_dir).documents(ball_fields))


def match_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each match's declared result against the scores computed from its deliveries."""
    inputs = Inputs(spark, data_dir)
    return results.audit_match_results(inputs.headers(), inputs.deliveries())


def ambiguous_player_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player names listed by multiple teams in a season, which cause join fan-out in the delivery fact."""
    inputs = Inputs(spark, data_dir)
    return anomalies.find_ambiguous_players(inputs.players(), inputs.deliveries())


def duplicate_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate matches loaded under a different match number, with their delivery row counts."""
    inputs = Inputs(spark, data_dir)
    return anomalies.find_duplicate_matches(inputs.headers(), inputs.deliveries())


def venue_spelling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every spelling of a venue and city with its frequency and cleaned form."""
    inputs = Inputs(spark, data_dir)
    return venues.profile_spellings(inputs.headers(), inputs.venue_rules())


def venue_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new aliases for venues in the same city whose cleaned names are near-duplicates."""
    inputs = Inputs(spark, data_dir)
    return venues.find_alias_candidates(inputs.headers(), inputs.venue_rules())
