"""Entity resolution for players who are identified only by name.

Spellings that differ only in case, spacing, full stops or Unicode form normalize to the same name. A
*tenure* is a name at one team without a long absence, and is assumed to be one person. Two tenures of a name are:

* namesakes, if both teams fielded the name in overlapping match ranges of the same year;
* a transfer of one player, if the gap between them is small enough. A larger gap is allowed between
  teams that have played each other, since most transfers stay within a competition.

A tenure with a namesake never links to another, and every other tenure links to at most one. This
guarantees that no chain of transfers can merge two tenures that were identified as namesakes.

Ids are persisted and stable: once assigned to a name, team and year, an id is never changed by later data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.graphs import connected_components
from scorebook.operators.joins import lookup_join
from scorebook.operators.ranking import first_per_group
from scorebook.schemas.spec import TableSpec, strings
from scorebook.sources.scratch import truncate_lineage
from scorebook.sources.tables import Warehouse

# Maximum gap in years between two tenures of one player, for teams that have and have not played each other.
MAX_OPPONENT_GAP_YEARS = 5
MAX_NON_OPPONENT_GAP_YEARS = 2

# A name that reappears at a team after more than this many years is treated as a different player.
MAX_ABSENCE_YEARS = 8

PLAYER_IDS = TableSpec(
    "clean",
    "player_ids",
    {**strings("name", "team"), "season": "bigint", "player_id": "string"},
)

_STINT_KEY = ["name", "team", "season"]


def normalize_name(column: str) -> Column:
    """Normalize a name so that spelling variants match. Accents are kept, as they can distinguish two names."""
    casefold_udf = F.pandas_udf(
        lambda names: names.str.normalize("NFKC").str.casefold(), "string"
    )
    return F.regexp_replace(casefold_udf(column), r"[.\s]", "")


def _get_match_teams(players: DataFrame, deliveries: DataFrame) -> DataFrame:
    lineup_teams = players.selectExpr("match_number AS match_id", "team")
    teams = (
        lineup_teams.union(deliveries.select("match_id", "team_name"))
        .distinct()
        .groupBy("match_id")
    )
    return teams.agg(
        F.min("team").alias("side_a"), F.max("team").alias("side_b")
    ).where("side_a < side_b")


def _collect_name_occurrences(
    players: DataFrame, deliveries: DataFrame, match_teams: DataFrame
) -> DataFrame:
    """Return the match count and range of each spelling per team and year, from line-ups and deliveries."""
    participants = deliveries.selectExpr(
        "match_id",
        "season",
        "team_name",
        "stack(3, batter, true, non_striker, true, bowler, false) AS (name, bats)",
    ).distinct()
    team = "CASE WHEN bats THEN team_name WHEN team_name = side_a THEN side_b WHEN team_name = side_b THEN side_a END"
    delivery_names = participants.join(match_teams, "match_id", "left").selectExpr(
        "name", team, "season", "match_id"
    )
    appearances = (
        players.select("player_name", "team", "season", "match_number")
        .union(delivery_names)
        .where("team IS NOT NULL")
    )
    spans = appearances.groupBy("player_name", "team", "season").agg(
        F.count_distinct("match_number").alias("matches"),
        F.min("match_number").alias("first_match"),
        F.max("match_number").alias("last_match"),
    )
    return spans.withColumn("name", normalize_name("player_name"))


def _find_opponent_pairs(match_teams: DataFrame, tenures: DataFrame) -> DataFrame:
    """Return each pair of teams that have played each other, with the smaller squad first.

    Only the first team's names are looked up in the second. This limits join fan-out: otherwise the
    large squad of a widely touring team would be multiplied by its many opponents.
    """
    squad_sizes = tenures.groupBy("team").agg(
        F.struct(F.count("*"), "team").alias("squad")
    )
    pairs = match_teams.select("side_a", "side_b").distinct()
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, squad_sizes, {f"side_{side}": "team"}, {side: "squad"}
        )
    return pairs.selectExpr("least(a, b).team AS team", "greatest(a, b).team AS rival")


def _build_tenures(occurrences: DataFrame) -> DataFrame:
    """Return each ``tenure`` of a name at a team, with one match range per year in chronological order."""
    seasons = occurrences.groupBy(*_STINT_KEY).agg(
        F.struct(
            "season",
            F.min("first_match").alias("first"),
            F.max("last_match").alias("last"),
        ).alias("span")
    )
    window = Window.partitionBy("name", "team").orderBy("season")
    seasons = seasons.withColumn(
        "goes_on", F.col("season") - F.lag("season").over(window) <= MAX_ABSENCE_YEARS
    )
    seasons = seasons.withColumn(
        "since", F.max(F.expr("if(goes_on, NULL, season)")).over(window)
    )
    tenures = seasons.groupBy("name", "team", "since").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return tenures.selectExpr(
        "name", "team", "spans", "to_json(array(name, team, string(since))) AS tenure"
    )


def _generate_candidate_pairs(tenures: DataFrame, match_teams: DataFrame) -> DataFrame:
    """Return candidate pairs of same-name tenures: those at opposing teams, and chronologically adjacent ones."""
    with_opponents = tenures.join(_find_opponent_pairs(match_teams, tenures), "team")
    other_columns = {"other": "tenure", "other_spans": "spans"}
    opponent_pairs = lookup_join(
        with_opponents, tenures, {"name": "name", "rival": "team"}, other_columns
    ).drop("rival")
    debut_window = Window.partitionBy("name").orderBy("spans", "team")
    adjacent_pairs = tenures.withColumns(
        {
            name: F.lag(source).over(debut_window)
            for name, source in other_columns.items()
        }
    )
    adjacent_pairs = adjacent_pairs.where("other IS NOT NULL").withColumn(
        "have_met", F.lit(False)
    )
    return opponent_pairs.withColumn("have_met", F.lit(True)).unionByName(
        adjacent_pairs
    )


def _match_transfers(tenures: DataFrame, match_teams: DataFrame) -> DataFrame:
    """Match each ``tenure`` without a namesake to the ``other`` tenure most likely to be the same player."""
    overlap = "a.season = b.season AND a.first <= b.last AND b.first <= a.last"
    both_directions = "stack(2, tenure, other, other_spans < spans, other, tenure, spans < other_spans)"
    pair_features = _generate_candidate_pairs(tenures, match_teams).selectExpr(
        "have_met",
        f"exists(spans, a -> exists(other_spans, b -> {overlap})) AS clash",
        "array_min(flatten(transform(spans, a -> transform(other_spans, b -> abs(a.season - b.season))))) AS gap",
        f"{both_directions} AS (tenure, other, other_first)",
    )
    has_overlap = {
        side: F.bool_or("clash").over(Window.partitionBy(side))
        for side in ("tenure", "other")
    }
    eligible_pairs = (
        pair_features.withColumns(
            {
                "has_namesake": has_overlap["tenure"],
                "other_has_namesake": has_overlap["other"],
            }
        )
        .where("NOT has_namesake AND (other_first OR other_has_namesake)")
        .where(
            f"gap <= if(have_met, {MAX_OPPONENT_GAP_YEARS}, {MAX_NON_OPPONENT_GAP_YEARS})"
        )
    )
    return first_per_group(
        eligible_pairs,
        ["tenure"],
        [F.desc("have_met"), F.desc("other_first"), "gap", "other"],
    )


def _assign_new_ids(
    tenures: DataFrame, match_teams: DataFrame, existing_ids: DataFrame
) -> DataFrame:
    """Assign an id to each name, team and year without one, reusing the tenure's or else the person's earliest id.

    Otherwise a new id is generated. If late-arriving data shows that two people share an id, only the first reuses it.
    """
    components = connected_components(
        _match_transfers(tenures, match_teams).selectExpr(
            "tenure AS source", "other AS target"
        )
    )
    clustered = lookup_join(
        tenures, components, {"tenure": "node"}, {"person": "component"}, "left"
    )
    stints = clustered.withColumn("season", F.explode("spans.season")).join(
        existing_ids, _STINT_KEY, "left"
    )
    # These windows are not skewed by common names: each person, and so each id, has only a few rows per year.
    stints = stints.withColumn("person", F.coalesce("person", "tenure"))
    person_window = Window.partitionBy("person")
    id_window = Window.partitionBy(F.coalesce("player_id", "person"))
    id_owner = F.min(F.struct("season", "tenure", "person")).over(id_window)
    stints = stints.withColumn(
        "own_id", F.when(id_owner["person"] == F.col("person"), F.col("player_id"))
    )
    earliest_id = F.min(F.when(F.isnotnull("own_id"), F.struct("season", "own_id")))
    inherited_id = F.coalesce(
        earliest_id.over(Window.partitionBy("person", "tenure")),
        earliest_id.over(person_window),
    )["own_id"]
    first_unassigned = F.min(
        F.when(F.isnull("player_id"), F.struct("season", "team", "name"))
    ).over(person_window)
    assigned = stints.withColumn(
        "new_id", F.coalesce(inherited_id, F.md5(F.to_json(first_unassigned)))
    )
    return assigned.where("player_id IS NULL").selectExpr(
        *_STINT_KEY, "new_id AS player_id"
    )


def resolve_players(
    players: DataFrame, deliveries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return one row per spelling, team and year, with the resolved ``player_id`` and its most frequent spelling."""
    match_teams = truncate_lineage(_get_match_teams(players, deliveries))
    occurrences = truncate_lineage(
        _collect_name_occurrences(players, deliveries, match_teams)
    )
    id_table = warehouse.table(PLAYER_IDS)
    id_table.append(
        _assign_new_ids(
            truncate_lineage(_build_tenures(occurrences)), match_teams, id_table.read()
        )
    )

    resolved = occurrences.join(id_table.read(), _STINT_KEY)
    resolved = resolved.withColumn(
        "uses", F.sum("matches").over(Window.partitionBy("player_id", "player_name"))
    )
    canonical_name = F.first("player_name").over(
        Window.partitionBy("player_id").orderBy(F.desc("uses"), "player_name")
    )
    return resolved.select(
        "player_id",
        canonical_name.alias("usual_name"),
        "player_name",
        "team",
        "season",
        "matches",
    )
