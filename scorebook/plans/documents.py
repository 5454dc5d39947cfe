"""Flattened views of typed match documents. Each preserves its input columns and requires no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.cricket import (
    NOT_APPLICABLE,
    PLAYER_ROLES,
    parse_document_date,
)
from scorebook.functions.labels import label_first_null_column
from scorebook.functions.lists import length_of, sum_array
from scorebook.functions.text import extract_start_year, strip_json_punctuation
from scorebook.operators.reshape import flatten, flatten_map

# Maps result values in the source feeds to report labels. Unmapped values pass through unchanged.
RESULT_LABELS = {"tie": "Tie", "no result": "No Result"}
RESULT_DECLARED = "Result Declared"

# Output columns that are copied unchanged, mapped to their paths in a document or a flattened ball.
_MATCH_FIELDS = {
    **{
        name: f"info.{name}"
        for name in ("match_type", "season", "team_type", "overs", "city", "gender")
    },
    "event_name": "info.event.name",
    "season_match_number": "info.event.match_number",
    "first_team": "get(info.teams, 0)",
    "second_team": "get(info.teams, 1)",
    "toss_winner": "info.toss.winner",
}
_BALL_FIELDS = {
    **{role: f"ball.{role}" for role in PLAYER_ROLES},
    "runs": "ball.runs.batter",
    "extras": "ball.runs.extras",
    "total": "ball.runs.total",
}
_EVENT_FIELDS = {
    "extra_type": "extra.key",
    "extra_runs": "extra.value",
    "player_out": "wicket.player_out",
    "player_out_kind": "wicket.kind",
}


def _paths_to_columns(field_paths: Mapping[str, str]) -> dict[str, Column]:
    return {name: F.expr(path) for name, path in field_paths.items()}


def balls_in(innings: Column) -> Column:
    """Count the balls in one element of the ``innings`` array."""
    return sum_array(innings["overs"], lambda over: length_of(over["deliveries"]))


def runs_in(innings: Column) -> Column:
    """Sum the runs, including extras, in one element of the ``innings`` array."""
    return sum_array(
        innings["overs"], lambda over: sum_array(over["deliveries"]["runs"]["total"])
    )


def concat_names(officials: Column | str) -> Column:
    """Join an array of officials' names into the single string used to store them."""
    return strip_json_punctuation(F.array_join(officials, ","))


def with_match_attributes(documents: DataFrame) -> DataFrame:
    """Add the match attributes as top-level columns and classify the result."""
    raw_result = F.col("info.outcome.result")
    result = F.when(F.isnotnull("info.outcome.winner"), RESULT_DECLARED)
    for raw_value, label in RESULT_LABELS.items():
        result = result.when(raw_result == raw_value, label)
    derived_columns = {
        "match_date": parse_document_date(),
        "venue": strip_json_punctuation("info.venue"),
        "match_refree": concat_names("info.officials.match_referees"),
        "tv_umpire": concat_names("info.officials.tv_umpires"),
        "umpire1": strip_json_punctuation(F.get("info.officials.umpires", 0)),
        "umpire2": strip_json_punctuation(F.get("info.officials.umpires", 1)),
        "matach_result": result.otherwise(raw_result),
        "winner": F.coalesce("info.outcome.winner", F.lit(NOT_APPLICABLE)),
        "toss_decision": F.initcap("info.toss.decision"),
    }
    return documents.withColumns(_paths_to_columns(_MATCH_FIELDS) | derived_columns)


def explode_innings(documents: DataFrame) -> DataFrame:
    """Return one row per innings, with the struct ``one_innings`` and its position ``innings_no``."""
    return flatten(documents, "innings", "one_innings", "innings_no").drop("innings")


def explode_balls(documents: DataFrame) -> DataFrame:
    """Return one row per ball, with the struct ``ball``.

    ``innings_no``, ``over_pos`` and ``ball_no`` are 1-based array positions, ``over_no`` is the over
    number recorded in the document and ``team_name`` is the batting team.
    """
    innings_df = explode_innings(documents).withColumn(
        "team_name", F.col("one_innings.team")
    )
    overs_df = flatten(
        innings_df, "one_innings.overs", "one_over", "over_pos"
    ).withColumn("over_no", F.col("one_over.over"))
    return flatten(overs_df, "one_over.deliveries", "ball", "ball_no").drop(
        "one_innings", "one_over"
    )


def flatten_balls(documents: DataFrame) -> DataFrame:
    """Return the rows of :func:`explode_balls` with player and run columns and a ``wickets`` count."""
    return explode_balls(documents).withColumns(
        {**_paths_to_columns(_BALL_FIELDS), "wickets": length_of("ball.wickets")}
    )


def _season_year() -> Column:
    return extract_start_year(F.col("info.season"))


def _count_if_not_null(required_col: Column, row_count: Column | int) -> Column:
    return F.when(required_col.isNotNull(), row_count).otherwise(0)


def _flatten_with_offsets(
    df: DataFrame,
    array_col: str,
    element_col: str,
    position_col: str,
    count_valid_rows: Callable[[Column], Column],
) -> DataFrame:
    """Apply :func:`flatten` and offset ``place`` by the number of valid rows from preceding array elements."""
    exploded_df = flatten(
        df.withColumn("counts", F.transform(array_col, count_valid_rows)),
        array_col,
        element_col,
        position_col,
    )
    offset = sum_array(F.slice("counts", 1, F.col(position_col).cast("int") - 1))
    return exploded_df.withColumn("place", F.col("place") + offset).drop("counts")


def _count_named_players(squad: Column) -> Column:
    return length_of(F.array_compact(squad["value"]))


def listed_players() -> Column:
    """Count the squad entries in a document, including those with a null name."""
    return sum_array(F.map_values("info.players"), length_of)


def complete_player_rows() -> Column:
    """Count a document's valid :func:`player_rows`, i.e. those with a null ``reason``."""
    return _count_if_not_null(
        _season_year(), sum_array(F.map_entries("info.players"), _count_named_players)
    )


def player_rows(documents: DataFrame) -> DataFrame:
    """Return one row per listed player, with a rejection ``reason`` if a required value is missing.

    ``place`` numbers each document's valid rows from 1, ordered by team name and then array position.
    """
    sorted_squads = F.sort_array(F.map_entries("info.players"))
    base_df = documents.withColumns(
        {"season": _season_year(), "place": F.lit(1), "squads": sorted_squads}
    )
    squads_df = _flatten_with_offsets(
        base_df, "squads", "squad", "team_no", _count_named_players
    )
    names_df = _flatten_with_offsets(
        squads_df,
        "squad.value",
        "player_name",
        "list_place",
        lambda name: _count_if_not_null(name, 1),
    )
    players_df = names_df.withColumns(
        {
            "team": F.col("squad.key"),
            "player_name": strip_json_punctuation("player_name"),
        }
    )
    return players_df.withColumn(
        "reason", label_first_null_column(["season", "player_name"])
    )


def _count_ball_rows(ball: Column) -> Column:
    row_count = F.greatest(F.size(ball["extras"]), F.lit(1)) * F.greatest(
        F.size(ball["wickets"]), F.lit(1)
    )
    for role in PLAYER_ROLES:
        row_count = _count_if_not_null(ball[role], row_count)
    return row_count


def _count_over_rows(over: Column) -> Column:
    return _count_if_not_null(
        over["over"], sum_array(over["deliveries"], _count_ball_rows)
    )


def _count_innings_rows(innings: Column) -> Column:
    return _count_if_not_null(
        innings["team"], sum_array(innings["overs"], _count_over_rows)
    )


def listed_balls() -> Column:
    """Count the balls in a document, including those with missing values."""
    return sum_array("innings", balls_in)


def complete_delivery_rows() -> Column:
    """Count a document's valid :func:`delivery_rows` (null ``reason``) without exploding it."""
    return _count_if_not_null(_season_year(), sum_array("innings", _count_innings_rows))


def delivery_rows(documents: DataFrame) -> DataFrame:
    """Return one row per ball, extra type and wicket, with a rejection ``reason`` if a required value is missing.

    ``place`` numbers each document's valid rows from 1 in playing order and is computed without a sort.
    """
    df = documents.withColumns({"season": _season_year(), "place": F.lit(0)})
    df = _flatten_with_offsets(
        df, "innings", "one_innings", "innings_no", _count_innings_rows
    )
    df = df.withColumn("team_name", F.col("one_innings.team"))
    df = _flatten_with_offsets(
        df, "one_innings.overs", "one_over", "over_pos", _count_over_rows
    )
    df = df.withColumn("over_no", F.col("one_over.over"))
    df = _flatten_with_offsets(
        df, "one_over.deliveries", "ball", "ball_no", _count_ball_rows
    )
    df = flatten_map(df, "ball.extras", "extra", "extra_no", keep_empty=True)
    df = flatten(df, "ball.wickets", "wicket", "wicket_no", keep_empty=True)
    derived_columns = {
        "player_out_fielders": F.array_join("wicket.fielders.name", ","),
        "place": F.expr(
            "place + (extra_no - 1) * greatest(size(ball.wickets), 1) + wicket_no"
        ),
    }
    df = df.withColumns(
        _paths_to_columns(_BALL_FIELDS | _EVENT_FIELDS) | derived_columns
    )
    return df.withColumn(
        "reason",
        label_first_null_column(["season", "team_name", "over_no", *PLAYER_ROLES]),
    )
