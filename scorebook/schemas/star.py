"""Star schema for the consumption layer: ten dimension tables and two fact tables.

Misspelled column names such as ``refere`` and ``deleviry_id`` are kept because dashboards depend on them.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import TypeVar

from scorebook.schemas.spec import TableSpec, bigints, strings

Value = TypeVar("Value")

LAYER = "consumption"
SIDES = {"a": "first_team", "b": "second_team"}


def _build_dimension_spec(name: str, key: str, *attributes: str) -> TableSpec:
    return TableSpec(
        LAYER,
        name,
        {key: "bigint", **strings(*attributes)},
        key=key,
        required=(key, *attributes),
    )


def _expand_per_side(measures: Mapping[str, Value]) -> dict[str, Value]:
    return {
        f"{name}_by_team_{side}": value
        for side in SIDES
        for name, value in measures.items()
    }


REFEREE_DIM = _build_dimension_spec("referee_dim", "referee_id", "refere")
TV_UMPIRE_DIM = _build_dimension_spec("tv_umpire_dim", "tv_umpire_id", "tv_umpire")
UMPIRES_DIM = _build_dimension_spec("umpires_dim", "umpire_id", "umpire")
TEAM_DIM = _build_dimension_spec("team_dim", "team_id", "team_name")
SEASON_DIM = _build_dimension_spec("season_dim", "season_id", "season")
PLAYER_DIM = _build_dimension_spec(
    "player_dim", "player_id", "player_name", "team_name", "season_name"
)
MATCH_TYPE_DIM = _build_dimension_spec("match_type_dim", "match_type_id", "match_type")
PLAY_OFF_DIM = _build_dimension_spec("play_off_dim", "play_off_id", "play_offs")

DATE_DIM = TableSpec(
    LAYER,
    "date_dim",
    {
        "date_id": "bigint",
        "full_dt": "date",
        **bigints(
            "day", "month", "year", "quarter", "dayofweek", "dayofmonth", "dayofyear"
        ),
        "dayofweekname": "string",
        "isweekend": "boolean",
    },
    key="date_id",
    required=("date_id", "full_dt"),
    widths={"dayofweekname": 3},
)

VENUE_DETAIL_COLUMNS = {
    **strings("state", "country", "continent", "end_names"),
    "capacity": "bigint",
    "pitch": "string",
    "flood_light": "boolean",
    "established_dt": "date",
    **strings("playing_area", "other_sports", "curator"),
    "lattitude": "decimal(10,6)",
    "longitude": "decimal(10,6)",
}

VENUE_DIM = TableSpec(
    LAYER,
    "venue_dim",
    {"venue_id": "bigint", **strings("venue_name", "city"), **VENUE_DETAIL_COLUMNS},
    key="venue_id",
    required=("venue_id", "venue_name", "city"),
)

# Batting measures recorded for each side of a match, with their maximum number of digits.
SIDE_MEASURE_DIGITS = {
    "overs_played": 2,
    "bowls_played": 3,
    "extra_bowls_played": 3,
    "extra_runs_scored": 3,
    "fours": 3,
    "sixes": 3,
    "total_score": 3,
    "wicket_lost": 2,
}

_MATCH_FOREIGN_KEYS = {
    "season_id": SEASON_DIM,
    "play_off_id": PLAY_OFF_DIM,
    "date_id": DATE_DIM,
    "referee_id": REFEREE_DIM,
    "tv_umpire_id": TV_UMPIRE_DIM,
    "umpire_id1": UMPIRES_DIM,
    "umpire_id2": UMPIRES_DIM,
    "team_a_id": TEAM_DIM,
    "team_b_id": TEAM_DIM,
    "venue_id": VENUE_DIM,
    "match_type_id": MATCH_TYPE_DIM,
}

MATCH_FACT = TableSpec(
    LAYER,
    "match_fact",
    {
        **bigints("match_id", "season_id", "season_match", "play_off_id", "date_id"),
        **bigints("referee_id", "tv_umpire_id", "umpire_id1", "umpire_id2"),
        **bigints(
            "team_a_id",
            "team_b_id",
            "venue_id",
            "match_type_id",
            "total_overs",
            "balls_per_over",
        ),
        **_expand_per_side(bigints(*SIDE_MEASURE_DIGITS)),
        "toss_winner_team_id": "bigint",
        **strings("toss_decision", "match_result"),
        "winner_team_id": "bigint",
    },
    key="match_id",
    required=("match_id", *_MATCH_FOREIGN_KEYS, "match_result"),
    parents={
        **_MATCH_FOREIGN_KEYS,
        "toss_winner_team_id": TEAM_DIM,
        "winner_team_id": TEAM_DIM,
    },
    widths={
        "season_match": 3,
        "total_overs": 3,
        "balls_per_over": 1,
        **_expand_per_side(SIDE_MEASURE_DIGITS),
    },
)

DELIVERY_FACT = TableSpec(
    LAYER,
    "delivery_fact",
    {
        **bigints(
            "deleviry_id",
            "match_id",
            "team_id",
            "bowler_id",
            "batter_id",
            "non_striker_id",
        ),
        **bigints("over", "runs", "extra_runs"),
        **strings("extya_type", "player_out", "player_out_kind"),
    },
    required=(
        "deleviry_id",
        "match_id",
        "team_id",
        "bowler_id",
        "batter_id",
        "non_striker_id",
    ),
    parents={
        "match_id": MATCH_FACT,
        "team_id": TEAM_DIM,
        "bowler_id": PLAYER_DIM,
        "batter_id": PLAYER_DIM,
        "non_striker_id": PLAYER_DIM,
    },
    widths={"extya_type": 255, "player_out": 255, "player_out_kind": 255},
)

UNRESOLVED_DELIVERIES = TableSpec(
    "quarantine", "unresolved_deliveries", {**DELIVERY_FACT.columns, "reason": "string"}
)

STAR_TABLES = (
    DATE_DIM,
    REFEREE_DIM,
    TV_UMPIRE_DIM,
    UMPIRES_DIM,
    TEAM_DIM,
    SEASON_DIM,
    PLAYER_DIM,
    VENUE_DIM,
    MATCH_TYPE_DIM,
    PLAY_OFF_DIM,
    MATCH_FACT,
    DELIVERY_FACT,
)
