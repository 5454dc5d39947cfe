"""Schema of the nested match document and the lineage columns that identify its source."""

from __future__ import annotations

from collections.abc import Iterable

from scorebook.schemas.spec import bigints, strings, struct_of

LINEAGE_COLUMNS = {
    "stg_file_name": "string",
    "stg_file_row_number": "bigint",
    "stg_file_hashkey": "string",
    "stg_modified_ts": "timestamp_ntz",
}
DOCUMENT_KEY = ("stg_file_name", "stg_file_row_number")
VERSION_KEY = (*DOCUMENT_KEY, "stg_modified_ts")
VERSION_COLUMNS = {name: LINEAGE_COLUMNS[name] for name in VERSION_KEY}

META_FIELDS = {"data_version": "string", "created": "date", "revision": "bigint"}

INFO_FIELDS = {
    **strings("match_type", "season", "team_type", "gender"),
    "overs": "bigint",
    **strings("city", "venue"),
    "dates": "array<string>",
    "teams": "array<string>",
    "event": struct_of({"name": "string", "match_number": "bigint"}),
    "officials": struct_of(
        dict.fromkeys(("match_referees", "tv_umpires", "umpires"), "array<string>")
    ),
    "outcome": struct_of(strings("winner", "result")),
    "toss": struct_of(strings("winner", "decision")),
    "players": "map<string, array<string>>",
}

BALL_FIELDS = {
    **strings("batter", "bowler", "non_striker"),
    "runs": struct_of(bigints("batter", "extras", "total")),
    "extras": "map<string, bigint>",
    "wickets": "array<struct<player_out: string, kind: string, fielders: array<struct<name: string>>>>",
}


def innings_type(ball_fields: Iterable[str] = BALL_FIELDS) -> str:
    """Return the SQL type of the ``innings`` column, optionally pruned to the given ball fields."""
    ball_struct = struct_of({name: BALL_FIELDS[name] for name in ball_fields})
    over_struct = struct_of({"over": "bigint", "deliveries": f"array<{ball_struct}>"})
    innings_struct = struct_of({"team": "string", "overs": f"array<{over_struct}>"})
    return f"array<{innings_struct}>"


ROOT_COLUMNS = {
    "meta": struct_of(META_FIELDS),
    "info": struct_of(INFO_FIELDS),
    "innings": innings_type(),
}
