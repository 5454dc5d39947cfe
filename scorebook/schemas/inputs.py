"""Input table schemas. Misspelled column names are kept because dashboards depend on them."""

from scorebook.schemas.documents import LINEAGE_COLUMNS, ROOT_COLUMNS
from scorebook.schemas.spec import TableSpec, bigints, strings

MATCH_FILES = TableSpec(
    "input",
    "match_files",
    {**strings("file_name", "file_text"), "modified_ts": "timestamp_ntz"},
)

MATCH_RESENDS = TableSpec("input", "match_resends", MATCH_FILES.columns)

MATCH_RAW = TableSpec("input", "match_raw", {**LINEAGE_COLUMNS, **ROOT_COLUMNS})

MATCH_HEADERS = TableSpec(
    "input",
    "match_headers",
    {
        "match_number": "bigint",
        **strings("event_name", "match_type"),
        "season_match_number": "bigint",
        **strings("season", "team_type"),
        "overs": "bigint",
        **strings("city", "venue", "match_refree", "tv_umpire", "umpire1", "umpire2"),
        "match_date": "date",
        **strings("gender", "first_team", "second_team"),
        **strings("matach_result", "winner", "toss_winner", "toss_decision"),
        **LINEAGE_COLUMNS,
    },
    key="match_number",
)

MATCH_PLAYERS = TableSpec(
    "input",
    "match_players",
    {
        **bigints("roster_id", "match_number", "season"),
        **strings("team", "player_name"),
        **LINEAGE_COLUMNS,
    },
    key="roster_id",
)

MATCH_DELIVERIES = TableSpec(
    "input",
    "match_deliveries",
    {
        **bigints("delivery_id", "match_id", "season"),
        "team_name": "string",
        **bigints("innings_no", "over_no", "ball_no", "extra_no", "wicket_no"),
        **strings("bowler", "batter", "non_striker"),
        **bigints("runs", "extras", "total"),
        "extra_type": "string",
        "extra_runs": "bigint",
        **strings("player_out", "player_out_kind"),
        "player_out_fielders": "array<string>",
        **LINEAGE_COLUMNS,
    },
    key="delivery_id",
)

VENUE_RULES = TableSpec(
    "input",
    "venue_rules",
    {"rule_id": "bigint", **strings("rule_kind", "venue", "city", "new_value")},
    key="rule_id",
)

VENUE_SHEETS = TableSpec(
    "input",
    "venue_sheets",
    {
        "sheet_id": "bigint",
        **strings(
            "venue_name",
            "city",
            "state_name",
            "country",
            "continent",
            "end_names",
            "capacity",
        ),
        **strings(
            "pitch",
            "flood_light",
            "established_dt",
            "playing_area",
            "other_sports",
            "curator",
        ),
        **strings("lattitude", "longitude"),
        "updated_ts": "timestamp_ntz",
    },
)
