"""Schemas for the raw and clean layers and the quarantine tables for their rejected records."""

from scorebook.schemas.documents import LINEAGE_COLUMNS, ROOT_COLUMNS
from scorebook.schemas.inputs import MATCH_DELIVERIES, MATCH_HEADERS, MATCH_PLAYERS
from scorebook.schemas.spec import TableSpec, bigints, strings

RAW_MATCHES = TableSpec(
    "raw",
    "match_raw_tbl",
    {**dict.fromkeys(ROOT_COLUMNS, "variant"), **LINEAGE_COLUMNS},
    required=(*ROOT_COLUMNS, *LINEAGE_COLUMNS),
)

LOAD_HISTORY = TableSpec(
    "raw",
    "load_history",
    {
        **strings("stg_file_name", "stg_file_hashkey"),
        **bigints("run_no", "documents", "size_bytes"),
        "stg_modified_ts": LINEAGE_COLUMNS["stg_modified_ts"],
    },
)

CLEAN_MATCHES = TableSpec(
    "clean",
    "match_details_clean",
    {**MATCH_HEADERS.columns, "play_offs": "string"},
    key="match_number",
    required=("match_number",),
)

# The same table before playoff labels are added.
UNLABELLED_MATCHES = CLEAN_MATCHES.with_columns(MATCH_HEADERS.columns)

CLEAN_PLAYERS = TableSpec(
    "clean",
    "player_clean_tbl",
    MATCH_PLAYERS.columns,
    key="roster_id",
    required=("roster_id", "match_number", "season", "team", "player_name"),
    parents={"match_number": CLEAN_MATCHES},
)

CLEAN_DELIVERIES = TableSpec(
    "clean",
    "delivery_clean_tbl",
    {**MATCH_DELIVERIES.columns, "player_out_fielders": "string"},
    key="delivery_id",
    required=(
        "delivery_id",
        "match_id",
        "season",
        "team_name",
        "over_no",
        "bowler",
        "batter",
        "non_striker",
    ),
    parents={"match_id": CLEAN_MATCHES},
)

REJECTED_DOCUMENTS = TableSpec(
    "quarantine",
    "rejected_documents",
    {**LINEAGE_COLUMNS, **strings("reason", "rejected_text")},
)
REJECTED_PLAYERS = TableSpec(
    "quarantine", "rejected_players", {**CLEAN_PLAYERS.columns, "reason": "string"}
)
REJECTED_DELIVERIES = TableSpec(
    "quarantine",
    "rejected_deliveries",
    {**CLEAN_DELIVERIES.columns, "reason": "string"},
)
