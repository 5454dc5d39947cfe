"""Schemas for the audit reports that build jobs write alongside their output tables."""

from scorebook.schemas.spec import TableSpec, bigints, strings

FINDING_COLUMNS = {
    **strings("check_name", "table_name", "column_name"),
    "violations": "bigint",
}

CLEAN_CHECKS = TableSpec("audit", "clean_checks", FINDING_COLUMNS)
STAR_CHECKS = TableSpec("audit", "star_checks", FINDING_COLUMNS)

ROW_COUNTS = TableSpec(
    "audit",
    "row_counts",
    {"check_name": "string", **bigints("expected", "actual", "difference")},
)

DROPPED_MATCHES = TableSpec(
    "audit",
    "dropped_matches",
    {"match_number": "bigint", **strings("reason", "stg_file_name")},
)

INCOMPLETE_VENUES = TableSpec(
    "audit", "incomplete_venues", {**strings("venue", "city"), "matches": "bigint"}
)

UNREADABLE_VALUES = TableSpec(
    "audit",
    "unreadable_sheet_values",
    {"sheet_id": "bigint", **strings("column_name", "original_text")},
)
