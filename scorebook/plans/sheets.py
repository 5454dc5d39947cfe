"""Parse manually entered venue sheets and use them to enrich the venue dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.text import to_count, to_day, to_degrees, to_flag
from scorebook.operators.ranking import first_per_group
from scorebook.operators.reshape import stack
from scorebook.schemas.audit import UNREADABLE_VALUES
from scorebook.schemas.spec import TableSpec, strings
from scorebook.schemas.star import VENUE_DETAIL_COLUMNS, VENUE_DIM
from scorebook.sources.tables import Warehouse

TYPED_SHEETS = TableSpec(
    "clean",
    "venue_sheets_typed",
    {
        "sheet_id": "bigint",
        **strings("venue_name", "city"),
        **VENUE_DETAIL_COLUMNS,
        "bad_values": "bigint",
    },
    key="sheet_id",
    required=("sheet_id",),
)

# The venue dimension plus the ID of each row's source sheet. Both specs refer to the same table.
ENRICHED_VENUE_DIM = VENUE_DIM.with_columns({**VENUE_DIM.columns, "sheet_id": "bigint"})

_VENUE_KEY = ["venue_name", "city"]

COLUMN_PARSERS = {
    "capacity": to_count,
    "flood_light": to_flag,
    "established_dt": to_day,
    "lattitude": to_degrees,
    "longitude": to_degrees,
}


def _parse_column(name: str) -> Column:
    return COLUMN_PARSERS[name](F.trim(name))


def _unparseable_text(name: str) -> Column:
    """Return the original text if it is non-blank and fails to parse, otherwise null."""
    return F.when((F.trim(name) != "") & _parse_column(name).isNull(), F.col(name))


def parse_sheets(sheets: DataFrame) -> DataFrame:
    """Parse the five non-string columns. Unparseable values become null and are counted in ``bad_values``."""
    bad_values = F.size(
        F.array_compact(F.array(*(_unparseable_text(name) for name in COLUMN_PARSERS)))
    )
    parsed_df = sheets.withColumns(
        {
            "bad_values": bad_values,
            **{name: _parse_column(name) for name in COLUMN_PARSERS},
        }
    )
    return parsed_df.withColumnRenamed("state_name", "state")


def find_unparseable_values(sheets: DataFrame) -> DataFrame:
    """Return one row per value that :func:`parse_sheets` cannot parse, with its original text."""
    records = (
        {"column_name": F.lit(name), "original_text": _unparseable_text(name)}
        for name in COLUMN_PARSERS
    )
    return sheets.select("sheet_id", stack(*records)).filter(
        "original_text IS NOT NULL"
    )


def insert_sheets(sheets: DataFrame, warehouse: Warehouse) -> None:
    """Append new sheets to the typed table and record their unparseable values in the audit table."""
    table = warehouse.table(TYPED_SHEETS)
    new_sheets = sheets.distinct().join(table.read(), "sheet_id", "left_anti")
    segment = f"insert-{table.version() + 1}"
    warehouse.table(UNREADABLE_VALUES).append(
        find_unparseable_values(new_sheets), segment
    )
    table.append(parse_sheets(new_sheets), segment)


def get_latest_sheets(sheets: DataFrame) -> DataFrame:
    """Return the latest sheet for each venue. Null timestamps rank as oldest, and the highest ID breaks ties."""
    newest_first = [F.desc_nulls_last("updated_ts"), F.desc("sheet_id")]
    return first_per_group(sheets.dropna(subset=_VENUE_KEY), _VENUE_KEY, newest_first)


def enrich_venues(sheets: DataFrame, warehouse: Warehouse) -> None:
    """Update the venue dimension's attributes from each venue's latest sheet, preserving its IDs and members."""
    table = warehouse.table(ENRICHED_VENUE_DIM)
    table.replace(
        table.read()
        .select("venue_id", *_VENUE_KEY)
        .join(parse_sheets(get_latest_sheets(sheets)), _VENUE_KEY, "left")
    )
