"""Reference implementation that parses and casts landing files using only Python's JSON parser."""

import json
import re
from datetime import date
from hashlib import sha256

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from scorebook.definitions import load_sql_definition
from scorebook.schemas.documents import ROOT_COLUMNS
from scorebook.schemas.inputs import MATCH_RAW
from scorebook.schemas.spec import struct_of
from tests.support.frames import make_arrow_table


def parse_loadable_documents(files):
    """Yield ``(file, row_number, document)`` for each document that has all three root fields."""
    for file in files:
        try:
            parsed = json.loads(file["file_text"])
        except ValueError:
            continue
        for row_number, document in enumerate(
            parsed if isinstance(parsed, list) else [parsed], start=1
        ):
            if not isinstance(document, dict) or document.get("info") is None:
                continue
            if isinstance(document.get("meta"), dict) and isinstance(
                document.get("innings"), list
            ):
                yield file, row_number, document


def _parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def cast_value(value, kind):
    match kind, value:
        case _, (None | True | False | "" | "null" | "I\n"):
            return None
        case StructType(), dict():
            return {
                field.name: cast_value(value.get(field.name), field.dataType)
                for field in kind
            }
        case MapType(), dict():
            return {
                key: cast_value(item, kind.valueType) for key, item in value.items()
            }
        case ArrayType(), list():
            return [cast_value(item, kind.elementType) for item in value]
        case StringType(), (str() | int()):
            return str(value)
        case LongType(), (str() | int()) if isinstance(value, int) or re.fullmatch(
            "[0-9]+", value
        ):
            return int(value) if -(2**63) <= int(value) < 2**63 else None
        case DateType(), str():
            return _parse_date(value)
    return None


def parse_typed_documents(files):
    """Parse the files into records with the match_raw schema."""
    schema = DataType.fromDDL(struct_of(ROOT_COLUMNS))
    return [
        {
            "stg_file_name": file["file_name"],
            "stg_file_row_number": row_number,
            "stg_file_hashkey": sha256(file["file_text"].encode()).hexdigest(),
            "stg_modified_ts": file["modified_ts"],
            **cast_value(document, schema),
        }
        for file, row_number, document in parse_loadable_documents(files)
    ]


def register_clean_layer(connection, files):
    """Register match_raw and the three flattened views derived from ``files``, and return the connection."""
    connection.from_arrow(
        make_arrow_table(MATCH_RAW, parse_typed_documents(files))
    ).create_view("match_raw")
    definitions_by_view = {
        "match_headers": "match_details_clean",
        "match_players": "player_roster_clean",
        "match_deliveries": "delivery_clean",
    }
    for view, definition_name in definitions_by_view.items():
        connection.from_arrow(
            connection.sql(load_sql_definition(definition_name)).to_arrow_table()
        ).create_view(view)
    return connection
