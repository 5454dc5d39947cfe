"""Literals for complex types."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: Any, kind: str) -> Column:
    """Convert a list or dict to a single literal of SQL type ``kind``, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), kind, {"mode": "FAILFAST"})
