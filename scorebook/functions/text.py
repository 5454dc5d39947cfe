"""Strict string parsers. Each returns null where Spark's built-in cast would coerce invalid input or fail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS_PATTERN = r"\A[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Stray JSON punctuation that upstream feeds leave in names.
JSON_PUNCTUATION = '"[]'


def to_count(text: Column) -> Column:
    """Parse a string of ASCII digits as a 64-bit integer."""
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def to_flag(text: Column) -> Column:
    """Parse ``1`` as true and ``0`` as false."""
    return F.when(text.isin("0", "1"), text == "1")


def to_day(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def to_degrees(text: Column) -> Column:
    """Parse a plain decimal with absolute value below 10000, rounding half away from zero to six places."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(10,6)"))


def extract_start_year(season_label: Column) -> Column:
    """Extract the start year from a season label such as ``2009/10``."""
    return F.when(
        season_label.rlike(r"\A[0-9]{4}"),
        F.substring(season_label, 1, 4).try_cast("bigint"),
    )


def strip_json_punctuation(text: Column | str) -> Column:
    """Remove double quotes and square brackets from a string."""
    return F.translate(text, JSON_PUNCTUATION, "")
