"""Calendar attributes that do not depend on the session time zone or locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SATURDAY = 6


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return iso_weekday(day) >= SATURDAY


def truncate_to_week(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def to_hour_key(timestamp: Column | str) -> Column:
    """Convert a timestamp to a (date, hour) struct that sorts chronologically."""
    return F.struct(F.to_date(timestamp), F.hour(timestamp))
