"""Label rows by the conditions they satisfy."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def label_first_null_column(columns: Iterable[str]) -> Column:
    """Return ``missing_<column>`` for the first null column, or null if all columns are populated."""
    return F.coalesce(*(F.when(F.isnull(name), f"missing_{name}") for name in columns))
