"""Sums and ratios with the null handling required for scorecards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def ratio(numerator: str, denominator: str, per: int = 1) -> Column:
    """Return ``numerator * per / denominator``, or null if the denominator is not positive."""
    return F.when(F.col(denominator) > 0, F.col(numerator) * per / F.col(denominator))
