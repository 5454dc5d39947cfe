"""Null-safe size and sum functions that treat a null collection as empty."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def length_of(collection: Column | str) -> Column:
    """Return the number of elements in an array or map."""
    return F.greatest(F.size(collection), F.lit(0)).cast("bigint")


def sum_array(
    array_col: Column | str, value_fn: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Sum the integer results of ``value_fn`` over an array, treating nulls as 0."""
    zero = F.lit(0).cast("bigint")
    return F.coalesce(
        F.aggregate(
            array_col, zero, lambda acc, x: acc + F.coalesce(value_fn(x), zero)
        ),
        zero,
    )
