"""Window aggregates over preceding rows, without sorting all rows of a key in one task.

Each key's rows are partitioned into periods. Every period is processed independently, and only its
small closing state is carried forward to later periods of the same key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _concat_last_n(n: int, *arrays: Column | str) -> Column:
    concatenated = F.concat(*arrays)
    return F.slice(concatenated, F.greatest(F.size(concatenated) - n + 1, F.lit(1)), n)


def with_history(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    period: Column,
    totals: Mapping[str, Column] | None = None,
    recent: Mapping[str, tuple[Column, int]] | None = None,
) -> DataFrame:
    """Add running totals and the most recent values over preceding rows with the same ``keys``.

    Args:
        df: The input rows. Keys, periods and values must not be null.
        keys: The columns to partition by.
        order: The columns that order the rows of each key, without ties.
        period: A coarse bucket that is non-decreasing in ``order``, such as the week of a date.
        totals: Maps each output column to the value to sum over all preceding rows.
        recent: Maps each output column to a value and how many preceding values to collect, oldest first.
    """
    totals, recent = totals or {}, recent or {}
    period_window = Window.partitionBy(*keys, "_period").orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy("_period")

    local_exprs = {}
    opening_exprs = {}
    output_exprs = {}
    for name, value in totals.items():
        closing = F.col(name) + value
        local_exprs[name] = (
            F.sum(value).over(period_window.rowsBetween(Window.unboundedPreceding, 0))
            - value
        )
        opening_exprs[name] = (
            F.sum(closing).over(key_window.rowsBetween(Window.unboundedPreceding, 0))
            - closing
        )
        output_exprs[name] = F.col(f"_opening_{name}") + F.col(name)
    for name, (value, n) in recent.items():
        closing = F.array_append(name, value)
        local_exprs[name] = F.collect_list(value).over(
            period_window.rowsBetween(-n, -1)
        )
        opening_exprs[name] = _concat_last_n(
            n, F.flatten(F.collect_list(closing).over(key_window.rowsBetween(-n, -1)))
        )
        output_exprs[name] = _concat_last_n(n, f"_opening_{name}", name)

    is_last = F.lead("_period").over(period_window).isNull()
    local_df = df.withColumn("_period", period).withColumns(
        {**local_exprs, "_is_last": is_last}
    )
    opening_states = local_df.filter("_is_last").select(
        *keys,
        "_period",
        *(state.alias(f"_opening_{name}") for name, state in opening_exprs.items()),
    )
    # The rows are already sorted by key and period, so a sort-merge join shuffles only the opening states.
    joined = local_df.join(opening_states.hint("merge"), [*keys, "_period"])
    return joined.select(
        *df.columns, *(value.alias(name) for name, value in output_exprs.items())
    )
