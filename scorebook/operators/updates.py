"""SQL UPDATE as DataFrame transformations. Parquet cannot be updated in place, so the result must be rewritten."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.joins import lookup_join


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns in the rows where ``condition`` is true. Rows where it is false or null are unchanged."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    target_column: str,
    source_column: str,
) -> DataFrame:
    """Set ``target_column`` to the non-null ``source_column`` from ``lookup_df``. Each row must match at most once."""
    joined_df = lookup_join(df, lookup_df, on, {"_replacement": source_column}, "left")
    return joined_df.withColumn(
        target_column, F.coalesce("_replacement", target_column)
    ).select(*df.columns)
