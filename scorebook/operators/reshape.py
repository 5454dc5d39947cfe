"""Narrow transformations that reshape DataFrames without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Conform to ``schema`` by column name: cast, reorder, drop extra columns and fill missing ones with null."""
    existing_columns = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in schema
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def conform_to_schema_by_position(
    df: DataFrame, schema: Mapping[str, str]
) -> DataFrame:
    """Conform to ``schema`` by column position, ignoring the existing column names."""
    return conform_to_schema(df.toDF(*schema), schema)


def flatten(
    df: DataFrame,
    array_column: Column | str,
    item_column: str,
    position_column: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode ``array_column`` into one row per element, adding ``item_column`` and a 1-based ``position_column``.

    A null or empty array produces no rows or, with ``keep_empty``, one null item at position 1.
    """
    # posexplode_outer keeps Spark from inferring a filter that would evaluate the array a second time.
    exploded_df = df.select(
        "*", F.posexplode_outer(array_column).alias(position_column, item_column)
    )
    if not keep_empty:
        exploded_df = exploded_df.filter(f"{position_column} IS NOT NULL")
    return exploded_df.withColumn(
        position_column, F.expr(f"coalesce({position_column}, 0) + 1L")
    )


def flatten_map(
    df: DataFrame,
    map_column: str,
    entry_column: str,
    position_column: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode a map like :func:`flatten`. ``entry_column`` is a key-value struct, and positions follow key order."""
    return flatten(
        df,
        F.sort_array(F.map_entries(map_column)),
        entry_column,
        position_column,
        keep_empty,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def stack(*records: Mapping[str, Column]) -> Column:
    """Return a generator expression for ``select`` that expands each input row into one row per record."""
    structs = (
        F.struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))
