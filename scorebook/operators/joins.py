"""Join helpers shared across jobs.

Dimensions grow with the data, so none is broadcast without a size check. Either Spark compares its size with
the session's threshold, or :func:`fits_in_broadcast` measures it. Larger dimensions use a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.reshape import stack, union_all
from scorebook.operators.sizing import estimate_num_partitions
from scorebook.sources.scratch import interim_table

# Number of salt buckets that the rows of one key are spread across.
NUM_SALT_BUCKETS = 1024

# A broadcast of this size is still far cheaper than shuffling a table a hundred times as large.
BROADCAST_BYTES = 64 * 2**20

# Rows whose ids differ only in this many low bits form one block in lookup_by_block.
BLOCK_BITS = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    output_columns: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Add columns from ``lookup_df`` to ``df``. The same lookup table can be joined in any number of roles.

    Args:
        df: The DataFrame to enrich.
        lookup_df: The lookup table. A row with several matches is repeated once per match.
        on: Maps each join key in ``df`` to the corresponding column in ``lookup_df``.
        output_columns: Maps each new column name to its source column in ``lookup_df``.
        how: ``inner`` drops unmatched rows and ``left`` keeps them.
    """
    aliased_df = lookup_df.selectExpr(
        *(
            f"`{source}` AS `{name}`"
            for name, source in {**on, **output_columns}.items()
        )
    )
    return df.join(aliased_df, list(on), how)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    output_columns: Mapping[str, str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a :func:`lookup_join` that tolerates skewed join keys. ``df`` is read twice.

    Rows are salted by hashing the ``spread_by`` columns, which should vary within a key. Each
    distinct combination of key and salt is looked up once.
    """
    salted_df = _with_salt(df, spread_by)
    matched_df = lookup_join(
        salted_df.select(*on, "_slice").distinct(), lookup_df, on, output_columns
    )
    return join_null_safe(salted_df, matched_df, [*on, "_slice"], how).drop("_slice")


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_slice", F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALT_BUCKETS))
    )


def fits_in_broadcast(*tables: DataFrame) -> bool:
    """Return whether the combined size of flat tables, estimated row by row, is small enough to broadcast."""
    if (
        tables[0]
        .sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .startswith("-")
    ):
        return False
    size_dfs = []
    for df in tables:
        string_sizes = [
            f"coalesce(octet_length(`{name}`), 0)"
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        size_dfs.append(
            df.selectExpr(
                " + ".join([f"8L * {len(df.columns) + 1}", *string_sizes]) + " AS bytes"
            )
        )
    return (
        reduce(DataFrame.union, size_dfs).select(F.sum("bytes")).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a flat DataFrame if its measured size is within the limit."""
    return F.broadcast(df) if fits_in_broadcast(df) else df


class DimensionRole(NamedTuple):
    """One role of a role-playing dimension: its table, source-to-dimension join keys and id column."""

    table: DataFrame
    on: Mapping[str, str]
    id_column: str


def lookup_role_ids(
    df: DataFrame, row_id: str, roles: Mapping[str, DimensionRole]
) -> DataFrame:
    """Add a column per role with the id of the single matching dimension row, or null if there is none.

    Small dimensions are broadcast. Otherwise the keys of all roles are unpivoted into narrow rows and
    joined to each dimension once, salted against skew, and ``df`` is shuffled once, on its unique id.
    """
    dimensions = {id(role.table): role for role in roles.values()}
    if fits_in_broadcast(*(role.table for role in dimensions.values())):
        for name, role in roles.items():
            df = lookup_join(
                df, F.broadcast(role.table), role.on, {name: role.id_column}, "left"
            )
        return df

    def build_join_key(role: DimensionRole, columns: Iterable[str]) -> Column:
        dimension_index = list(dimensions).index(id(role.table))
        return F.array(
            F.lit(str(dimension_index)),
            *(F.col(name).cast("string") for name in columns),
        ).alias("key")

    def select_dimension_keys(role: DimensionRole) -> DataFrame:
        non_null_df = role.table.dropna(subset=list(role.on.values()))
        return non_null_df.select(
            build_join_key(role, role.on.values()), F.col(role.id_column).alias("id")
        )

    role_keys = stack(
        *(
            {"role": F.lit(name), "key": build_join_key(role, role.on)}
            for name, role in roles.items()
        )
    )
    lookup_df = union_all(map(select_dimension_keys, dimensions.values()))
    matched_df = salted_lookup_join(
        df.select(row_id, role_keys), lookup_df, {"key": "key"}, {"_id": "id"}, [row_id]
    )
    role_ids = (
        F.max(F.when(F.col("role") == name, F.col("_id"))).alias(name) for name in roles
    )
    return df.join(matched_df.groupBy(row_id).agg(*role_ids), row_id, "left")


def lookup_by_block(
    df: DataFrame,
    row_id: str,
    keys: Mapping[str, Column],
    resolve_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Look up several keys per row in large tables, reading ``df`` twice and shuffling it once.

    Rows with adjacent ids mostly share the same few keys, so keys are deduplicated within each block
    of ids before the lookup, and the results are joined back as one small map per block. Because
    ``row_id`` is unique, block size is bounded regardless of key skew.

    Args:
        df: The DataFrame to enrich.
        row_id: Its unique id column.
        keys: Maps each new column name to the struct to look up. All structs must have the same fields.
        resolve_keys: Adds an ``answer`` column to rows of ``block``, ``key`` and its fields; may drop or repeat rows.

    Returns:
        ``df`` with an array of lookup results for each key, or null if there is no match.
    """
    blocks_df = df.withColumn("block", F.shiftright(row_id, BLOCK_BITS))
    keys_df = blocks_df.select("block", F.explode(F.array(*keys.values())).alias("key"))
    key_counts_df = interim_table(keys_df.groupBy("block", "key").count())
    num_partitions = estimate_num_partitions(
        df.sparkSession,
        (key_counts_df.select(F.sum("count")).first()[0] or 0) // len(keys),
    )
    resolved_df = resolve_keys(
        key_counts_df.select("block", "key", "key.*")
    ).repartition(num_partitions, "block")
    entries_df = resolved_df.groupBy("block", "key").agg(
        F.collect_list("answer").alias("answers")
    )
    maps_df = entries_df.groupBy("block").agg(
        F.expr("map_from_entries(collect_list((key, answers))) AS _answers")
    )
    result_columns = {
        name: F.try_element_at("_answers", key) for name, key in keys.items()
    }
    joined_df = blocks_df.repartition(num_partitions, "block").join(
        maps_df.hint("merge"), "block", "left"
    )
    return joined_df.withColumns(result_columns).drop("block", "_answers")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. The key columns come from ``left``.

    Spark reshuffles both sides for a null-safe join, so it can split a skewed key even if one side
    was just grouped by that key.
    """
    aliases = {name: f"_right_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    minimums: Mapping[str, Column] | None = None,
    maximums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add group-level sums, minimums and maximums to every row, grouping by ``keys`` with nulls treated as equal.

    A plain window would sort a whole group in one task. Instead, rows are salted by the ``spread_by``
    columns, which should vary within a group, and only one partial aggregate per salt bucket is combined.
    """
    aggregations = [(name, F.sum, value) for name, value in (sums or {}).items()]
    aggregations += [(name, F.min, value) for name, value in (minimums or {}).items()]
    aggregations += [(name, F.max, value) for name, value in (maximums or {}).items()]
    salted_df = _with_salt(df, spread_by)
    totals_df = (
        salted_df.groupBy(*keys, "_slice")
        .agg(*(agg_func(value).alias(name) for name, agg_func, value in aggregations))
        .withColumns(
            {
                name: agg_func(name).over(Window.partitionBy(*keys))
                for name, agg_func, _ in aggregations
            }
        )
    )
    return join_null_safe(salted_df, totals_df, [*keys, "_slice"]).drop("_slice")
