"""Gap-free, deterministic row numbering across whole tables.

An unpartitioned window would send the entire table through one task. Instead, rows are range-partitioned
into sorted *blocks*, each block is numbered independently, and only one total per block is collected to
compute the block offsets. The blocks are checkpointed because their range boundaries are sampled and
could change on recomputation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.constants import collection_literal
from scorebook.sources.scratch import truncate_lineage

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_BLOCK_OFFSET_MASK = (1 << 33) - 1

# Maximum number of duplicates of one row that are processed as a single chunk.
COPIES_PER_CHUNK = 256


def _sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    blocks_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_expr = f"monotonically_increasing_id() & {_BLOCK_OFFSET_MASK} AS _place"
    return truncate_lineage(
        blocks_df.selectExpr("*", "spark_partition_id() AS _block", position_expr)
    )


def _compute_block_offsets(
    blocks_df: DataFrame, weights: Mapping[str, Column]
) -> dict[str, Column]:
    """Return a column per weight holding its sum over all blocks that precede the row's block."""
    num_blocks = blocks_df.rdd.getNumPartitions()
    if num_blocks <= 1:
        return dict.fromkeys(weights, F.lit(0))
    totals_df = blocks_df.groupBy("_block").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    totals_by_block = {row["_block"]: row for row in totals_df.collect()}
    offsets = {}
    for name in weights:
        block_sums = (
            totals_by_block[block][name] if block in totals_by_block else 0
            for block in range(num_blocks)
        )
        offsets[name] = F.get(
            collection_literal(
                list(accumulate(block_sums, initial=0)), "array<bigint>"
            ),
            "_block",
        )
    return offsets


def max_or_zero(df: DataFrame, column: str) -> int:
    """Return the maximum of an id or count column, or 0 if it has no values."""
    return df.select(F.max(column)).first()[0] or 0


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, start: int = 1
) -> DataFrame:
    """Prepend a row number column that counts from ``start``. The ``order_by`` ordering should have no ties."""
    blocks_df = _sort_into_blocks(df, order_by)
    offset = _compute_block_offsets(blocks_df, {output_column: F.lit(1)})[output_column]
    return blocks_df.select(
        (offset + F.col("_place") + start).alias(output_column), *df.columns
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], weights: Mapping[str, Column]
) -> DataFrame:
    """Add the exclusive prefix sum of each named weight, ordered by ``order_by``. Weights must not be null."""
    blocks_df = _sort_into_blocks(df, order_by)
    offsets = _compute_block_offsets(blocks_df, weights)
    window = (
        Window.partitionBy("_block")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        name: offsets[name] + F.sum(weight).over(window) - weight
        for name, weight in weights.items()
    }
    return blocks_df.withColumns(prefix_sums).drop("_block", "_place")


def number_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    max_copies: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a zero-based ``copy`` index that distinguishes identical rows with the same ``keys``.

    If ``max_copies``, the size of the largest group, exceeds ``COPIES_PER_CHUNK``, each group is
    collapsed to one row and then exploded again in chunks that are spread across partitions.
    Otherwise whole groups are shuffled into ``num_partitions`` partitions, or as many as Spark chooses.
    """
    if max_copies <= COPIES_PER_CHUNK:
        partitioned_df = df.repartition(num_partitions, *keys) if num_partitions else df
        return partitioned_df.withColumn(
            "copy", F.row_number().over(Window.partitionBy(*keys).orderBy(*keys)) - 1
        )
    value_columns = [name for name in df.columns if name not in keys]
    grouped_df = df.groupBy(*keys).agg(
        F.count("*").alias("_copies"),
        *(F.first(name).alias(name) for name in value_columns),
    )
    # Select the generator's inputs first: Spark loses track of them if it prunes a struct that precedes them.
    chunks_df = grouped_df.selectExpr(
        "_copies",
        f"explode(sequence(0, _copies - 1, {COPIES_PER_CHUNK})) AS _lot",
        *keys,
        *value_columns,
    )
    return (
        chunks_df.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "_lot"
        )
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(_lot, least(_lot + {COPIES_PER_CHUNK}, _copies) - 1))"
            ),
        )
        .drop("_copies", "_lot")
    )
