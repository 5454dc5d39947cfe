"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorebook.shipping import ship_package

# Intermediate arrays use roughly 20 times as much memory as the input text.
BATCH_BYTES = 4 * 2**20

# One Arrow array, NumPy array or list for each column of the output schema.
Columns = Sequence


def limit_batch_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` and drop empty ones. A single-row batch may exceed the limit."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from limit_batch_size(
                (batch.slice(0, midpoint), batch.slice(midpoint)), max_bytes
            )
        elif batch.num_rows:
            yield batch


def _prepare_arrow_schema(df: DataFrame, schema: str | StructType) -> pa.Schema:
    ship_package(df.sparkSession)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], names=table.column_names
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of batches."""
    arrow_schema = _prepare_arrow_schema(df, schema)

    def process_partition(batches):
        for columns in func(limit_batch_size(batches, batch_bytes)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch independently."""
    return map_partitions(df, lambda batches: map(func, batches), schema, batch_bytes)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_schema(df, schema)

    def process_group(group):
        return pa.table(list(func(_to_record_batch(group))), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each bounded group of ``left_df`` and the rows of ``right_df``, if any, with the same keys."""
    arrow_schema = _prepare_arrow_schema(left_df, schema)

    def process_cogroup(left_group, right_group):
        if not left_group.num_rows:
            return arrow_schema.empty_table()
        return pa.table(
            list(func(_to_record_batch(left_group), _to_record_batch(right_group))),
            schema=arrow_schema,
        )

    return (
        left_df.groupBy(*keys)
        .cogroup(right_df.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
