"""Shared streaming utilities: triggers, checkpoints and micro-batch log tables.

State is partitioned into key *ranges*, and a micro-batch reads and writes only the ranges that it
affects, adding one segment to each. Segments at the same level (covering the same number of batches)
are compacted into one as soon as there are ``FOLDED_AT_ONCE`` of them, so both the segment count and
write amplification grow only logarithmically with the number of batches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scorebook.operators.reshape import conform_to_schema
from scorebook.sources.tables import Table, Warehouse

FOLDED_AT_ONCE = 16

# Range IDs wrap around at this limit, which bounds the number of segments listed in a table's commit log.
MAX_KEY_RANGES = 4096
MATCHES_PER_RANGE = 1024


def match_id_range() -> Column:
    """Return the key range of ``match_id``. Concurrent matches have adjacent IDs, so they tend to share a range."""
    return F.pmod(F.floor(F.col("match_id") / MATCHES_PER_RANGE), F.lit(MAX_KEY_RANGES))


def folder_range() -> Column:
    """Return the key range of ``stg_file_name`` by hashing its directory, as a feed uploads to only a few at a time."""
    return F.pmod(
        F.xxhash64(F.regexp_replace("stg_file_name", r"[^/]*\z", "")),
        F.lit(MAX_KEY_RANGES),
    )


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> StreamingQuery:
    """Start a stream, resuming from the checkpoint stored in the warehouse under ``name``."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", (warehouse.root / "_progress" / name).path)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def with_state_partitions(rows: DataFrame, count: int) -> Iterator[DataFrame]:
    """Yield ``rows`` in an isolated session whose streams use ``count`` state store partitions.

    A stream writes one file per partition after every batch, so the thousands of shuffle partitions
    that suit a cluster would add excessive overhead for a small state.
    """
    spark = rows.sparkSession
    view_name = f"stream_{uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        "spark.sql.shuffle.partitions": str(count),
    }.items():
        if isolated_session.conf.isModifiable(name):
            isolated_session.conf.set(name, value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def batch_segment_name(batch_id: int) -> str:
    """Return the segment name for a micro-batch. A retried batch overwrites its earlier attempt."""
    return f"level-0/batch-{batch_id}"


def compact_batches(table: Table, batch_id: int, order: Sequence[str] = ()) -> None:
    """Compact every level that has enough segments, excluding batch ``batch_id`` as it may still be retried."""
    while True:
        segments_by_level = defaultdict(list)
        for name in table.segments():
            if "/batch-" in name and not name.endswith(batch_segment_name(batch_id)):
                segments_by_level[name.rpartition("/")[0]].append(name)
        segments_to_compact = next(
            (
                names
                for names in segments_by_level.values()
                if len(names) >= FOLDED_AT_ONCE
            ),
            None,
        )
        if segments_to_compact is None:
            return
        range_prefix, _, suffix = segments_to_compact[-1].rpartition("level-")
        level, _, last_batch = suffix.partition("/")
        table.fold(
            segments_to_compact,
            f"{range_prefix}level-{int(level) + 1}/{last_batch}",
            order,
        )


class BatchContext(NamedTuple):
    """The keys of a micro-batch and their history in the log table.

    Attributes:
        ranges: The key ranges that the batch affects.
        keys: The distinct keys in the batch.
        earlier: The rows of previous batches with those keys.
        current: The union of ``earlier`` and the rows of the batch.
    """

    ranges: list[str]
    keys: DataFrame
    earlier: DataFrame
    current: DataFrame


def append_batch_to_log(
    log_table: Table,
    batch_df: DataFrame,
    batch_id: int,
    key: Sequence[str],
    key_range: Column,
) -> BatchContext:
    """Append a micro-batch to a log table and return the logged history of its keys.

    Without a watermark, state can never be evicted. In a Parquet log it costs a few bytes per row and
    no executor memory, and only rows with affected keys are ever shuffled. ``key_range`` is an integer
    derived from the key, and should be the same for keys that tend to arrive together.
    """
    suffix = f"/{batch_segment_name(batch_id)}"
    clustered_df = batch_df.withColumn("key_range", key_range).hint(
        "rebalance", "key_range"
    )
    log_table.replace_partitions(
        clustered_df, F.concat(key_range.cast("string"), F.lit(suffix))
    )
    compact_batches(log_table, batch_id, key)
    batch_segments = {
        name.partition("/")[0]: name
        for name in log_table.segments()
        if name.endswith(suffix)
    }
    previous_segments = [
        name
        for name in log_table.segments()
        if name.partition("/")[0] in batch_segments and not name.endswith(suffix)
    ]
    appended_df = log_table.read(batch_segments.values())
    keys_df = appended_df.select(*key).distinct()
    # The batch's min and max key are pushed down to the scan, which skips the sorted files outside them.
    is_within_bounds = F.col(key[0]).between(
        *appended_df.select(F.min(key[0]), F.max(key[0])).first()
    )
    previous_df = (
        log_table.read(previous_segments)
        .filter(is_within_bounds)
        .join(keys_df, list(key), "left_semi")
    )
    return BatchContext(
        list(batch_segments), keys_df, previous_df, previous_df.unionByName(appended_df)
    )


def upsert(
    table: Table, rows: DataFrame, context: BatchContext, key_range: Column
) -> None:
    """Replace the rows of a live table that match the batch's keys, rewriting only the affected ranges."""
    unmatched_df = table.read(context.ranges).join(
        context.keys, context.keys.columns, "left_anti"
    )
    merged_df = (
        conform_to_schema(rows, table.columns())
        .unionByName(unmatched_df)
        .withColumn("key_range", key_range)
    )
    table.replace_partitions(
        merged_df.hint("rebalance", "key_range"), key_range, emptied=context.ranges
    )
