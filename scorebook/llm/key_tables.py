"""Aggregations and joins on hashed keys, of which a corpus has one or more per word.

One Spark row per n-gram would shuffle many times the size of the text. Instead, documents are hash
partitioned into *blocks*, each block pre-aggregates its keys, and a block's keys in one hash range
(a *bucket*) are shuffled as a single row of compressed columns. A block emits each key only once, so
hot keys and large groups of duplicates cause no skew, and no task sees more than about one block's
worth of keys. Block assignment depends only on row contents, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.llm.arrays import lengths_to_offsets, find_run_offsets
from scorebook.llm.tasks import (
    Columns,
    map_groups,
    map_cogroups,
    get_shuffle_partitions,
)

_POSTINGS_SCHEMA = "block int, bucket int, size int, keys binary, values binary"
_TABLE_SCHEMA = "bucket int, size int, keys binary, values binary"
_LOOKUP_RESULTS_SCHEMA = "block int, bucket int, size int, values binary"

# Segments with fewer values than this are not worth compressing.
_SHORT_RUN_LENGTH = 32

# A task processes its groups sequentially, so past the task limit each task simply gets more groups.
_GROUPS_PER_TASK, _MOST_TASKS = 4, 50_000

SMALLEST_BLOCK = 4 * 2**20
LARGEST_BLOCK = 64 * 2**20

# Bytes of text needed to produce enough keys to justify the overhead of a shuffled row.
_TEXT_BYTES_PER_ROW = 128


def _pack_segments(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialize each segment. Long segments are byte-shuffled and compressed, so high-order bytes cost little."""
    compress = zstandard.ZstdCompressor(level=1).compress
    raw_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    return [
        (
            raw_bytes[start:end].tobytes()
            if end - start < _SHORT_RUN_LENGTH
            else compress(raw_bytes[start:end].T.tobytes())
        )
        for start, end in pairwise(offsets.tolist())
    ]


def _unpack_segments(batch: pa.RecordBatch, column: str) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    segments = (
        (
            packed
            if size < _SHORT_RUN_LENGTH
            else np.frombuffer(decompress(packed), np.uint8).reshape(8, -1).T.tobytes()
        )
        for packed, size in zip(
            batch[column].to_pylist(), batch["size"].to_pylist(), strict=True
        )
    )
    return np.frombuffer(b"".join(segments), "<i8")


def _pack_keys(keys: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    deltas = np.diff(keys, prepend=0)
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    return _pack_segments(deltas, offsets)


def _unpack_keys(batch: pa.RecordBatch) -> np.ndarray:
    sizes = batch["size"].to_numpy()
    prefix_sums = lengths_to_offsets(_unpack_segments(batch, "keys"))
    return prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
    )


def _build_lookup_results(postings: pa.RecordBatch, values: np.ndarray) -> Columns:
    sizes = postings["size"]
    return (
        postings["block"],
        postings["bucket"],
        sizes,
        _pack_segments(values, lengths_to_offsets(sizes.to_numpy())),
    )


def _repartition_by_keys(df: DataFrame, num_groups: int, *keys: str) -> DataFrame:
    return df.repartition(
        max(
            get_shuffle_partitions(df), min(num_groups // _GROUPS_PER_TASK, _MOST_TASKS)
        ),
        *keys,
    )


@dataclass(frozen=True)
class KeySpace:
    """A key space split into equal hash ranges, with at most ``bits`` bits per key within a range.

    The number of buckets scales with the data, so the collision probability per key does not grow with it.
    """

    buckets: int
    bits: int = 63

    @property
    def _span(self) -> int:
        return min(2**self.bits, (2**63 - 1) // self.buckets)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes to keys."""
        return (hashes % np.uint64(self._span * self.buckets)).view(np.int64)

    def rows(self, keys: np.ndarray, values: np.ndarray) -> Columns:
        """Pack ascending keys and their values into one row per bucket."""
        buckets = keys // self._span
        offsets = find_run_offsets(buckets)
        return (
            buckets[offsets[:-1]],
            np.diff(offsets),
            _pack_keys(keys, offsets),
            _pack_segments(values, offsets),
        )


class DocumentBlocks:
    """Documents hash partitioned into blocks of about ``block_bytes`` of text.

    Every block emits a row for every bucket, so above about 140 GB the default block size grows with the
    square root of the corpus size. A task needs roughly 40 times the block size in memory.
    """

    def __init__(self, docs: DataFrame, block_bytes: int | None = None) -> None:
        total_bytes = (
            docs.selectExpr("sum(coalesce(octet_length(text), 0) + 64L)").first()[0]
            or 0
        )
        block_bytes = block_bytes or min(
            max(isqrt(total_bytes * _TEXT_BYTES_PER_ROW), SMALLEST_BLOCK), LARGEST_BLOCK
        )
        self.count = max(ceil(total_bytes / block_bytes), get_shuffle_partitions(docs))
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)).cast("int")
        self._rows = _repartition_by_keys(
            docs.withColumn("block", block_id), self.count, "block"
        )

    def postings(
        self,
        space: KeySpace,
        key_func: Callable[..., tuple[np.ndarray, np.ndarray]],
        lookup_results: DataFrame | None = None,
    ) -> DataFrame:
        """Build postings, partitioned by bucket, from each block's keys and values.

        ``key_func`` must return a block's distinct keys in ascending order, along with their values. If
        ``lookup_results`` for earlier postings are given, it receives the block's results as a second argument.
        """

        def build_postings(
            block: pa.RecordBatch, *lookup_values: np.ndarray
        ) -> Columns:
            columns = space.rows(*key_func(block, *lookup_values))
            return pa.repeat(block["block"][0], len(columns[0])), *columns

        if lookup_results is None:
            postings_df = map_groups(
                self._rows, ["block"], build_postings, _POSTINGS_SCHEMA
            )
        else:
            postings_df = self._answered(
                lookup_results, build_postings, _POSTINGS_SCHEMA
            )
        return _repartition_by_keys(postings_df, space.buckets, "bucket")

    def with_answers(
        self,
        lookup_results: DataFrame,
        func: Callable[[pa.RecordBatch, np.ndarray], Columns],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply ``func`` to each block and the lookup results for its postings, which are passed in key order."""
        return self._answered(
            lookup_results,
            lambda block, values: func(block.drop_columns("block"), values),
            schema,
        )

    def _answered(
        self,
        lookup_results: DataFrame,
        func: Callable[[pa.RecordBatch, np.ndarray], Columns],
        schema: str | StructType,
    ) -> DataFrame:
        def process_block(block: pa.RecordBatch, results: pa.RecordBatch) -> Columns:
            return func(block, _unpack_segments(results.sort_by("bucket"), "values"))

        partitioned_results = _repartition_by_keys(lookup_results, self.count, "block")
        return map_cogroups(
            self._rows, partitioned_results, ["block"], process_block, schema
        )


def compare_with_totals(
    postings: DataFrame, agg_func: np.ufunc, compare_func: np.ufunc
) -> DataFrame:
    """Return ``compare_func(total, value)`` for each posting value, where ``total`` is ``agg_func`` over its key."""

    def compare_bucket(bucket: pa.RecordBatch) -> Columns:
        keys = _unpack_keys(bucket)
        values = _unpack_segments(bucket, "values")
        order = np.argsort(keys)
        offsets = find_run_offsets(keys[order])
        totals = np.empty_like(values)
        totals[order] = np.repeat(
            agg_func.reduceat(values[order], offsets[:-1]), np.diff(offsets)
        )
        return _build_lookup_results(bucket, compare_func(totals, values))

    return map_groups(postings, ["bucket"], compare_bucket, _LOOKUP_RESULTS_SCHEMA)


def concat_lookup_results(
    first: DataFrame, second: DataFrame, space: KeySpace
) -> DataFrame:
    """Concatenate two sets of lookup results so that each block receives all of ``first`` before ``second``."""
    return first.unionByName(
        second.withColumn("bucket", F.col("bucket") + space.buckets)
    )


def sum_by_key(postings: DataFrame, space: KeySpace, least: int = 1) -> DataFrame:
    """Sum values by key into a table with one row per bucket, keeping keys whose sum is ``least`` or more."""

    def sum_bucket(bucket: pa.RecordBatch) -> Columns:
        keys = _unpack_keys(bucket)
        order = np.argsort(keys)
        keys = keys[order]
        run_starts = find_run_offsets(keys)[:-1]
        sums = np.add.reduceat(_unpack_segments(bucket, "values")[order], run_starts)
        return space.rows(keys[run_starts[sums >= least]], sums[sums >= least])

    return map_groups(postings, ["bucket"], sum_bucket, _TABLE_SCHEMA)


def join_table(
    postings: DataFrame, table: DataFrame, space: KeySpace, num_blocks: int
) -> DataFrame:
    """Look up the sum in ``table`` for each key in ``postings``, defaulting to 0 for missing keys.

    If there are more blocks than buckets, the join is salted and the table is replicated for each salt (``lane``).
    """

    def lookup_bucket(
        postings_batch: pa.RecordBatch, table_batch: pa.RecordBatch
    ) -> Columns:
        keys = _unpack_keys(postings_batch)
        table_keys = np.append(_unpack_keys(table_batch), 2**63 - 1)
        indices = np.searchsorted(table_keys, keys)
        sums = np.append(_unpack_segments(table_batch, "values"), 0)
        return _build_lookup_results(
            postings_batch, np.where(table_keys[indices] == keys, sums[indices], 0)
        )

    join_keys = ["bucket"]
    num_salts = ceil(num_blocks / space.buckets)
    if num_salts > 1:
        join_keys.append("lane")
        postings = _repartition_by_keys(
            postings.withColumn("lane", F.col("block") % num_salts),
            num_salts * space.buckets,
            *join_keys,
        )
        table = table.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
    return map_cogroups(
        postings,
        _repartition_by_keys(table, num_salts * space.buckets, *join_keys),
        join_keys,
        lookup_bucket,
        _LOOKUP_RESULTS_SCHEMA,
    )
