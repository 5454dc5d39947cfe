"""Pack documents into training windows that each mix the sources in target proportions.

Each source is a queue of its documents' tokens ordered by ``doc_id``, and :mod:`scorebook.llm.mixture`
schedules the queues round-robin. Documents are split at turn and window boundaries, so only the last
window can be partially filled. Each text is shuffled and tokenized once, a large source is spread over many
tasks, and only the token count per queue and partition is collected to the driver.

Without explicit weights, every source has its own target and deficit, regardless of the number of sources. Those
outside the ``OWN_QUEUES`` largest are interleaved by a nested round-robin, whose output is one top-level queue.
This costs two extra shuffles of their tokens, but collects nothing per source to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.constants import collection_literal
from scorebook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_column,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
)
from scorebook.llm.documents import range_sort_documents, select_text_columns
from scorebook.llm.mixture import RoundRobinSchedule
from scorebook.llm.storage import materialize
from scorebook.llm.tasks import Columns, map_partitions
from scorebook.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from scorebook.operators.joins import join_null_safe

WINDOW_TOKENS = 2048

# Without explicit weights, this many sources get a dedicated queue in the top-level schedule, which every task holds in memory.
OWN_QUEUES = 255

_QUEUED_SCHEMA = "doc_id bigint, source string, part int, queue int, place bigint, n_tokens bigint, id_bytes int, ids binary"
_SEGMENTS_SCHEMA = (
    "doc_id bigint, source string, turn bigint, place bigint, start bigint, n_tokens bigint, doc_tokens bigint, "
    "ids binary"
)
_PIECES_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "ids binary"
)


def _tokenize_partition(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Tokenize a sorted partition and record each document's token offset within the partition as ``place``."""
    running_offset = 0
    for batch in batches:
        token_ids, offsets = vocabulary.encode(batch["text"])
        compact_ids = token_ids.astype("<u2" if token_ids.max() < 2**16 else "<u4")
        passthrough_columns = batch.select(
            ["doc_id", "source", "part", "queue"]
        ).columns
        id_bytes = np.full(batch.num_rows, compact_ids.itemsize)
        yield *passthrough_columns, running_offset + offsets[:-1], np.diff(
            offsets
        ), id_bytes, to_binary_array(compact_ids, offsets)
        running_offset += len(token_ids)


def _split_at_boundaries(
    schedule: RoundRobinSchedule,
    window: int,
    docs: pa.RecordBatch,
    queue_offsets: np.ndarray,
) -> Columns:
    """Split document segments, which start at ``queue_offsets`` in their queues, at turn and window boundaries."""
    queues = docs["queue"].to_numpy()
    token_counts = docs["n_tokens"].to_numpy()
    first_turns = schedule.turn_of(queues, queue_offsets)
    turn_counts = (
        schedule.turn_of(queues, queue_offsets + token_counts - 1) - first_turns + 1
    )
    # A queue credited less than one token per turn is mostly idle, so it is cheaper to look up each token's turn.
    step_counts = np.minimum(turn_counts, token_counts)
    doc_idx = offsets_to_segment_ids(lengths_to_offsets(step_counts))
    steps = ranges(0, step_counts)
    turns = first_turns[doc_idx] + steps
    is_sparse = (turn_counts > token_counts)[doc_idx]
    turns[is_sparse] = schedule.turn_of(
        queues[doc_idx[is_sparse]], queue_offsets[doc_idx[is_sparse]] + steps[is_sparse]
    )
    distinct_idx = find_run_offsets(doc_idx, turns)[:-1]
    doc_idx = doc_idx[distinct_idx]
    turns = turns[distinct_idx]

    tokens_sent = schedule.sent_before(queues[doc_idx], turns)
    segment_starts = np.maximum(tokens_sent, queue_offsets[doc_idx])
    lengths = (
        np.minimum(
            schedule.sent_before(queues[doc_idx], turns + 1),
            (queue_offsets + token_counts)[doc_idx],
        )
        - segment_starts
    )
    positions = (
        schedule.stream_position(queues[doc_idx], turns) + segment_starts - tokens_sent
    )

    # A turn emits at most one window of tokens, so it crosses at most one window boundary.
    head_lengths = np.minimum(lengths, window - positions % window)
    split_lengths = np.stack([head_lengths, lengths - head_lengths], axis=1)
    segment_idx, is_tail = np.nonzero(split_lengths)
    doc_idx = doc_idx[segment_idx]
    lengths = split_lengths[segment_idx, is_tail]
    piece_offsets = head_lengths[segment_idx] * is_tail
    token_ids = flatten_binary_column(docs["ids"], f"<u{docs['id_bytes'][0].as_py()}")[
        0
    ].astype(TOKEN_ID_DTYPE)
    doc_columns = docs["doc_id"].take(doc_idx), docs["source"].take(doc_idx)
    window_columns = np.divmod(positions[segment_idx] + piece_offsets, window)
    starts = (
        segment_starts[segment_idx]
        + piece_offsets
        - queue_offsets[doc_idx]
        + docs["start"].to_numpy()[doc_idx]
    )
    return (
        *doc_columns,
        starts,
        lengths,
        docs["doc_tokens"].take(doc_idx),
        *window_columns,
        to_binary_array(token_ids, lengths_to_offsets(lengths)),
    )


def _get_largest_sources(docs: DataFrame, count: int) -> list[str | None]:
    """Return the top ``count`` sources by total bytes, counting one extra byte per end token. Null sorts last."""
    sizes_df = docs.groupBy("source").agg(
        F.expr("sum(coalesce(octet_length(text), 0) + 1L) AS size")
    )
    return [
        source
        for source, _ in sizes_df.orderBy(
            F.isnull("source"), F.desc("size"), "source"
        ).take(count)
    ]


def _compute_queue_sizes_and_offsets(
    queued_df: DataFrame, num_queues: int
) -> tuple[list[int], dict[tuple[int, int], int]]:
    """Return each queue's token count and, per (partition, queue), the offset that makes ``place`` queue-relative."""
    queue_sizes = [0] * num_queues
    partition_sizes = Counter()
    base_offsets = {}
    for partition_id, queue_id, n_tokens in sorted(
        queued_df.groupBy("part", "queue").agg(F.sum("n_tokens")).collect()
    ):
        base_offsets[partition_id, queue_id] = (
            queue_sizes[queue_id] - partition_sizes[partition_id]
        )
        queue_sizes[queue_id] += n_tokens
        partition_sizes[partition_id] += n_tokens
    return queue_sizes, base_offsets


def _split_by_turn(
    turn_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Split documents into per-turn segments, crediting each source an equal fraction of its tokens every turn."""
    for batch in batches:
        id_bytes = batch["id_bytes"].to_numpy()
        for width in np.unique(id_bytes):
            docs = batch.filter(id_bytes == width)
            token_ids, offsets = flatten_binary_column(docs["ids"], f"<u{width}")
            doc_idx, doc_positions = offsets_to_segment_ids(offsets), ranges(
                0, np.diff(offsets)
            )
            source_positions, deficits, source_tokens = (
                docs[name].to_numpy()[doc_idx]
                for name in ("place", "deficit", "source_tokens")
            )
            source_positions += doc_positions
            turns = (
                np.ceil(
                    (source_positions + 1 - deficits) * turn_count / source_tokens
                ).astype(np.int64)
                - 1
            )
            run_offsets = find_run_offsets(doc_idx, turns)
            run_starts = run_offsets[:-1]
            doc_ids, sources, doc_tokens = (
                docs.select(["doc_id", "source", "n_tokens"])
                .take(doc_idx[run_starts])
                .columns
            )
            segments = to_binary_array(token_ids.astype(TOKEN_ID_DTYPE), run_offsets)
            yield doc_ids, sources, turns[run_starts], source_positions[
                run_starts
            ], doc_positions[run_starts], np.diff(run_offsets), doc_tokens, segments


def _add_partition_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Append each segment's token offset within its sorted partition."""
    running_offset = 0
    for batch in batches:
        offsets = running_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        yield *batch.columns, offsets[:-1]
        running_offset = offsets[-1]


def _interleave_shared_queue(
    queued_df: DataFrame, base_offsets: Mapping[tuple[int, int], int], turn_count: int
) -> DataFrame:
    """Interleave the sources of queue 0, which arrives sorted by source, using deficit round-robin."""
    offset_map = collection_literal(
        {
            str(partition_id): offset
            for (partition_id, queue_id), offset in base_offsets.items()
            if queue_id == 0
        },
        "map<string, bigint>",
    )
    docs = queued_df.filter("queue = 0").withColumn(
        "place", F.col("place") + offset_map[F.col("part").cast("string")]
    )
    source_stats_df = docs.groupBy("source").agg(
        F.min("place").alias("source_place"), F.sum("n_tokens").alias("source_tokens")
    )
    # Stagger the initial deficits by a fraction of a token, or all small sources would idle and then emit at once.
    deficit = F.crc32(F.coalesce("source", F.lit(""))) / 2**32
    docs = join_null_safe(docs, source_stats_df, ["source"])
    docs = docs.withColumns(
        {"place": F.col("place") - F.col("source_place"), "deficit": deficit}
    )

    sort_keys = "turn", "source", "place"
    segments_df = map_partitions(
        docs, partial(_split_by_turn, turn_count), _SEGMENTS_SCHEMA
    )
    sorted_df = (
        segments_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("turn", "place")
    )
    sorted_df = sorted_df.withColumn("part", F.spark_partition_id())
    interleaved_df = materialize(
        map_partitions(
            sorted_df,
            _add_partition_offsets,
            f"{sorted_df.schema.toDDL()}, place bigint",
        )
    )
    return interleaved_df.withColumns(
        {"queue": F.lit(0), "id_bytes": F.lit(np.dtype(TOKEN_ID_DTYPE).itemsize)}
    )


def pack_mixture(
    docs: DataFrame,
    vocabulary: Vocabulary,
    weights: Mapping[str | None, float] | None = None,
    window: int = WINDOW_TOKENS,
) -> DataFrame:
    """Assign every token of every document to exactly one window.

    Args:
        docs: Documents with ``doc_id``, ``text`` and ``source``. A null or empty text yields only the end token.
            Duplicate rows are all packed, and null ids sort last in their queue. A long text spans as many
            windows as it needs. Other columns are ignored regardless of name, and empty input gives empty output.
        vocabulary: The tokenizer.
        weights: Positive target token proportions by source. Null and unlisted sources are treated as one source,
            weighted by the None key if present and by its natural share otherwise. The proportions hold until
            a source is exhausted. Defaults to the corpus proportions, which hold through the last window.
        window: The number of tokens per window.

    Returns:
        One row per piece: ``doc_id``, ``source``, its ``start`` in the document, its ``length``, the
        document's ``doc_tokens``, the window's ``sequence_id``, the ``offset`` in that window, and the binary ``ids``.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError(
            "weights must be positive; filter out the sources that are not wanted"
        )
    docs = select_text_columns(docs, "source").withColumn(
        "source", F.col("source").cast("string")
    )
    largest_sources = [] if weights else _get_largest_sources(docs, OWN_QUEUES + 2)
    dedicated_sources = sorted(set(weights or largest_sources[:OWN_QUEUES]) - {None})
    has_shared_queue = len(largest_sources) - len(dedicated_sources) > 1
    queue_col = F.coalesce(
        F.array_position(
            collection_literal(dedicated_sources, "array<string>"), F.col("source")
        ),
        F.lit(0),
    ).cast("int")
    sorted_df = range_sort_documents(
        docs.withColumn("queue", queue_col),
        "queue",
        *(["source"] if has_shared_queue else []),
    )
    queued_df = materialize(
        map_partitions(
            sorted_df, partial(_tokenize_partition, vocabulary), _QUEUED_SCHEMA
        )
    )
    queued_df = queued_df.selectExpr("*", "0L AS start", "n_tokens AS doc_tokens")

    queue_sizes, base_offsets = _compute_queue_sizes_and_offsets(
        queued_df, len(dedicated_sources) + 1
    )
    if has_shared_queue:
        shared_df = _interleave_shared_queue(
            queued_df, base_offsets, -(-sum(queue_sizes) // window)
        )
        base_offsets |= _compute_queue_sizes_and_offsets(shared_df, 1)[1]
        queued_df = queued_df.filter("queue > 0").unionByName(shared_df)
    target_weights = queue_sizes
    if dedicated_sources and weights:
        source_weights = [weights[source] for source in dedicated_sources]
        target_weights = [
            weights.get(
                None,
                sum(source_weights) * queue_sizes[0] / max(sum(queue_sizes[1:]), 1),
            ),
            *source_weights,
        ]
    schedule = RoundRobinSchedule(queue_sizes, target_weights, window)

    def assign_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            partition_ids, queues, id_bytes = (
                batch[name].to_numpy() for name in ("part", "queue", "id_bytes")
            )
            for start, end in pairwise(
                find_run_offsets(partition_ids, queues, id_bytes)
            ):
                group = batch.slice(start, end - start)
                yield _split_at_boundaries(
                    schedule,
                    window,
                    group,
                    group["place"].to_numpy()
                    + base_offsets[partition_ids[start], queues[start]],
                )

    return map_partitions(queued_df, assign_windows, _PIECES_SCHEMA)


def assemble_windows(pieces_df: DataFrame, window: int = WINDOW_TOKENS) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``: ``n_tokens``, piece ``offsets`` and zero-padded binary ``ids``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    windows_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    concat_expr = "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more))"
    padded_expr = f"rpad({concat_expr}, {window * np.dtype(TOKEN_ID_DTYPE).itemsize}, X'00') AS ids"
    return windows_df.selectExpr(
        "sequence_id", "n_tokens", "pieces.offset AS offsets", padded_expr
    )
