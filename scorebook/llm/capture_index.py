"""Build a globally sorted index of web captures by merging the sorted runs of individual archives.

Sampled splitter keys partition the key space into ranges of bounded size. Each run is split at those keys
and its sorted slices are shuffled to the task for their range, which merges them with a loser tree.
Splitters use the full sort key rather than just the URL, so the captures of one URL can span multiple ranges.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import ceil, inf
from typing import TypeVar
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.constants import collection_literal
from scorebook.llm.arrays import lengths_to_offsets, to_list_array, find_run_offsets
from scorebook.llm.storage import materialize
from scorebook.llm.tasks import Columns, map_batches, map_groups, get_shuffle_partitions
from scorebook.operators.joins import with_group_totals

CAPTURE_SCHEMA = "url_key string, timestamp string, page_id bigint, archive string, offset bigint, length bigint"

CAPTURES_PER_RANGE = 200_000

_SAMPLES_PER_RANGE = 20

_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?P<host>[^/?#]*)(?P<path>[^?#]*)\??(?P<query>[^#]*)"
)
_HOST_PATTERN = re.compile(r"(?:www\d*\.)?(?P<name>.*?)\.?(?::80|:443|(?P<port>:\d+))?")

Item = TypeVar("Item")


def percent_encode_url(url: str) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in a URL."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]")


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style key, so equivalent URLs match and a domain's pages sort together.

    ``https://www.Example.org:443/a/?y=1&x=2#top`` becomes ``org,example)/a?x=2&y=1``.
    """
    parts = _URL_PATTERN.match(percent_encode_url(url.strip()).lower())
    host = _HOST_PATTERN.fullmatch(parts["host"])
    query = "&".join(sorted(filter(None, parts["query"].split("&"))))
    domain = ",".join(reversed(host["name"].split("."))) + (host["port"] or "")
    return f"{domain}){parts['path'].rstrip('/') or '/'}{'?' * bool(query)}{query}"


def capture_order(capture: Sequence) -> tuple:
    """Return the sort key of a ``CAPTURE_SCHEMA`` row: URL key, timestamp, page id (nulls last), storage location."""
    key, timestamp, page_id, *location = capture
    return key, timestamp, inf if page_id is None else page_id, *location


def merge_sorted(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge ascending runs with a loser tree, using one comparison per level. Ties go to the earlier run.

    Each internal node stores the loser of its comparison, so replacing the winner replays only its path to the root.
    """
    iterators = [iter(run) for run in runs]
    num_runs, sentinel = len(iterators), object()

    def next_entry(run_id: int) -> tuple:
        item = next(iterators[run_id], sentinel)
        return (True, run_id) if item is sentinel else (False, item, run_id)

    winners = [None] * num_runs + [next_entry(run_id) for run_id in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if num_runs else (True,)
    while not winner[0]:
        _, item, run_id = winner
        yield item
        winner = next_entry(run_id)
        node = (num_runs + run_id) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _get_sort_keys(captures: pa.RecordBatch | pa.Table) -> list[tuple]:
    return [
        capture_order(row)
        for row in zip(
            *(column.to_pylist() for column in captures.columns), strict=True
        )
    ]


def _split_runs_by_range(splitters: list[tuple], captures: pa.RecordBatch) -> Columns:
    """Split rows into sorted slices, each within one key range. A new run starts wherever the sort key decreases."""
    keys = _get_sort_keys(captures)
    range_ids = np.array([bisect_right(splitters, key) for key in keys])
    run_ids = lengths_to_offsets(
        np.array([key < prev_key for prev_key, key in pairwise(keys)], bool)
    )
    offsets = find_run_offsets(range_ids, run_ids)
    return range_ids[offsets[:-1]], to_list_array(captures.to_struct_array(), offsets)


def _merge_range(slices: pa.RecordBatch) -> Columns:
    captures = pa.RecordBatch.from_struct_array(slices["captures"].flatten())
    indexed_keys = list(
        zip(_get_sort_keys(captures), range(captures.num_rows), strict=True)
    )
    offsets = lengths_to_offsets(slices["captures"].value_lengths().to_numpy())
    sort_indices = [
        row_index
        for _, row_index in merge_sorted(
            [indexed_keys[start:end] for start, end in pairwise(offsets)]
        )
    ]
    return (
        pa.repeat(slices["range"][0], len(sort_indices)),
        np.arange(len(sort_indices)),
        *captures.take(sort_indices).columns,
    )


def merge_runs(
    runs_df: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Merge sorted runs of ``CAPTURE_SCHEMA`` rows, adding a zero-based ``position`` ordered by :func:`capture_order`.

    To merge runs from several crawls, or an existing index with newer runs, pass their union.
    """
    runs_df = runs_df.select(
        "url_key", "timestamp", "page_id", "archive", "offset", "length"
    )
    num_captures = runs_df.count()
    num_ranges = max(
        ceil(num_captures / range_captures), get_shuffle_partitions(runs_df)
    )
    stride = max(num_captures // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sample_keys = sorted(
        _get_sort_keys(
            runs_df.filter(
                F.pmod(F.xxhash64("archive", "offset"), F.lit(stride)) == 0
            ).toArrow()
        )
    )
    splitters = [
        sample_keys[len(sample_keys) * range_id // num_ranges]
        for range_id in range(1, num_ranges)
        if sample_keys
    ]

    slices_df = map_batches(
        runs_df,
        partial(_split_runs_by_range, splitters),
        f"range int, captures array<struct<{CAPTURE_SCHEMA}>>",
    )
    partitioned_df = slices_df.repartition(num_ranges, "range")
    merged_df = materialize(
        map_groups(
            partitioned_df,
            ["range"],
            _merge_range,
            f"range int, place bigint, {CAPTURE_SCHEMA}",
        )
    )
    range_sizes = dict(merged_df.groupBy("range").count().collect())
    range_offsets = lengths_to_offsets(
        np.array([range_sizes.get(range_id, 0) for range_id in range(num_ranges)])
    ).tolist()
    position = F.get(
        collection_literal(range_offsets, "array<bigint>"), "range"
    ) + F.col("place")
    return merged_df.select(position.alias("position"), *runs_df.columns)


def add_capture_history(index_df: DataFrame) -> DataFrame:
    """Add ``n_captures`` and a one-based, chronological ``capture_number`` per URL key to a merged index."""
    totals_df = with_group_totals(
        index_df,
        ["url_key"],
        ["position"],
        {"n_captures": F.lit(1)},
        {"first": F.col("position")},
    )
    return totals_df.select(
        *index_df.columns,
        F.expr("position - first + 1 AS capture_number"),
        "n_captures",
    )
