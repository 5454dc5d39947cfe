"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards, builds a word-level FM-index per shard, and searches it for
every benchmark *window*: a word 13-gram of an item, or the whole item if it is shorter.
Words are compared exactly, not by hash, and documents are never shuffled. A word is a *hit* if it is part
of a matched window, and a document is *contaminated* if at least 5% of its words are hits.

Each row is evaluated independently, regardless of its id or text length. Null and empty texts have no
words, in both documents and items. Items with the same id count as one. An item with a null id still
produces hits but is not listed in ``item_ids``.
Extra columns may have any name; the report ignores them and the filter preserves them.
Empty input produces empty output.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scorebook.llm.arrays import (
    lengths_to_offsets,
    deduplicate_pairs,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
    sum_segments,
)
from scorebook.llm.documents import (
    SPANS_TYPE,
    Spans,
    keeps_columns,
    select_text_columns,
)
from scorebook.llm.fm_index import FMIndex
from scorebook.llm.storage import MAX_BROADCAST_BYTES, SideTable
from scorebook.llm.tasks import BATCH_BYTES, Columns, map_batches
from scorebook.llm.words import TokenizedTexts

WINDOW_WORDS = 13
WORDS_PER_HIT = 20

_BETWEEN_TEXTS, _FIRST_WORD = 1, 2


class _ShardMatches(NamedTuple):
    words: np.ndarray
    hits: np.ndarray
    contaminated: np.ndarray
    items: list[list[str]]
    spans: Spans


class _ShardIndex:
    """An FM-index over a batch of documents that accumulates matches across searches."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = TokenizedTexts(texts)
        encoded = self._words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD,
            self._words.bounds[1:],
            _BETWEEN_TEXTS,
        )
        self._index = FMIndex(symbols)
        self._text_ends = self._words.bounds[1:] + np.arange(len(texts))
        # Difference array over words: +1 at the first word of each match, -1 just past its last word.
        self._coverage = np.zeros(len(encoded) + 1, np.int64)
        self._items = [set() for _ in range(len(texts))]

    def _symbols(self, words: TokenizedTexts) -> np.ndarray:
        encoded = words.strings().dictionary_encode()
        query_word_ids = (
            pc.index_in(self._vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
        )
        shared_vocab_ids = np.flatnonzero(query_word_ids >= 0)
        symbols = np.zeros(len(encoded.dictionary), np.int64)
        symbols[query_word_ids[shared_vocab_ids]] = shared_vocab_ids + _FIRST_WORD
        return symbols[encoded.indices.to_numpy()]

    def search(self, items: pa.RecordBatch, window_words: int) -> None:
        """Search the shard for every window of the benchmark items and record the matches."""
        words = TokenizedTexts(items["text"])
        window_sizes = np.minimum(words.counts, window_words)
        window_counts = np.where(window_sizes > 0, words.counts - window_sizes + 1, 0)
        window_to_item = offsets_to_segment_ids(lengths_to_offsets(window_counts))
        first_rows, match_counts = self._index.search(
            self._symbols(words),
            ranges(words.bounds[:-1], window_counts),
            window_sizes[window_to_item],
        )
        matched_windows = np.flatnonzero(match_counts)

        # Deduplicate identical windows into phrases so that each is located only once.
        matches = np.stack(
            [
                first_rows[matched_windows],
                match_counts[matched_windows],
                window_sizes[window_to_item[matched_windows]],
            ]
        )
        (first_rows, match_counts, phrase_lengths), window_to_phrase = np.unique(
            matches, axis=1, return_inverse=True
        )
        match_to_phrase = offsets_to_segment_ids(lengths_to_offsets(match_counts))
        positions = self._index.locate(ranges(first_rows, match_counts))
        doc_indices = np.searchsorted(self._text_ends, positions)
        np.add.at(self._coverage, positions - doc_indices, 1)
        np.add.at(
            self._coverage,
            positions - doc_indices + phrase_lengths[match_to_phrase],
            -1,
        )

        item_ids = items["item_id"].to_pylist()
        item_ids_by_phrase = [set() for _ in first_rows]
        for phrase_index, item_index in zip(
            *deduplicate_pairs(window_to_phrase, window_to_item[matched_windows]),
            strict=True,
        ):
            item_ids_by_phrase[phrase_index].add(item_ids[item_index])
        for phrase_index, doc_index in zip(
            *deduplicate_pairs(match_to_phrase, doc_indices), strict=True
        ):
            self._items[doc_index] |= item_ids_by_phrase[phrase_index]

    def findings(self, words_per_hit: int) -> _ShardMatches:
        """Aggregate matches per document, merging overlapping and adjacent matches into spans."""
        words = self._words
        doc_indices = self._words.texts()
        is_hit = np.cumsum(self._coverage[:-1]) > 0
        run_offsets = find_run_offsets(doc_indices, is_hit)
        is_hit_run = is_hit[run_offsets[:-1]]
        first_words = run_offsets[:-1][is_hit_run]
        last_words = run_offsets[1:][is_hit_run] - 1
        doc_starts = words.text_starts[doc_indices[first_words]]
        span_offsets = np.searchsorted(first_words, words.bounds)
        spans = Spans(
            words.starts[first_words] - doc_starts,
            words.ends[last_words] - doc_starts,
            span_offsets,
        )
        hit_counts = sum_segments(is_hit, words.bounds)
        is_contaminated = (hit_counts > 0) & (
            words_per_hit * hit_counts >= words.counts
        )
        return _ShardMatches(
            words.counts,
            hit_counts,
            is_contaminated,
            [sorted(ids - {None}) for ids in self._items],
            spans,
        )


class Benchmark:
    """Benchmark items (``item_id``, ``text``) and their matching parameters. There is no size limit on the items."""

    def __init__(
        self,
        items_df: DataFrame,
        window_words: int = WINDOW_WORDS,
        words_per_hit: int = WORDS_PER_HIT,
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        valid_df = items_df.selectExpr(
            "string(item_id) AS item_id", "string(text) AS text"
        ).filter("text IS NOT NULL")
        self._items = SideTable(
            valid_df, "octet_length(concat_ws('', item_id, text)) + 8L", broadcast_bytes
        )
        self._window_words = window_words
        self._words_per_hit = words_per_hit

    def find_in(self, texts: pa.Array) -> _ShardMatches:
        """Index one shard and search it for all benchmark items."""
        shard_index = _ShardIndex(texts)
        for items in self._items.blocks(BATCH_BYTES):
            shard_index.search(items, self._window_words)
        return shard_index.findings(self._words_per_hit)


def find_contamination(
    docs: DataFrame, benchmark: Benchmark, shard_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Report ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, sorted ``item_ids`` and byte ``spans`` per row."""

    def report_shard(shard: pa.RecordBatch) -> Columns:
        matches = benchmark.find_in(shard["text"])
        return (
            shard["doc_id"],
            matches.words,
            matches.hits,
            matches.contaminated,
            matches.items,
            matches.spans.column(),
        )

    schema = f"doc_id bigint, n_words bigint, n_hit bigint, contaminated boolean, item_ids array<string>, spans {SPANS_TYPE}"
    return map_batches(select_text_columns(docs), report_shard, schema, shard_bytes)


@keeps_columns
def decontaminate(
    docs: DataFrame, benchmark: Benchmark, shard_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Drop contaminated rows and remove the matched spans from rows below the contamination threshold."""

    def decontaminate_shard(shard: pa.RecordBatch) -> Columns:
        matches = benchmark.find_in(shard["text"])
        return matches.spans.cut_from(shard).filter(~matches.contaminated).columns

    return map_batches(docs, decontaminate_shard, docs.schema, shard_bytes)
