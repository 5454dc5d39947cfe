"""Deduplicate passages across documents using content-defined chunking.

1. A rolling gear hash is computed over the bytes of each text's words, ignoring case and punctuation. A chunk ends
   after every word whose hash is the minimum of some window of ``longest`` words. Boundaries depend only
   on the surrounding words, so an insertion affects only nearby boundaries.
2. Chunks are compared by digest across the corpus. A chunk is *shared* if at least two rows contain it. No chunk
   of a passage exceeds ``longest`` words, so the middle of every repeated passage consists of shared chunks.
3. Consecutive shared chunks may still match different documents, especially in a large corpus, and a passage rarely
   ends at a chunk boundary. The surrounding windows of ``least_words`` words are therefore verified by their own digests.

A word is removed, with its trailing punctuation and whitespace, if and only if it is part of ``least_words`` consecutive
words that also occur in a document with a lower id. The first occurrence of a passage is therefore kept, as are short
common phrases and repetition within a single text. In scripts without spaces, each character counts as a word.

Rows with equal ids are not deduplicated against each other, and null ids sort last. Null and empty
texts, and texts without words, are left unchanged. Texts of any length are chunked in full.
Other columns, regardless of name, are ignored by the report and preserved by removal. Empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scorebook.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    deduplicate_pairs,
    hash_spans,
    find_run_offsets,
    mix64,
)
from scorebook.llm.documents import (
    SPANS_TYPE,
    Spans,
    keeps_columns,
    select_text_columns,
)
from scorebook.llm.key_tables import (
    DocumentBlocks,
    KeySpace,
    compare_with_totals,
    concat_lookup_results,
)
from scorebook.llm.tasks import Columns
from scorebook.llm.words import TokenizedTexts

MIN_PASSAGE_WORDS = 50

# Hash width in bits. Each step shifts by one bit, so this is also the rolling window size in bytes.
_HASH_BITS = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint16
)

# Maximum number of words that can affect the hash, since each takes at least one letter and a separator.
_HASH_CONTEXT_WORDS = _HASH_BITS // 2

_MAX_DOC_ID = 2**63 - 1


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + gear[byte]`` after each byte, doubling the covered window on each pass."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < _HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _build_window_start_mask(words: TokenizedTexts, size: int) -> np.ndarray:
    """Return a mask of the words that start a full window of ``size`` words within their text."""
    return words.places() + size <= np.repeat(words.counts, words.counts)


def _reduce_sliding_windows(
    values: np.ndarray, size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``size`` values by doubling. The two operands of the last step may overlap."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker that guarantees shared chunks for texts sharing a passage of ``least_words`` words."""

    least_words: int = MIN_PASSAGE_WORDS

    def __post_init__(self) -> None:
        if self.least_words <= _HASH_CONTEXT_WORDS:
            raise ValueError(
                f"a passage must have more than {_HASH_CONTEXT_WORDS} words"
            )

    @property
    def longest(self) -> int:
        """Maximum chunk length in words, except for a text's first chunk. The average is about half of this."""
        return max((self.least_words - _HASH_CONTEXT_WORDS) // 5, 1)

    @property
    def middle(self) -> range:
        """Word positions in a passage whose chunks do not depend on the surrounding text."""
        margin = 2 * (self.longest - 1)
        return range(_HASH_CONTEXT_WORDS + margin, self.least_words - margin)

    def cut(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offsets and digests of the chunks. No chunk spans two texts."""
        data, byte_offsets = words.separated()
        hashes = compute_gear_hashes(data)[byte_offsets[1:] - 1]
        min_hashes = _reduce_sliding_windows(hashes, self.longest, np.minimum)
        # Skip each text's first words so that its chunk boundaries are independent of the preceding text.
        is_valid_window = (
            _build_window_start_mask(words, self.longest)
            & (words.places() >= _HASH_CONTEXT_WORDS - 1)
        )[: len(min_hashes)]
        is_boundary = np.zeros(len(hashes) + 1, bool)
        is_boundary[words.bounds] = True
        for step in range(self.longest):
            is_boundary[step + 1 :][: len(min_hashes)] |= is_valid_window & (
                hashes[step:][: len(min_hashes)] == min_hashes
            )
        chunk_offsets = np.flatnonzero(is_boundary)
        return chunk_offsets, hash_spans(
            data, byte_offsets[chunk_offsets[:-1]], byte_offsets[chunk_offsets[1:]]
        )


class _ChunkedBlock:
    """A block's chunks, with the number of rows in the block that contain each digest."""

    def __init__(
        self, key_space: KeySpace, chunker: Chunker, block: pa.RecordBatch
    ) -> None:
        self.words = TokenizedTexts(block["text"], split_ideographs=True)
        self._bounds, digests = chunker.cut(self.words)
        self.keys, self._key_numbers = np.unique(
            key_space.keys(digests), return_inverse=True
        )
        self.holders = np.bincount(
            deduplicate_pairs(self._key_numbers, self.words.texts()[self._bounds[:-1]])[
                0
            ]
        )

    def shared_words(self, in_other_block: np.ndarray) -> np.ndarray:
        """Return a mask of the words in shared chunks, given whether each key also occurs in another block."""
        return np.repeat(
            (self.holders + in_other_block > 1)[self._key_numbers],
            np.diff(self._bounds),
        )


class _CandidateWindows:
    """A block's windows whose middle consists of shared chunks, with the minimum ``doc_id`` of each within the block."""

    def __init__(
        self,
        key_space: KeySpace,
        chunker: Chunker,
        block: pa.RecordBatch,
        lookup_results: np.ndarray,
    ) -> None:
        chunked = _ChunkedBlock(key_space, chunker, block)
        in_other_block, self._earlier_elsewhere = np.split(
            lookup_results, [len(chunked.keys)]
        )
        self._words = chunked.words
        self._size = chunker.least_words
        middle = chunker.middle
        shared_cumsum = lengths_to_offsets(chunked.shared_words(in_other_block))
        starts = np.flatnonzero(_build_window_start_mask(self._words, self._size))
        self._starts = starts[
            shared_cumsum[starts + middle.stop] - shared_cumsum[starts + middle.start]
            == len(middle)
        ]
        self._texts = self._words.texts()[self._starts]
        self._ids = (
            block["doc_id"]
            .cast(pa.int64())
            .fill_null(_MAX_DOC_ID)
            .to_numpy()[self._texts]
        )

        digests = _reduce_sliding_windows(
            self._words.hashes(),
            self._size,
            lambda left, right: mix64(left * GOLDEN_RATIO_64 + right),
        )
        self.keys, self._key_numbers = np.unique(
            key_space.keys(digests[self._starts]), return_inverse=True
        )
        self.first_ids = np.full(len(self.keys), _MAX_DOC_ID)
        np.minimum.at(self.first_ids, self._key_numbers, self._ids)

    def repeats(self) -> Spans:
        """Return the spans to remove. The lookup results must also flag windows with a lower id in another block."""
        is_duplicate = (self._earlier_elsewhere[self._key_numbers] > 0) | (
            self.first_ids[self._key_numbers] < self._ids
        )
        starts = self._starts[is_duplicate]
        text_idx = self._texts[is_duplicate]
        run_offsets = find_run_offsets(
            text_idx, np.cumsum(np.diff(starts, prepend=0) > self._size)
        )
        text_idx = text_idx[run_offsets[:-1]]
        span_starts = starts[run_offsets[:-1]]
        span_ends = starts[run_offsets[1:] - 1] + self._size
        span_offsets = np.searchsorted(text_idx, np.arange(len(self._words.bounds)))
        return Spans(
            self._words.breaks(text_idx, span_starts),
            self._words.breaks(text_idx, span_ends),
            span_offsets,
        )


def _map_blocks_with_repeats(
    docs: DataFrame,
    chunker: Chunker,
    block_bytes: int | None,
    func: Callable[[pa.RecordBatch, Spans], Columns],
    schema: str | StructType,
) -> DataFrame:
    blocks = DocumentBlocks(docs, block_bytes)
    key_space = KeySpace(blocks.count)

    def count_docs_per_chunk(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        chunked = _ChunkedBlock(key_space, chunker, block)
        return chunked.keys, chunked.holders

    def get_min_doc_ids(
        block: pa.RecordBatch, lookup_results: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = _CandidateWindows(key_space, chunker, block, lookup_results)
        return candidates.keys, candidates.first_ids

    def process_block(block: pa.RecordBatch, lookup_results: np.ndarray) -> Columns:
        return func(
            block,
            _CandidateWindows(key_space, chunker, block, lookup_results).repeats(),
        )

    shared_chunk_flags = compare_with_totals(
        blocks.postings(key_space, count_docs_per_chunk), np.add, np.greater
    )
    earlier_window_flags = compare_with_totals(
        blocks.postings(key_space, get_min_doc_ids, shared_chunk_flags),
        np.minimum,
        np.less,
    )
    return blocks.with_answers(
        concat_lookup_results(shared_chunk_flags, earlier_window_flags, key_space),
        process_block,
        schema,
    )


def find_repeated_passages(
    docs: DataFrame,
    least_words: int = MIN_PASSAGE_WORDS,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_removed_bytes`` and ``removed_spans`` as byte ranges."""

    def build_report(block: pa.RecordBatch, spans: Spans) -> Columns:
        return (
            block["doc_id"],
            spans.cut_from(block)["text"],
            spans.sizes(),
            spans.column(),
        )

    schema = f"doc_id bigint, text string, n_removed_bytes bigint, removed_spans {SPANS_TYPE}"
    return _map_blocks_with_repeats(
        select_text_columns(docs),
        Chunker(least_words),
        block_bytes,
        build_report,
        schema,
    )


@keeps_columns
def remove_repeated_passages(
    docs: DataFrame,
    least_words: int = MIN_PASSAGE_WORDS,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return all rows with repeated passages removed from their texts. A full duplicate is left with an empty text."""

    def remove_spans(block: pa.RecordBatch, spans: Spans) -> Columns:
        return spans.cut_from(block).columns

    return _map_blocks_with_repeats(
        docs, Chunker(least_words), block_bytes, remove_spans, docs.schema
    )
