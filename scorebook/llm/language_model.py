"""N-gram language model scoring with stupid backoff (Brants et al., 2007), using counts, joins and sums.

A word's score is the relative frequency of the longest counted n-gram that ends in it, multiplied by
``backoff`` for every context word dropped. An out-of-vocabulary word backs off once more and is scored
as if its count were 1. N-grams do not cross document boundaries, so the first words of a document
use a shorter context without penalty.

Both scorers return one row per input row, including null and duplicate ids: ``doc_id``, ``n_words``,
``n_backoffs``, ``n_unseen``, the summed ``log10_score`` and the ``perplexity``. A text without words
scores 0 and has a null perplexity. Texts are never truncated for counting or scoring.
Extra columns are ignored, whatever their names. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorebook.llm.arrays import offsets_to_segment_ids, find_run_offsets
from scorebook.llm.documents import select_text_columns
from scorebook.llm.key_tables import DocumentBlocks, KeySpace, join_table, sum_by_key
from scorebook.llm.tasks import Columns
from scorebook.llm.words import TokenizedTexts

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4

# With a million n-grams per bucket, about one in a million collides with another and shares its count.
KEY_BITS = 40

_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, n_unseen bigint, log10_score double, perplexity double"


@dataclass(frozen=True)
class NgramCounts:
    """Counts of all n-grams of up to ``order`` words. ``table`` can be saved and reloaded."""

    table: DataFrame
    space: KeySpace
    order: int


def _compute_ngram_keys(
    tokens: TokenizedTexts, space: KeySpace, order: int
) -> np.ndarray:
    """Return key 0 for the empty n-gram, followed by the keys of all unigrams, all bigrams and so on."""
    positions = tokens.places()
    complete_hashes = (
        hashes[positions >= context_len]
        for context_len, hashes in enumerate(tokens.ngram_hashes(order))
    )
    return np.concatenate(
        [[0], *(np.maximum(space.keys(hashes), 1) for hashes in complete_hashes)]
    )


def _count_block(
    space: KeySpace, order: int, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    tokens = TokenizedTexts(block["text"])
    keys = _compute_ngram_keys(tokens, space, order)
    keys.sort()
    offsets = find_run_offsets(keys)
    counts = np.diff(offsets)
    counts[0] = tokens.bounds[-1]
    return keys[offsets[:-1]], counts


def _get_counts_per_occurrence(
    keys: np.ndarray, joined: np.ndarray, text_ids: np.ndarray | None
) -> np.ndarray:
    """Return the joined count for each key occurrence, minus the count in its own text if ``text_ids`` is given."""
    sort_order = np.argsort(keys)
    ranks = offsets_to_segment_ids(find_run_offsets(keys[sort_order]))
    counts = joined[ranks]
    if text_ids is not None:
        # Sort by (key, position) so that a key's occurrences within one text are contiguous.
        sort_order |= ranks.astype(np.int64) << 32
        sort_order.sort()
        sort_order &= 0xFFFFFFFF
        in_text_counts = np.diff(find_run_offsets(ranks, text_ids[sort_order]))
        counts -= np.repeat(in_text_counts, in_text_counts)
    occurrence_counts = np.empty_like(counts)
    occurrence_counts[sort_order] = np.maximum(counts, 0)
    return occurrence_counts


def _score_block(
    space: KeySpace,
    order: int,
    backoff: float,
    leave_own_out: bool,
    block: pa.RecordBatch,
    joined: np.ndarray,
) -> Columns:
    tokens = TokenizedTexts(block["text"])
    positions = tokens.places()
    text_ids = tokens.texts()
    complete_masks = [positions >= context_len for context_len in range(order)]
    ngram_text_ids = (
        np.concatenate([np.int32([-1]), *(text_ids[mask] for mask in complete_masks)])
        if leave_own_out
        else None
    )
    counts = _get_counts_per_occurrence(
        _compute_ngram_keys(tokens, space, order), joined, ngram_text_ids
    )[1:]

    context_counts = np.maximum(joined[0] - leave_own_out * tokens.counts, 1)[text_ids]
    frequency = 1 / context_counts
    matched_length = np.zeros(len(positions), np.int64)
    for length, mask in enumerate(complete_masks, 1):
        ngram_counts = np.zeros(len(positions), np.int64)
        ngram_counts[mask], counts = np.split(counts, [np.count_nonzero(mask)])
        seen = (
            (ngram_counts > 0)
            & (context_counts >= ngram_counts)
            & (matched_length == length - 1)
        )
        np.divide(ngram_counts, context_counts, out=frequency, where=seen)
        matched_length += seen
        context_counts = np.roll(ngram_counts, 1)

    backoff_steps = np.minimum(positions + 1, order) - matched_length
    sum_per_text = partial(np.bincount, text_ids, minlength=block.num_rows)
    score = sum_per_text(np.log10(frequency) + backoff_steps * np.log10(backoff))
    perplexity = pa.array(
        10 ** (-score / np.maximum(tokens.counts, 1)), mask=tokens.counts == 0
    )
    return (
        block["doc_id"],
        tokens.counts,
        sum_per_text(backoff_steps),
        sum_per_text(matched_length == 0),
        score,
        perplexity,
    )


def count_ngrams(
    corpus: DataFrame, order: int = NGRAM_ORDER, block_bytes: int | None = None
) -> NgramCounts:
    """Count all n-grams in ``corpus`` into a hash-partitioned table."""
    blocks = DocumentBlocks(select_text_columns(corpus), block_bytes)
    space = KeySpace(blocks.count, KEY_BITS)
    return NgramCounts(
        sum_by_key(blocks.postings(space, partial(_count_block, space, order)), space),
        space,
        order,
    )


def score_with_counts(
    docs: DataFrame,
    counts: NgramCounts,
    backoff: float = BACKOFF_FACTOR,
    block_bytes: int | None = None,
) -> DataFrame:
    """Score documents using n-gram counts from another corpus, such as a trusted reference corpus."""
    blocks = DocumentBlocks(select_text_columns(docs), block_bytes)
    ngrams = blocks.postings(
        counts.space, partial(_count_block, counts.space, counts.order)
    )
    joined = join_table(ngrams, counts.table, counts.space, blocks.count)
    return blocks.with_answers(
        joined,
        partial(_score_block, counts.space, counts.order, backoff, False),
        _SCORES_SCHEMA,
    )


def score_leave_one_out(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    backoff: float = BACKOFF_FACTOR,
    block_bytes: int | None = None,
) -> DataFrame:
    """Score each row using counts from all other rows, since its own counts would make any text score well."""
    blocks = DocumentBlocks(select_text_columns(docs), block_bytes)
    space = KeySpace(blocks.count, KEY_BITS)
    ngrams = blocks.postings(space, partial(_count_block, space, order))
    # Prune singleton n-grams: they occur only in the row being scored, so their leave-one-out count is 0.
    joined = join_table(ngrams, sum_by_key(ngrams, space, least=2), space, blocks.count)
    return blocks.with_answers(
        joined, partial(_score_block, space, order, backoff, True), _SCORES_SCHEMA
    )
