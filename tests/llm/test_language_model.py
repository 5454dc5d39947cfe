"""Tests for Stupid Backoff scoring against a brute-force reference."""

import math
from collections import Counter

import pytest

from scorebook.llm.language_model import (
    count_ngrams,
    score_leave_one_out,
    score_with_counts,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import to_multiset, get_final_plan


def ngrams(text, order):
    words = split_words(text)
    counts = Counter(
        tuple(words[i : i + n])
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )
    counts[()] = len(words)
    return counts


def brute_force_perplexity(doc_id, text, get_count, order):
    words = split_words(text)
    score = 0.0
    n_backoffs = 0
    n_unseen = 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - order, 0) : end])
        while ngram and not get_count(ngram):
            ngram = ngram[1:]
            n_backoffs = n_backoffs + 1
            score = score + math.log10(0.4)
        n_unseen += not ngram
        score += math.log10(
            get_count(ngram) / get_count(ngram[:-1])
            if ngram
            else 1 / max(get_count(()), 1)
        )
    return (
        doc_id,
        len(words),
        n_backoffs,
        n_unseen,
        score,
        10 ** (-score / len(words)) if words else None,
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_matches_brute_force(spark, order):
    rows = [
        *((seed, generate_text(seed, 5 * seed, vocabulary=12)) for seed in range(40)),
        *make_edge_case_rows(100),
    ]
    per_doc_counts = [ngrams(text, order) for _, text in rows]
    total_counts = sum(per_doc_counts, Counter())
    expected = [
        brute_force_perplexity(
            *row, lambda ngram: total_counts[ngram] - doc_counts[ngram], order
        )
        for row, doc_counts in zip(rows, per_doc_counts)
    ]
    assert to_multiset(
        score_leave_one_out(with_conflicting_columns(documents(spark, rows)), order)
    ) == to_multiset(expected)


def test_score_matches_manual_calculation(spark):
    counts = count_ngrams(
        documents(spark, [(1, "the cat sat"), (2, "the cat ran"), (3, "a dog")])
    )
    (row,) = score_with_counts(
        documents(spark, [(9, "The cat sat; dog barks")]), counts
    ).collect()
    assert 10**row.log10_score == pytest.approx(
        2 / 8 * 1 * 1 / 2 * (0.4**2 / 8) * (0.4**3 / 8)
    )
    assert (row.n_words, row.n_backoffs, row.n_unseen) == (5, 5, 1)


def test_scores_corpus_much_larger_than_training_corpus(spark):
    training_rows = [
        (seed, generate_text(seed, 100, vocabulary=9)) for seed in range(5)
    ]
    rows = [(seed, generate_text(seed, 60, vocabulary=11)) for seed in range(100, 160)]
    total_counts = sum((ngrams(text, 3) for _, text in training_rows), Counter())
    scores_df = score_with_counts(
        documents(spark, rows),
        count_ngrams(documents(spark, training_rows)),
        block_bytes=500,
    )
    assert to_multiset(scores_df) == to_multiset(
        brute_force_perplexity(*row, total_counts.__getitem__, 3) for row in rows
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    assert score_leave_one_out(empty_df).collect() == []
    (row,) = score_with_counts(
        documents(spark, [(1, "new words")]), count_ngrams(empty_df)
    ).collect()
    assert row.n_unseen == 2


def test_leave_one_out_scans_input_once(spark, sample_dir):
    plan = get_final_plan(
        score_leave_one_out(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert plan.count("FileScan") == 1
