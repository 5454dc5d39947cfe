"""Tests for near-duplicate clustering against brute-force pairwise weighted Jaccard similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from scorebook.llm.arrays import lengths_to_offsets, mix64
from scorebook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from scorebook.llm.weighted_sets import WeightedSets
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import to_multiset


def brute_force_classes(rows, config=SimilarityConfig()):
    def count_shingles(text):
        words = split_words(text)
        return Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        )

    shingle_counts = [count_shingles(text) for _, text in rows]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    pseudocount = 1 + config.smoothing * len(rows)

    def tfidf_weight(multiset):
        return sum(
            n * (1 + math.log((len(rows) + pseudocount) / (doc_freq[s] + pseudocount)))
            for s, n in multiset.items()
        )

    clusters = [{row} for row in range(len(rows))]
    total_weights = [tfidf_weight(counts) for counts in shingle_counts]
    for a, b in combinations(range(len(rows)), 2):
        overlap = tfidf_weight(
            {
                s: min(shingle_counts[a][s], shingle_counts[b][s])
                for s in shingle_counts[a].keys() & shingle_counts[b].keys()
            }
        )
        is_similar = (
            overlap
            and overlap / (total_weights[a] + total_weights[b] - overlap)
            >= config.threshold
        )
        if is_similar or (rows[a][1] or "") == (rows[b][1] or ""):
            merged = clusters[a] | clusters[b]
            for row in merged:
                clusters[row] = merged
    member_ids = [
        [rows[row][0] for row in members if rows[row][0] is not None]
        for members in clusters
    ]
    return [
        (row[0], min(doc_ids, default=None), len(members))
        for row, doc_ids, members in zip(rows, member_ids, clusters)
    ]


def make_weighted_sets(*texts):
    shingles = mix64(
        np.array([shingle for text in texts for shingle, _ in text], np.uint64)
    )
    weights = np.array([weight for text in texts for _, weight in text], np.float32)
    return WeightedSets(
        shingles, weights, lengths_to_offsets([len(text) for text in texts])
    )


def test_sample_collision_rate_matches_weighted_jaccard():
    sets = make_weighted_sets(
        [(1, 2.0), (1, 2.0), (1, 2.0), (2, 0.5), (3, 4.0)],
        [(1, 2.0), (2, 0.5), (2, 0.5), (4, 1.0)],
    )
    assert sets.similarities()[0, 1] == pytest.approx(2.5 / 12)
    first, second = sets.samples(4000)
    assert np.mean(first == second) == pytest.approx(2.5 / 12, abs=0.02)


def test_clusters_match_brute_force(spark):
    texts = [generate_text(seed, 200) for seed in range(20)]
    texts += [mutate_text(texts[seed % 5], seed, seed % 8) for seed in range(40)]
    texts += [
        "two words",
        "TWO, words!",
        "two other words",
        "la " * 300,
        "la " * 280,
        "la " * 100,
    ]
    texts.append(mutate_text(generate_text("long", 30_000), 1, 50))
    rows = [*enumerate(texts), *make_edge_case_rows(1000)]
    expected = brute_force_classes(rows)
    assert 5 < sum(size > 1 for _, _, size in expected) < len(rows) - 20
    assert to_multiset(
        find_near_duplicate_clusters(with_conflicting_columns(documents(spark, rows)))
    ) == to_multiset(expected)


def test_finds_all_pairs_when_buckets_span_many_slices(spark, as_on_a_cluster):
    template = generate_text("template", 600)
    texts = [
        mutate_text(mutate_text(template, seed, 10), 100 + 2 * seed + copy, 1)
        for seed in range(30)
        for copy in range(2)
    ]
    rows = list(enumerate(texts))
    config = SimilarityConfig(
        threshold=0.9, smoothing=100.0, bands=3, band_samples=1, slice_texts=4
    )
    expected = brute_force_classes(rows, config)
    assert {size for _, _, size in expected} == {2}
    assert to_multiset(
        find_near_duplicate_clusters(documents(spark, rows), config)
    ) == to_multiset(expected)


def test_shared_boilerplate_is_downweighted(spark):
    boilerplate = generate_text("footer", 400)
    texts = [f"{generate_text(seed, 40)} {boilerplate}" for seed in range(30)]
    clusters_df = find_near_duplicate_clusters(
        documents(spark, list(enumerate(texts * 2)))
    )
    assert to_multiset(clusters_df) == to_multiset(
        (doc_id, doc_id % 30, 2) for doc_id in range(60)
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 300)
    rows = [
        (5, text),
        *[(3, mutate_text(text, 1, 1))] * 2,
        (None, text),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, *["kept"] * len(CONFLICTING_COLUMNS))
        for row in (rows[1], rows[4], rows[5])
    )


def test_empty_table(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).collect() == []
