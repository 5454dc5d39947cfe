"""Tests for the FM-index and benchmark decontamination against brute-force references."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm.decontamination import Benchmark, decontaminate, find_contamination
from scorebook.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import to_multiset, get_final_plan, df_from_tuples

ITEM_SCHEMA = "item_id bigint, text string"


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 8),
    st.lists(st.integers(0, 3), min_size=1, max_size=5),
)
def test_index_finds_every_occurrence(period, repeats, pattern):
    text = [1, 2, 3, *period * repeats]
    assert build_suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(len(text) + 1), key=lambda i: text[i:]
    )
    index = FMIndex(np.array(text))
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def brute_force_contamination(doc_id, text, items):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        ngram_size = min(len(item_words), 13)
        item_ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for i in range(len(words) - ngram_size + 1):
            if tuple(words[i : i + ngram_size]) in item_ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize(
    ("shard_bytes", "broadcast_bytes"), [(2**22, 2**20), (2000, 0)]
)
def test_find_contamination_matches_brute_force(spark, shard_bytes, broadcast_bytes):
    item_words = generate_text("item", 40).split()
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[20:])),
        (9, "Ünï ΣΑΣ"),
        (3, "la " * 30),
        (None, "twice over"),
    ]
    items += [
        (4, None),
        (5, "..."),
        (6, " ".join(generate_text("long", 30_000).split()[-13:])),
        (7, "ünï"),
    ]
    rows = [
        (
            n,
            f"{generate_text(n, 10 * n)} {', '.join(item_words[n : 2 * n]).upper()} {generate_text(-n, 3)}",
        )
        for n in range(8, 30)
    ]
    rows += [
        (50, " ".join(item_words[:7])),
        (51, " ".join(item_words[7:14])),
        (52, "la " * 12),
        (53, "la " * 500),
        *make_edge_case_rows(100),
    ]
    benchmark = Benchmark(
        df_from_tuples(spark, ITEM_SCHEMA, items), broadcast_bytes=broadcast_bytes
    )
    result_df = find_contamination(
        with_conflicting_columns(documents(spark, rows)).coalesce(1),
        benchmark,
        shard_bytes,
    )
    assert to_multiset(result_df.drop("spans")) == to_multiset(
        brute_force_contamination(*row, items) for row in rows
    )
    assert "Exchange" not in get_final_plan(result_df)


def test_drops_contaminated_rows_and_removes_small_overlaps(spark):
    item_text = generate_text("item", 13)
    rows = [
        (1, f"{item_text} {generate_text(1, 247)}"),
        (2, f"é {item_text}. {generate_text(2, 247)}"),
        (3, generate_text(3, 20)),
        (4, None),
    ]
    clean_df = decontaminate(
        with_conflicting_columns(documents(spark, rows)),
        Benchmark(df_from_tuples(spark, ITEM_SCHEMA, [(1, item_text)])),
    )
    assert to_multiset(clean_df) == to_multiset(
        (*row, *["kept"] * len(CONFLICTING_COLUMNS))
        for row in [(2, f"é . {generate_text(2, 247)}"), *rows[2:]]
    )


def test_empty_tables(spark):
    empty_benchmark = Benchmark(df_from_tuples(spark, ITEM_SCHEMA, []))
    assert find_contamination(documents(spark, []), empty_benchmark).collect() == []
    assert to_multiset(
        decontaminate(documents(spark, [(1, "some text")]), empty_benchmark)
    ) == to_multiset([(1, "some text")])
