"""Tests for content-defined chunking and repeated passage removal."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm.repeated_passages import (
    Chunker,
    find_repeated_passages,
    compute_gear_hashes,
    remove_repeated_passages,
)
from scorebook.llm.words import TokenizedTexts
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


def split_chunks(text, chunker=Chunker()):
    offsets, _ = chunker.cut(TokenizedTexts(pa.array([text], pa.string())))
    words = split_words(text)
    return [tuple(words[start:end]) for start, end in zip(offsets, offsets[1:])]


def brute_force_remaining_words(rows, window_size):
    """Return each row's words after removing every sliding window that also occurs under a lower doc_id."""
    first_doc_by_window, remaining = {}, []
    for doc_id, text in sorted(
        rows, key=lambda row: np.inf if row[0] is None else row[0]
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                != doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        remaining.append(
            (
                doc_id,
                " ".join(
                    word
                    for position, word in enumerate(words)
                    if position not in removed_positions
                ),
            )
        )
    return remaining


def test_gear_hash_matches_sequential_recurrence():
    data = np.frombuffer(generate_text(1, 50).encode(), np.uint8)
    state, expected = 0, []
    for byte in data:
        state = (2 * state + int(compute_gear_hashes(np.array([byte]))[0])) % 2**16
        expected.append(state)
    assert compute_gear_hashes(data).tolist() == expected


def test_chunks_cover_text_and_are_stable_under_insertion():
    prefix = generate_text(1, 500)
    suffix = generate_text(2, 500)
    original = split_chunks(f"{prefix} {suffix}")
    shifted = split_chunks(f"new start {prefix} and a few more words {suffix}")
    assert " ".join(sum(original, ())) == f"{prefix} {suffix}"
    assert len({len(" ".join(chunk)) for chunk in original}) > 10
    assert len(set(original) - set(shifted)) <= 6 < len(original) / 20


def test_chunks_are_independent_of_other_texts_in_batch():
    def compute_digests(texts):
        return (
            Chunker()
            .cut(TokenizedTexts(pa.array(texts, pa.string()), split_ideographs=True))[1]
            .tolist()
        )

    texts = [
        " ".join(random.Random(size).choices("abcdef漢字", k=size))
        for size in range(60)
    ]
    texts += [text for _, text in make_edge_case_rows(0)]
    for batch in (texts, texts[::-1]):
        assert compute_digests(batch) == [
            digest for text in batch for digest in compute_digests([text])
        ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(9, 80),
    st.integers(1, 26),
    st.integers(0, 30),
    st.integers(0, 30),
    st.integers(),
)
def test_middle_chunks_are_independent_of_surrounding_text(
    size, alphabet_size, prefix_length, suffix_length, seed
):
    words = random.Random(seed).choices(
        "abcdefghijklmnopqrstuvwxyz"[:alphabet_size],
        k=prefix_length + size + suffix_length,
    )
    chunker = Chunker(size)

    def get_middle_chunks(words, offset):
        chunk_by_position = [
            chunk for chunk in split_chunks(" ".join(words), chunker) for _ in chunk
        ]
        return [chunk_by_position[offset + position] for position in chunker.middle]

    assert (
        get_middle_chunks(words, prefix_length)
        == get_middle_chunks(words[prefix_length : prefix_length + size], 0)
        != []
    )


@pytest.mark.parametrize(("size", "block_bytes"), [(50, None), (20, 20_000)])
def test_matches_brute_force_sliding_window_search(spark, size, block_bytes):
    shared_passages = [generate_text(f"shared{i}", 20 * i) for i in range(6)]
    rows = [
        (
            seed,
            f"{generate_text(seed, seed)} {shared_passages[seed % 6]}\n{generate_text(-seed - 1, 30 - seed)}",
        )
        for seed in range(30)
    ]
    rows += [
        (seed, mutate_text(generate_text("family", 400), seed, 5))
        for seed in range(40, 50)
    ]
    rows += [
        (60, "spam " * 70),
        (61, f"{generate_text(61, 9)} {'spam ' * 55}"),
        (62, "a b " * 40),
        (63, "b a " * 30),
    ]
    rows += [
        *make_edge_case_rows(100),
        (200, generate_text("long", 30_000)),
        (-5, shared_passages[5]),
        (-5, shared_passages[5]),
        (None, shared_passages[4]),
    ]
    results = find_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), size, block_bytes
    ).collect()
    assert to_multiset(
        (row.doc_id, " ".join(split_words(row.text))) for row in results
    ) == to_multiset(brute_force_remaining_words(rows, size))
    text_by_id = dict(rows)
    for row in results:
        if not row.removed_spans:
            assert (row.doc_id, row.text) in rows and row.n_removed_bytes == 0
            continue
        remaining = bytearray(text_by_id[row.doc_id].encode())
        assert row.n_removed_bytes == len(remaining) - len(row.text.encode())
        for start, end in reversed(row.removed_spans):
            del remaining[start:end]
        assert remaining.decode() == row.text
    assert (200, "") in [row[:2] for row in results]


def test_removes_only_passages_of_at_least_fifty_words(spark):
    rows = []
    expected = []
    phrase = generate_text("phrase", 15)
    for doc_id in range(400):
        size = 48 + doc_id // 2 % 4
        prefix = f"{phrase} {generate_text(f'a{doc_id}', 30)}"
        suffix = generate_text(f"b{doc_id}", 30)
        rows.append(
            (
                doc_id,
                f"{prefix} {generate_text(f'passage{doc_id // 2}', size)} {suffix}",
            )
        )
        expected.append(
            (doc_id, f"{prefix} {suffix}") if doc_id % 2 and size >= 50 else rows[-1]
        )
    assert to_multiset(remove_repeated_passages(documents(spark, rows))) == to_multiset(
        expected
    )


def test_keeps_text_with_only_short_matches_across_documents(spark):
    words = generate_text("patchwork", 300).split()
    rows = [
        (start, " ".join(words[start : start + 45])) for start in range(0, 300, 5)
    ] + [(999, " ".join(words))]
    assert to_multiset(remove_repeated_passages(documents(spark, rows))) == to_multiset(
        rows
    )


def test_matching_ignores_case_and_punctuation_and_removes_attached_punctuation(spark):
    passage = generate_text(1, 60)
    reformatted = passage.upper().replace(" ", ",  ")
    rows = [(1, passage), (2, f'Start: "{reformatted}." (End)')]
    assert to_multiset(remove_repeated_passages(documents(spark, rows))) == to_multiset(
        [rows[0], (2, "Start: (End)")]
    )


def test_removes_passages_from_cjk_text_without_spaces(spark):
    passage = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(200))
    rows = [(1, passage), (2, f"はじめ{passage}おわり")]
    assert to_multiset(remove_repeated_passages(documents(spark, rows))) == to_multiset(
        [rows[0], (2, "はじめおわり")]
    )


def test_preserves_schema_and_updates_n_chars(spark):
    text = generate_text(1, 100)
    docs_df = documents(
        spark,
        [(1, text, None), (2, text, 7), (3, None, 5)],
        "doc_id int, text string, n_chars int",
    )
    result_df = remove_repeated_passages(with_conflicting_columns(docs_df))
    assert result_df.dtypes == with_conflicting_columns(docs_df).dtypes
    assert to_multiset(result_df) == to_multiset(
        (*row, *["kept"] * len(CONFLICTING_COLUMNS))
        for row in [(1, text, None), (2, "", 0), (3, None, 5)]
    )


def test_rejects_passage_length_too_short_for_rolling_hash(spark):
    with pytest.raises(ValueError, match="more than 8 words"):
        find_repeated_passages(documents(spark, []), least_words=8)


def test_empty_table(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []
