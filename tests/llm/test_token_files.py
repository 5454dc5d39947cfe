"""Tests for lossless round trips through block encoding and token files."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorebook.llm import patched_blocks, tokens
from scorebook.llm.arrays import lengths_to_offsets
from scorebook.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0́Σİa.,!*",
    "'s",
    "<|endoftext|>",
    "12",
    "So",
]


@settings(database=None, deadline=None)
@given(
    st.integers(0, 2**32), st.integers(0, 1500), st.integers(0, 32), st.floats(0, 0.3)
)
def test_blocks_round_trip(seed, count, bit_width, outlier_fraction):
    rng = np.random.default_rng(seed)
    outlier_mask = rng.random(count) < outlier_fraction
    values = np.where(
        outlier_mask,
        rng.integers(2**32, size=count),
        rng.integers(2**bit_width, size=count),
    )
    data, block_sizes = patched_blocks.encode(values.astype(np.uint32))
    assert (
        patched_blocks.decode(data, lengths_to_offsets(block_sizes)[:-1])[
            :count
        ].tolist()
        == values.tolist()
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 70_000 + np.arange(256, dtype=np.uint32) % 8
    values[[3, 200]] += 40_000
    data, _ = patched_blocks.encode(values)
    assert data[:7].tobytes() == (70_000).to_bytes(4, "little") + bytes([3, 2, 2])
    assert len(data) == 7 + 3 * 32 + 2 * (1 + 2)


@settings(database=None, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, ids_of, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        ids_of(text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_encoding(vocabulary, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 2000)
    for text in (generate_text(seed, 300, vocabulary=500) for seed in range(5)):
        assert vocabulary.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_supports_whitespace_preserving_tokenizer(vocabulary):
    path = str(Path(vocabulary.path).with_name("byte_bpe_50k.json"))
    text = "Spaces  matter\n\n here "
    ids, _ = tokens.Vocabulary(path, end_id=50256).encode(pa.array([text]))
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        50256,
    ]


def test_token_files_round_trip_all_ids_in_order(
    spark, tmp_path, vocabulary, ids_of, as_on_a_cluster
):
    rows = [
        *((seed * 37 % 101 - 20, generate_text(seed, seed)) for seed in range(101)),
        *make_edge_case_rows(200),
    ]
    output_dir = str(tmp_path / "token files")
    write_token_files(
        with_conflicting_columns(documents(spark, rows)), output_dir, vocabulary
    )
    stream, expected = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        expected.append(
            (
                doc_id,
                len(stream),
                len(ids_of(text)),
                np.array(ids_of(text), "<u4").tobytes(),
            )
        )
        stream += ids_of(text)
    files = sorted(Path(output_dir).glob("*.ids"))
    # Simulate a partial file left by a failed task.
    Path(output_dir, "000000-abandoned.ids").write_bytes(b"half a file")
    assert [
        tuple(row)
        for row in read_token_files(spark, output_dir).orderBy("start").collect()
    ] == expected

    assert len(files) > 1
    with pa.OSFile(str(files[0])) as file:
        assert TokenFile(file).ids(250, 530).tolist() == stream[250:530]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), output_dir, vocabulary)


def test_empty_table(spark, tmp_path, vocabulary):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).collect() == []
