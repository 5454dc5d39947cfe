"""Tests for lossless WARC round trips and the sort order of the merged index. Pages and URLs are synthetic."""

import gzip
from datetime import datetime, timedelta
from hashlib import sha1
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm.capture_index import (
    add_capture_history,
    capture_order,
    merge_runs,
    merge_sorted,
    url_key,
)
from scorebook.llm.web_archives import read_records, write_archives
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.frames import to_multiset, df_from_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"


@settings(database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_sorted(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org:443/a/?y=1&x=2#top", "org,example)/a?x=2&y=1"),
        ("http://someone@blog.example.org:8080", "org,example,blog:8080)/"),
        ("example.org/é\r\nx", "org,example)/%c3%a9%0d%0ax"),
        ("", ")/"),
    ],
)
def test_url_key_canonicalization(url, key):
    assert url_key(url) == key


def test_response_and_revisit_records_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "a\r\n\r\nWARC/1.1\r\n\r\n"
    huge_html = generate_text(1, 900_000)
    cases = [
        (1, large_html, 7),
        (7, large_html, None),
        (7, large_html, None),
        (None, large_html, 7),
        (2, small_html, None),
        (3, small_html, None),
    ]
    cases += [
        (4, None, None),
        (5, "", None),
        (6, warc_like_html, None),
        (8, huge_html, None),
    ]
    url_overrides = {4: None, 6: "http://example.org/\r\nWARC-Type: revisit"}
    pages_df = df_from_tuples(
        spark,
        PAGE_SCHEMA,
        [
            (n, url_overrides.get(n, f"http://example.org/{n}"), html)
            for n, html, _ in cases
        ],
    )
    output_dir = str(tmp_path / "a crawl")
    records_df = read_records(
        merge_runs(write_archives(with_conflicting_columns(pages_df), output_dir)),
        output_dir,
    )

    def make_expected_record(page_id, html, original_id):
        body = (html or "").encode()
        record_type, payload = ("revisit", None) if original_id else ("response", body)
        return (
            page_id,
            record_type,
            original_id,
            sha1(body).hexdigest(),
            len(body),
            payload,
        )

    assert to_multiset(records_df.drop("url", "date", "entry")) == to_multiset(
        make_expected_record(*case) for case in cases
    )
    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(output_dir).glob("*.warc.gz")
    )
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: ")
    refers_to_id = content.partition(b"WARC-Refers-To: ")[2].partition(b"\r\n")[0]
    assert b"WARC-Record-ID: " + refers_to_id in content


def test_capture_history_is_ordered_across_archives_and_ranges(
    spark, tmp_path, as_on_a_cluster
):
    def make_page(page_id):
        path = "front" if page_id % 2 else page_id % 50
        captured_at = datetime(2024, 1, 1) + timedelta(hours=page_id * 37 % 101)
        return (
            page_id,
            f"http{'s' * (page_id % 3 == 0)}://example.org/{path}",
            generate_text(page_id, 30),
            captured_at,
        )

    rows = [make_page(page_id) for page_id in range(400)]
    pages_df = df_from_tuples(spark, f"{PAGE_SCHEMA}, seen timestamp_ntz", rows)
    runs_df = write_archives(pages_df, str(tmp_path), "seen", archive_bytes=5000)
    assert runs_df.select("archive").distinct().count() > 30
    merged = (
        add_capture_history(merge_runs(runs_df, range_captures=20))
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in merged] == list(range(400))
    assert [tuple(row)[1:7] for row in merged] == sorted(
        map(tuple, runs_df.collect()), key=capture_order
    )
    front_page_history = [
        (row.capture_number, row.n_captures, row.page_id)
        for row in merged
        if row.url_key.endswith("front")
    ]
    chronological_rows = sorted(rows[1::2], key=lambda row: (row[3], row[0]))
    assert front_page_history == [
        (capture_number, 200, row[0])
        for capture_number, row in enumerate(chronological_rows, 1)
    ]
    assert min(row.timestamp for row in merged) == "20240101000000"


def test_empty_table(spark, tmp_path):
    index_df = add_capture_history(
        merge_runs(
            write_archives(df_from_tuples(spark, PAGE_SCHEMA, []), str(tmp_path))
        )
    )
    assert read_records(index_df, str(tmp_path)).collect() == []
