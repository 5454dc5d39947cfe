"""Test listing, reading and loading landing directories on disk. The corrupt files are synthetic."""

import gzip
from datetime import datetime
from hashlib import sha256

import pytest

from scorebook.adhoc.files import landed_fixtures, landed_folders, landed_roots
from scorebook.plans.raw import (
    LoadResult,
    load_files,
    load_new_files,
    find_rejected_documents,
)
from scorebook.quality.listings import detect_listing_changes
from scorebook.schemas.layers import RAW_MATCHES
from scorebook.sources import landing
from scorebook.sources.landing import landing_from_folder, read_landing
from tests.support.frames import to_multiset
from tests.support.matches import (
    UPLOAD_TS,
    make_file_records,
    write_landing_files,
    match,
)

LATER_UPLOAD_TS = datetime(2020, 1, 2, 3, 4, 5, 678000)


def make_later_file_records(contents):
    return [
        record | {"modified_ts": LATER_UPLOAD_TS}
        for record in make_file_records(contents)
    ]


def test_lists_nested_directories_in_batches_and_skips_hidden_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "FOLDERS_PER_TASK", 1)
    file_names = [f"{a}/{b}/{c}/d/e/file" for a in "xyz" for b in "xy" for c in "xy"]
    landing_dir = write_landing_files(
        tmp_path,
        make_file_records(
            dict.fromkeys([*file_names, "_upload", "x/.partial/file"], "é")
        ),
    )
    assert to_multiset(landing_from_folder(spark, landing_dir).listing) == to_multiset(
        (name, 2, UPLOAD_TS) for name in file_names
    )


def test_detects_changes_between_listings(spark, tmp_path, warehouse):
    write_landing_files(
        tmp_path / "old",
        make_file_records({"same": "a", "longer": "a", "touched": "", "gone": "a"}),
    )
    write_landing_files(
        tmp_path / "new",
        make_file_records({"same": "b", "longer": "ab"})
        + make_later_file_records({"touched": "", "in/new": ""}),
    )
    detect_listing_changes(str(tmp_path / "old"), warehouse)
    assert to_multiset(
        detect_listing_changes(str(tmp_path / "new"), warehouse)
    ) == to_multiset(
        [
            ("same", "unchanged", 1, UPLOAD_TS, 1, UPLOAD_TS),
            ("longer", "changed", 1, UPLOAD_TS, 2, UPLOAD_TS),
            ("touched", "changed", 0, UPLOAD_TS, 0, LATER_UPLOAD_TS),
            ("gone", "removed", 1, UPLOAD_TS, None, None),
            ("in/new", "new", None, None, 0, LATER_UPLOAD_TS),
        ]
    )


def test_adhoc_queries_on_landing_directory_and_single_file(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path,
        make_file_records(
            {"a/m.json.gz": match(teams=["Ants"]), "b/m.json": match(), "b/empty": ""}
        ),
    )
    assert to_multiset(
        landed_folders(spark, "", landing=landing_dir).select("folder", "files")
    ) == to_multiset([("a", 1), ("b", 2)])
    assert to_multiset(
        landed_fixtures(spark, "", landing=landing_dir).select("first_team")
    ) == to_multiset([("Ants",), ("Alpha",)])
    (row,) = landed_roots(spark, "", "a/m.json.gz", landing_dir).collect()
    assert (row.file_name, row.file_row, row.modified_ts) == (
        "a/m.json.gz",
        1,
        UPLOAD_TS,
    ) and "Ants" in row.info
    with pytest.raises(FileNotFoundError):
        landed_roots(spark, "", "a", landing_dir)


def test_corrupt_files_are_quarantined_with_content_hash(spark, tmp_path):
    write_landing_files(tmp_path, make_file_records({"cut.json": "{"}))
    (tmp_path / "cut.json.gz").write_bytes(gzip.compress(b"[]")[:-6])
    rejected = {
        row.stg_file_name: row
        for row in find_rejected_documents(read_landing(spark, str(tmp_path))).collect()
    }
    assert {row.reason for row in rejected.values()} == {"invalid_json"} and len(
        rejected
    ) == 2
    assert rejected["cut.json"].stg_file_hashkey == sha256(b"{").hexdigest()


def test_reads_only_new_files_and_files_with_changed_mtime(spark, tmp_path, warehouse):
    def load_incrementally():
        landing_area = landing_from_folder(spark, landing_dir)
        opened_files = set()

        def read_spy(listing_df):
            opened_files.update(row.file_name for row in listing_df.collect())
            return landing_area.read(listing_df)

        return (
            load_new_files(
                landing_area._replace(read=read_spy), warehouse, trust_times=True
            ),
            opened_files,
        )

    landing_dir = write_landing_files(
        tmp_path / "in",
        make_file_records({"kept": match(), "touched": match(), "corrected": match()}),
    )
    load_files(read_landing(spark, landing_dir), warehouse)
    write_landing_files(
        tmp_path / "in",
        make_later_file_records(
            {"touched": match(), "corrected": match(city="Hull"), "new": []}
        ),
    )
    assert load_incrementally() == (
        LoadResult(4, 2, 1, 1),
        {"touched", "corrected", "new"},
    )
    assert load_incrementally() == (LoadResult(4), set())
    assert warehouse.read(RAW_MATCHES).count() == 4
