"""Tests for warehouse tables, CSV exports and the shared checkpoint directory."""

import csv
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scorebook.plans.export import Export, RowCountError
from scorebook.schemas.spec import TableSpec, strings
from scorebook.sources.csv_folders import read_csv, write_csv
from scorebook.sources.files import CommitLog, Location
from scorebook.sources.scratch import (
    CHECKPOINT_SETTING,
    truncate_lineage,
    new_scratch_path,
    get_checkpoint_dir,
)
from scorebook.sources.tables import MAX_OPEN_FILES, MissingValuesError
from tests.support.faults import stopping_before_commit
from tests.support.frames import to_multiset, df_from_tuples

NOTES = TableSpec("test", "notes", {"id": "bigint", "note": "string"}, required=("id",))
REJECTED_NOTES = TableSpec("test", "bad_notes", {"note": "string", "reason": "string"})


def notes(spark, *rows):
    return df_from_tuples(spark, NOTES.schema, rows).coalesce(1)


def test_append_conforms_rows_to_table_schema(spark, warehouse):
    table = warehouse.table(NOTES)
    assert (
        table.read().dtypes == [("id", "bigint"), ("note", "string")]
        and table.read().isEmpty()
    )
    assert (
        table.append(df_from_tuples(spark, "other string, id string", [("x", "7")]))
        == 1
    )
    assert to_multiset(table.read()) == to_multiset([(7, None)])


def test_overwrite_from_same_table_keeps_previous_snapshot_readable(spark, warehouse):
    table = warehouse.table(NOTES)
    table.replace(notes(spark, (1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 1))
    assert (to_multiset(snapshot_df), to_multiset(table.read())) == (
        to_multiset([(1, "a")]),
        to_multiset([(2, "a")]),
    )


@pytest.mark.parametrize(
    ("spoilt_id", "error"),
    [("NULL", MissingValuesError), ("raise_error('lost')", PySparkException)],
)
def test_failed_write_is_rolled_back(spark, warehouse, spoilt_id, error):
    table = warehouse.table(NOTES)
    table.replace(notes(spark, (1, "a")))
    dirs_before = table.location.children()
    with pytest.raises(error):
        table.replace(spark.range(8).selectExpr(f"if(id = 7, {spoilt_id}, id) AS id"))
    assert to_multiset(table.read()) == to_multiset([(1, "a")])
    assert table.location.children() == dirs_before


def test_read_ignores_uncommitted_files(spark, warehouse):
    table = warehouse.table(NOTES)
    with stopping_before_commit(NOTES):
        table.append(notes(spark, (1, "lost")))
    table.append(notes(spark, (2, "kept")))
    assert to_multiset(table.read()) == to_multiset([(2, "kept")])


def test_append_to_named_segment_overwrites_previous_attempt(spark, warehouse):
    table = warehouse.table(NOTES)
    for segment, row in [
        ("one", (1, "a")),
        ("two", (2, "first try")),
        ("two", (2, "second try")),
    ]:
        table.append(notes(spark, row), segment)
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "second try")])


def test_rejected_rows_are_quarantined_and_skip_not_null_checks(spark, warehouse):
    table = warehouse.table(NOTES)
    quarantine = warehouse.table(REJECTED_NOTES)
    df = notes(spark, (1, "a"), (None, "b")).selectExpr(
        "*", "id IS NULL AS rejected", "'no id' AS reason"
    )
    assert table.replace(df, quarantine) == 1
    assert (to_multiset(table.read()), to_multiset(quarantine.read())) == (
        to_multiset([(1, "a")]),
        to_multiset([("b", "no id")]),
    )
    table.replace(df.filter("id = 1"), quarantine)
    assert quarantine.read().isEmpty()


def test_merge_rewrites_only_files_with_matching_keys(spark, warehouse):
    table = warehouse.table(NOTES)
    table.replace(spark.range(0, 9, numPartitions=3).withColumn("note", F.lit("old")))
    original_files = set(table.read().inputFiles())
    table.merge(
        notes(spark, (0, "new"), (9, "new")),
        df_from_tuples(spark, "id bigint", [(0,), (1,), (9,)]),
    )
    assert len(original_files & set(table.read().inputFiles())) == 2
    table.merge(
        notes(spark, (4, "newer")), df_from_tuples(spark, "id bigint", [(4,), (9,)])
    )
    assert to_multiset(table.read()) == to_multiset(
        [(0, "new"), (4, "newer"), *((id_, "old") for id_ in (2, 3, 5, 6, 7, 8))]
    )


def test_reopened_commit_log_returns_latest_record(spark, tmp_path):
    log_dir = Location(spark, str(tmp_path))
    for number in range(1, 20):
        CommitLog(log_dir).add({"number": number})
        assert CommitLog(log_dir).latest() == {"number": number}


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "\0",
        "a",
        "é😀",
        "\ufeff",
        "\u2028",
        "null",
    ]
    texts = [
        None,
        "x" * 100_000,
        *("".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(2000)),
    ]
    spec = TableSpec("test", "texts", strings("a", "b", "c"))
    rows = [tuple(rng.choices(texts, k=3)) for _ in range(3000)] + [
        (None,) * 3,
        ("A", "B", "C"),
        tuple(texts[:3]),
    ]
    output_dir = tmp_path / "texts"

    assert write_csv(
        df_from_tuples(spark, spec.schema, rows), spec, str(output_dir)
    ) == len(rows)
    assert to_multiset(read_csv(spark, spec, str(output_dir))) == to_multiset(rows)

    stdlib_rows = []
    for path in output_dir.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == ["A", "B", "C"]
        stdlib_rows += [
            [None if field == "\\N" else field for field in record]
            for record in records
        ]
    assert to_multiset(stdlib_rows) == to_multiset(rows)


def test_export_replaces_previous_export_only_on_success(spark, tmp_path):
    export = Export(spark, str(tmp_path))
    export.publish({NOTES: notes(spark, (1, "first"))})
    export.publish({NOTES: notes(spark, (2, "a,b"), (3, None), (4, ""))})
    with pytest.raises(PySparkException):
        export.publish(
            {
                NOTES: notes(spark),
                REJECTED_NOTES: spark.range(1).selectExpr(
                    "raise_error('lost') AS note"
                ),
            }
        )

    (receipt,) = export.receipts().collect()
    assert tuple(receipt)[:5] == ("notes", "ID,NOTE", 3, 1, 3)
    (file_name,) = receipt.files
    assert (
        Path(export.folder().path, "notes", file_name).read_bytes()
        == b'ID,NOTE\n2,"a,b"\n3,\\N\n4,""\n'
    )


def test_republish_rewrites_only_changed_tables_and_recovers_interrupted_swap(
    spark, tmp_path, monkeypatch
):
    export = Export(spark, str(tmp_path))
    original_df = notes(spark, (1, "a"))
    updated_df = notes(spark, (1, "a"), (1, "a"))
    assert export.publish({NOTES: original_df, REJECTED_NOTES: original_df}) == [
        "notes",
        "bad_notes",
    ]
    (tmp_path / "notes" / "readme.txt").write_text("not written by an export")
    unchanged_files = set((tmp_path / "bad_notes").iterdir())

    def fail_move_to_notes_dir(source, target, original_move=Location.move_to):
        if Path(target.path).parent == tmp_path / "notes":
            raise OSError("stopped")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "move_to", fail_move_to_notes_dir)
        export.publish({NOTES: updated_df, REJECTED_NOTES: original_df})
    for df, expected_rewritten in ((updated_df, []), (original_df, ["notes"])):
        assert (
            export.publish({NOTES: df, REJECTED_NOTES: original_df})
            == expected_rewritten
        )
        assert to_multiset(
            read_csv(spark, NOTES, str(tmp_path / "notes"))
        ) == to_multiset(df)
    assert (
        set((tmp_path / "bad_notes").iterdir()) == unchanged_files
        and (tmp_path / "notes" / "readme.txt").exists()
    )


def test_added_column_persists_across_writes(spark, warehouse):
    warehouse.table(NOTES).add_column("author", "string")
    warehouse.table(NOTES).append(
        notes(spark, (1, "a")).withColumn("author", F.lit("me"))
    )
    warehouse.table(NOTES).delete(df_from_tuples(spark, "id bigint", [(2,)]))
    assert to_multiset(warehouse.read(NOTES)) == to_multiset([(1, "a", "me")])


def test_truncate_lineage_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))
    checkpointed_df = truncate_lineage(spark.range(3))
    assert (
        set(checkpoint_dir.glob("rdd-*")) - checkpoints_before
        and checkpointed_df.count() == 3
    )


def _make_fake_cluster_session(conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_scratch_path_requires_configured_checkpoint_dir():
    assert new_scratch_path(
        _make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///work/"}), "x"
    ).startswith("hdfs:///work/x-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(_make_fake_cluster_session({}), "x")


def test_export_is_not_published_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "scorebook.plans.export.read_csv",
        lambda *args: read_csv(*args).filter("id > 1"),
    )
    export = Export(spark, str(tmp_path))
    with pytest.raises(RowCountError):
        export.publish({NOTES: notes(spark, (1, "a"), (2, "b"))})
    with pytest.raises(FileNotFoundError):
        export.folder()


def test_write_with_quarantine_temporarily_enables_concurrent_writers(
    spark, warehouse, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    observed_limits = []
    session = spark.newSession()
    session.conf.unset(conf_key)
    df = session.range(10, numPartitions=1).selectExpr("id", "id % 2 = 1 AS rejected")
    original_parquet = type(df.write).parquet

    def parquet_spy(*args, **kwargs):
        observed_limits.append(int(session.conf.get(conf_key)))
        original_parquet(*args, **kwargs)

    monkeypatch.setattr(type(df.write), "parquet", parquet_spy)
    assert (
        warehouse.table(NOTES).replace(df, warehouse.table(REJECTED_NOTES))
        == 5
        == warehouse.read(REJECTED_NOTES).count()
    )
    assert min(observed_limits) > 2 and session.conf.get(conf_key, None) is None


def test_task_can_write_more_segments_than_max_open_files(spark, warehouse):
    table = warehouse.table(NOTES)
    num_segments = MAX_OPEN_FILES + 3
    table.replace_partitions(
        spark.range(3 * num_segments, numPartitions=1), F.col("id") % num_segments
    )
    assert len(table.segments()) == num_segments
    assert to_multiset(table.read().select("id")) == to_multiset(
        (id_,) for id_ in range(3 * num_segments)
    )
