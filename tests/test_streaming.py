"""Tests that streaming queries produce the same tables regardless of micro-batch boundaries and restarts."""

from datetime import datetime
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scorebook.definitions import load_sql_definition
from scorebook.schemas.inputs import MATCH_DELIVERIES, MATCH_HEADERS, MATCH_RAW
from scorebook.schemas.layers import RAW_MATCHES
from scorebook.sources.landing import read_landing_stream
from scorebook.sources.streams import read_table_stream
from scorebook.streaming import ingest, monitoring, results, runner, scores
from tests.support import plain_json
from tests.support.faults import stopping_before_commit
from tests.support.frames import (
    make_arrow_table,
    assert_equals_sql,
    to_multiset,
    connect_duckdb,
    make_df,
)
from tests.support.matches import make_file_records, write_landing_files, match


class StreamHarness:
    """A Parquet source directory for an input table, with a streaming DataFrame that reads from it."""

    def __init__(self, spark, spec, parent):
        self.spec, self.folder = spec, parent / spec.name
        self.folder.mkdir()
        self.stream = read_table_stream(
            spark, spec, str(self.folder), files_per_batch=1
        )

    def send(self, *records):
        pq.write_table(
            make_arrow_table(self.spec, list(records)),
            self.folder / f"{uuid4().hex}.parquet",
        )


@pytest.fixture
def documents(spark, tmp_path):
    return StreamHarness(spark, MATCH_RAW, tmp_path)


@pytest.fixture
def deliveries(spark, tmp_path):
    return StreamHarness(spark, MATCH_DELIVERIES, tmp_path)


def version(file_name, modified_ts, **info):
    (record,) = plain_json.parse_typed_documents(
        make_file_records({file_name: match(**info)})
    )
    return record | {"stg_modified_ts": modified_ts}


def test_files_load_exactly_once_after_failure_between_table_commits(
    spark, tmp_path, warehouse
):
    landing_stream = read_landing_stream(
        spark,
        write_landing_files(
            tmp_path / "in", make_file_records({"a.json.gz": [match(), 1]})
        ),
    )
    with stopping_before_commit(RAW_MATCHES, StreamingQueryException):
        ingest.start_raw_load(landing_stream, warehouse).awaitTermination()
    (late_file,) = make_file_records({"old/b.json": match()})
    for new_files in (
        make_file_records({"c.json": "<"}),
        [late_file | {"modified_ts": datetime(2001, 1, 1)}],
        [],
    ):
        write_landing_files(tmp_path / "in", new_files)
        ingest.start_raw_load(landing_stream, warehouse).awaitTermination()
    assert to_multiset(
        ingest.read_load_outcomes(warehouse).drop("modified_ts")
    ) == to_multiset(
        [
            ("a.json.gz", 1, "loaded", 2),
            ("a.json.gz", 2, "not_object", None),
            ("c.json", 0, "invalid_json", None),
            ("old/b.json", 1, "loaded", 2),
        ]
    )


def test_ball_log_deduplicates_versions_across_restarts(documents, warehouse):
    first_version = version("m", datetime(2012, 1, 1))
    second_version = version("m", datetime(2020, 1, 1))
    for batch in (
        [second_version, second_version],
        [first_version, second_version],
        [first_version],
    ):
        documents.send(*batch)
        ingest.start_ball_log(documents.stream, warehouse).awaitTermination()
    innings_df = ingest.read_innings_totals(warehouse).select(
        "innings_no", "team", "balls", "runs", "wickets"
    )
    assert to_multiset(innings_df) == to_multiset(
        [(1, "Alpha", 5, 13, 1), (2, "Beta", 2, 7, 0)] * 2
    )


def test_scoreboard_is_correct_after_duplicates_restarts_and_compaction(
    deliveries, warehouse, awkward, awkward_dir, monkeypatch
):
    monkeypatch.setattr(runner, "FOLDED_AT_ONCE", 2)
    rows = awkward.deliveries().toArrow().to_pylist()
    deliveries.send(*rows[:600])
    scores.start_scoreboard(deliveries.stream, warehouse).awaitTermination()
    deliveries.send(*rows[500:-5])
    with stopping_before_commit(scores.SCOREBOARD, StreamingQueryException):
        scores.start_scoreboard(deliveries.stream, warehouse).awaitTermination()
    deliveries.send(*rows[-5:])
    scores.start_scoreboard(deliveries.stream, warehouse).awaitTermination()
    assert_equals_sql(
        warehouse.read(scores.SCOREBOARD),
        connect_duckdb(awkward_dir),
        load_sql_definition("innings_scoreboard"),
    )
    assert (
        len(
            [
                name
                for name in warehouse.table(scores.DELIVERY_LOG).segments()
                if name.startswith("0/")
            ]
        )
        == 2
    )


def test_batch_reads_and_rewrites_only_affected_partitions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(runner, "FOLDED_AT_ONCE", 4)
    delivery_log = warehouse.table(scores.DELIVERY_LOG)
    scoreboard = warehouse.table(scores.SCOREBOARD)
    old_match_id = 1
    live_match_id = 1 + runner.MATCHES_PER_RANGE

    def get_old_partition_files():
        return {
            file
            for table in (delivery_log, scoreboard)
            for file in table.read().inputFiles()
            if "segment=0" in file
        }

    for batch_id in range(65):
        is_late = batch_id % 30 == 0
        files_before = get_old_partition_files()
        batch_df = make_df(
            spark,
            scores.DELIVERY_LOG,
            [{"match_id": old_match_id if is_late else live_match_id}],
        )
        logged_batch = runner.append_batch_to_log(
            delivery_log, batch_df, batch_id, ["match_id"], runner.match_id_range()
        )
        counts_df = (
            logged_batch.current.groupBy("match_id").count().toDF("match_id", "balls")
        )
        runner.upsert(scoreboard, counts_df, logged_batch, runner.match_id_range())
        assert is_late or (
            files_before == get_old_partition_files()
            and files_before.isdisjoint(counts_df.inputFiles())
        )
        assert get_old_partition_files() and len(delivery_log.segments()) <= 13
    assert to_multiset(scoreboard.read().select("match_id", "balls")) == to_multiset(
        [(old_match_id, 3), (live_match_id, 62)]
    )


def test_compaction_of_appended_batches_preserves_all_rows(
    spark, tmp_path, documents, warehouse, monkeypatch
):
    monkeypatch.setattr(runner, "FOLDED_AT_ONCE", 2)
    file_names = [f"{number}.json" for number in range(5)]
    for name in file_names:
        documents.send(version(name, datetime(2012, 1, 1)))
    landing_stream = read_landing_stream(
        spark,
        write_landing_files(
            tmp_path / "in", make_file_records(dict.fromkeys(file_names, match()))
        ),
        files_per_batch=1,
    )
    for query in (
        ingest.start_raw_load(landing_stream, warehouse),
        ingest.start_ball_log(documents.stream, warehouse),
    ):
        query.awaitTermination()
    for spec, rows_per_file in ((RAW_MATCHES, 1), (ingest.BALL_LOG, 7)):
        assert len(warehouse.table(spec).segments()) == 2
        assert to_multiset(warehouse.read(spec).select("stg_file_name")) == to_multiset(
            (name,) for name in file_names * rows_per_file
        )


def test_headers_and_deliveries_join_regardless_of_arrival_order(
    spark, tmp_path, deliveries, warehouse
):
    headers = StreamHarness(spark, MATCH_HEADERS, tmp_path)
    ball = {"team_name": "Ants", "extra_no": 1, "wicket_no": 1, "total": 4}

    def run_query():
        scores.start_match_scores(
            headers.stream, deliveries.stream, warehouse
        ).awaitTermination()
        return to_multiset(warehouse.read(scores.MATCH_SCORES))

    headers.send({"match_number": 2, "second_team": "Ants"}, {"match_number": 3})
    deliveries.send(
        ball | {"match_id": 1},
        ball | {"match_id": 1, "extra_no": 2},
        ball | {"match_id": 4},
    )
    assert not run_query()
    headers.send(
        {
            "match_number": 1,
            "season": "2012",
            "first_team": "Ants",
            "second_team": "Bees",
        }
    )
    assert run_query() == to_multiset([(1, "2012", "Ants", "Bees", 2, 4, 0)])
    deliveries.send(ball | {"match_id": 1, "team_name": "Bees"}, ball | {"match_id": 2})
    assert run_query() == to_multiset(
        [(1, "2012", "Ants", "Bees", 3, 4, 4), (2, None, None, "Ants", 1, 0, 4)]
    )


def test_correction_retracts_result_and_stale_version_is_ignored(documents, warehouse):
    def process_batch(*records):
        documents.send(*records)
        results.start_season_records(documents.stream, warehouse).awaitTermination()
        return to_multiset(warehouse.read(results.SEASON_RECORDS))

    original_version = version("m", datetime(2013, 1, 1))
    assert process_batch(original_version, original_version) == to_multiset(
        [("2012", "Alpha", 1, 1, 0, 0), ("2012", "Beta", 1, 0, 0, 0)]
    )
    corrected_rows = process_batch(
        version(
            "m",
            datetime(2014, 1, 1),
            season=None,
            teams=["Beta", "Beta", None],
            outcome={},
        )
    )
    assert corrected_rows == to_multiset([(None, "Beta", 1, 0, 1, 1)])
    assert (
        process_batch(version("m", datetime(2012, 1, 1)), original_version)
        == corrected_rows
    )


def test_apply_results_is_idempotent_on_batch_retry(spark, warehouse):
    batch_df = make_df(
        spark,
        results.RESULT_LOG,
        [version("m", datetime(2013, 1, 1)) | {"teams": ["Ants"]}],
    )
    with stopping_before_commit(results.SEASON_RECORDS):
        results.apply_results(batch_df, 0, warehouse)
    for _ in range(2):
        results.apply_results(batch_df, 0, warehouse)
    assert to_multiset(warehouse.read(results.SEASON_RECORDS)) == to_multiset(
        [(None, "Ants", 1, 0, 1, 0)]
    )


def test_window_state_partitions_are_independent_of_session_shuffle_partitions(
    spark, documents, warehouse, monkeypatch
):
    monkeypatch.setattr(monitoring, "STATE_PARTITIONS", 2)
    documents.send(version("m", datetime(2020, 1, 1)))
    query = monitoring.start_upload_windows(documents.stream, warehouse)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_very_late_upload_is_counted_in_all_seven_sliding_windows(documents, warehouse):
    before_midnight = datetime(2012, 5, 10, 23, 59)
    at_midnight = datetime(2012, 5, 11)
    for upload_times in ([datetime(2020, 1, 1), at_midnight], [before_midnight]):
        documents.send(*(version("m", modified_ts) for modified_ts in upload_times))
        monitoring.start_upload_windows(documents.stream, warehouse).awaitTermination()
    windows = {
        row.window_start: row[1:]
        for row in warehouse.read(monitoring.UPLOAD_WINDOWS).collect()
    }
    assert len(windows) == 8 + 7
    assert windows[datetime(2012, 5, 4)] == (at_midnight, 1, 0, 0, before_midnight)
    assert windows[datetime(2012, 5, 10)] == (
        datetime(2012, 5, 17),
        2,
        0,
        1,
        at_midnight,
    )
