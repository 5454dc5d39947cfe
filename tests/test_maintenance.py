"""Tests for incremental table maintenance: idempotent reruns, late-arriving data and failure recovery."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from scorebook.definitions import load_sql_definition
from scorebook.plans import dimensions, revisions, sheets
from scorebook.plans.matches import built_in_venue_rules, prepare_matches
from scorebook.plans.raw import LoadResult, load_files, load_new_files
from scorebook.plans.refresh import ChangedIdError, refresh_star
from scorebook.plans.repair import DELIVERIES_BY_SEASON, deduplicate_table
from scorebook.plans.star import StarSources, write_star
from scorebook.plans.summaries import summarize_star_by_match
from scorebook.schemas import inputs, layers, star
from scorebook.schemas.audit import UNREADABLE_VALUES
from scorebook.sources.tables import Warehouse
from tests.support import plain_json
from tests.support.faults import stopping_before_commit
from tests.support.frames import (
    assert_equals_sql,
    to_multiset,
    connect_duckdb,
    get_final_plan,
    make_df,
)
from tests.support.matches import make_file_records, match


def make_files_df(spark, **contents):
    return make_df(spark, inputs.MATCH_FILES, make_file_records(contents))


def test_incremental_load_detects_new_files_by_name_or_content(spark, warehouse):
    assert load_new_files(
        make_files_df(spark, a=match(), bad="?"), warehouse
    ) == LoadResult(2, 2, 1, 1)
    initial_data_files = set(warehouse.read(layers.RAW_MATCHES).inputFiles())
    files_df = make_files_df(spark, a=match(city="Hull"), copy=match(), bad="?")
    assert load_new_files(files_df, warehouse) == LoadResult(3, 2, 0, 2)
    assert initial_data_files < set(warehouse.read(layers.RAW_MATCHES).inputFiles())


def test_retry_after_failed_load_history_commit_adds_no_duplicates(spark, warehouse):
    with stopping_before_commit(layers.LOAD_HISTORY):
        load_new_files(make_files_df(spark, a=match(), bad="?"), warehouse)
    load_new_files(make_files_df(spark, a=match(), bad="?", b=match()), warehouse)
    assert to_multiset(
        warehouse.read(layers.RAW_MATCHES).select("stg_file_name")
    ) == to_multiset([("a",), ("b",)])
    assert warehouse.read(layers.REJECTED_DOCUMENTS).count() == 1


def test_incremental_load_resumes_from_full_load(spark, warehouse):
    load_new_files(make_files_df(spark, withdrawn=match()), warehouse)
    load_files(make_files_df(spark, a=match(), bad="?"), warehouse)
    assert load_new_files(
        make_files_df(spark, a=match(), bad="?", withdrawn=match()), warehouse
    ) == LoadResult(3, 1, 0, 1)


def version(spark, year, document):
    (record,) = plain_json.parse_typed_documents(
        make_file_records({"m.json": document})
    )
    return make_df(
        spark,
        inputs.MATCH_RAW,
        [record | {"stg_modified_ts": datetime(year, 1, 1)}] * 2,
    )


def test_merge_applies_only_newer_versions_and_is_atomic(spark, warehouse):
    def read_current_rows():
        return to_multiset(
            warehouse.read(revisions.CURRENT_DOCUMENTS).select(
                "info.city", "inserted_by", "updated_by"
            )
        )

    revisions.merge_documents(
        version(spark, 2013, match(city="Hull")), warehouse, "first"
    )
    revisions.merge_documents(
        version(spark, 2012, match(city="York")), warehouse, "stale"
    )
    with stopping_before_commit(revisions.CURRENT_DOCUMENTS):
        revisions.merge_documents(
            version(spark, 2014, match(city=None)), warehouse, "lost"
        )
    assert read_current_rows() == to_multiset([("Hull", "first", "first")])
    revisions.merge_documents(
        version(spark, 2014, match(city=None)), warehouse, "again"
    )
    assert read_current_rows() == to_multiset([(None, "first", "again")])


def test_version_without_balls_supersedes_older_versions(spark, warehouse):
    played_df = version(spark, 2012, match())
    abandoned_df = version(spark, 2013, match() | {"innings": []})
    with stopping_before_commit(revisions.APPLIED_VERSIONS):
        revisions.replace_revised_balls(played_df, warehouse)
    for batch_df, expected_count in [(played_df, 7), (abandoned_df, 0), (played_df, 0)]:
        revisions.replace_revised_balls(batch_df, warehouse)
        assert warehouse.read(revisions.CURRENT_BALLS).count() == expected_count


def test_deduplication_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, warehouse
):
    natural_key = dict.fromkeys(
        ("match_id", "innings_no", "over_no", "ball_no", "extra_no", "wicket_no"), 1
    )
    rows = [
        natural_key | {"delivery_id": id_, "season": season}
        for id_, season in [(3, 2009), (2, 2009), (1, 2010)]
    ]
    table = warehouse.table(DELIVERIES_BY_SEASON)
    table.replace_partitions(make_df(spark, inputs.MATCH_DELIVERIES, rows), "season")
    unaffected_files = table.read(["2010"]).inputFiles()
    with stopping_before_commit(DELIVERIES_BY_SEASON):
        deduplicate_table(table)
    assert table.read().count() == 3
    assert (deduplicate_table(table), deduplicate_table(table)) == ([2009], [])
    assert to_multiset(table.read().select("delivery_id")) == to_multiset([(1,), (2,)])
    assert table.read(["2010"]).inputFiles() == unaffected_files


def test_insert_sheets_is_idempotent_and_records_unparseable_values(spark, warehouse):
    sheets_df = make_df(
        spark,
        inputs.VENUE_SHEETS,
        [{"sheet_id": 1, "capacity": " about 9000", "flood_light": " "}] * 2,
    )
    for _ in range(2):
        sheets.insert_sheets(sheets_df, warehouse)
    assert to_multiset(
        warehouse.read(sheets.TYPED_SHEETS).select("capacity", "bad_values")
    ) == to_multiset([(None, 1)])
    assert to_multiset(warehouse.read(UNREADABLE_VALUES)) == to_multiset(
        [(1, "capacity", " about 9000")]
    )


def _make_late_arriving_data():
    """Build existing matches 2-6 and late-arriving rows.

    Matches 2-5 are each affected by a different kind of late-arriving row; match 6 is unaffected.
    """
    old = {"stg_file_name": "old"}
    late = {"stg_file_name": "late"}
    text_cols = (
        "event_name",
        "match_type",
        "city",
        "venue",
        "match_refree",
        "umpire1",
        "umpire2",
        "matach_result",
    )
    header = dict.fromkeys(text_cols, "x") | {
        "season": "2012",
        "season_match_number": 1,
        "match_date": date(2012, 5, 5),
    }
    header |= {
        "first_team": "Bees",
        "second_team": "Cats",
        "winner": "Bees",
        "toss_winner": "Bees",
    }
    earlier_playoff = {
        "season_match_number": None,
        "first_team": "Ants",
        "match_date": date(2012, 5, 1),
    }
    headers = [
        header | late | earlier_playoff | {"match_number": 1},
        header | old | {"match_number": 2, "season_match_number": None},
        header | old | {"match_number": 3, "toss_winner": "Ants"},
        *(header | old | {"match_number": number} for number in (4, 5, 6)),
    ]
    listings = [
        (old, "Bees", "P"),
        (old, "Bees", "Q"),
        (old, "Cats", "C"),
        (late, "Ants", "Q"),
        (late, "Bees", "A"),
    ]
    players = [
        source | {"season": 2012, "team": team, "player_name": name}
        for source, team, name in listings
    ]
    ball = dict.fromkeys(
        ("innings_no", "over_no", "extra_no", "wicket_no", "runs", "extra_runs"), 1
    )
    ball |= {"season": 2012, "team_name": "Bees", "bowler": "C", "non_striker": "P"}
    ball_specs = [
        (old, 2, "P"),
        (old, 3, "P"),
        (old, 4, "Q"),
        (old, 4, "A"),
        (old, 5, "P"),
        (late, 5, "P"),
        (old, 6, "P"),
    ]
    deliveries = [
        ball
        | source
        | {"delivery_id": id_, "ball_no": id_, "match_id": match_id, "batter": batter}
        for id_, (source, match_id, batter) in enumerate(ball_specs)
    ]
    return {
        inputs.MATCH_HEADERS: headers,
        inputs.MATCH_PLAYERS: players,
        inputs.MATCH_DELIVERIES: deliveries,
    }


@pytest.mark.parametrize(
    ("corrected", "stop_at"), [(False, star.MATCH_FACT), (True, star.DELIVERY_FACT)]
)
def test_refresh_preserves_surrogate_keys_and_updates_existing_facts(
    spark, warehouse, corrected, stop_at
):
    headers, players, deliveries = (
        make_df(spark, spec, records)
        for spec, records in _make_late_arriving_data().items()
    )
    rules = built_in_venue_rules(spark)
    is_late = F.col("stg_file_name") == "late"
    matches = warehouse.store(
        layers.CLEAN_MATCHES, lambda: prepare_matches(headers.filter(~is_late), rules)
    )
    write_star(
        StarSources(matches, players.filter(~is_late), deliveries.filter(~is_late)),
        warehouse,
        corrected,
    )
    initial_dims = warehouse.read_all(
        dimension.spec for dimension in dimensions.ALL_DIMENSIONS
    )

    full_sources = StarSources(prepare_matches(headers, rules), players, deliveries)
    with stopping_before_commit(stop_at):
        refresh_star(full_sources, is_late, warehouse)
    for _ in range(2):
        refresh_star(full_sources, is_late, warehouse)
        facts = summarize_star_by_match(warehouse).select(
            "match_id", "play_offs", "total_score_by_team_a", "delivery_rows"
        )
        assert to_multiset(facts) == to_multiset(
            [
                (2, "Eliminator", 2, 1),
                (3, "NA", 2, 1),
                (4, "NA", 4, 2 if corrected else 3),
                (5, "NA", 4, 2),
                (6, "NA", 2, 1),
            ]
        )
    assert all(
        to_multiset(dim_df) <= to_multiset(warehouse.read(spec))
        for spec, dim_df in initial_dims.items()
    )
    assert to_multiset(warehouse.read(star.TEAM_DIM)) == to_multiset(
        [(1, "Bees"), (2, "Cats"), (3, "NA"), (4, "Ants")]
    )
    assert to_multiset(
        warehouse.read(star.DATE_DIM).select("date_id", "day")
    ) == to_multiset([(1, 5), (2, 1), (3, 2), (4, 3), (5, 4)])


def test_refresh_fails_before_writing_facts_if_surrogate_key_changes(
    awkward, warehouse, monkeypatch
):
    matches = prepare_matches(awkward.headers(), awkward.venue_rules())
    dimensions.store_dimension(dimensions.TEAMS, matches.filter("false"), warehouse)
    monkeypatch.setattr(
        "scorebook.plans.refresh.extend_dimension", dimensions.store_dimension
    )
    with pytest.raises(ChangedIdError, match="NA"):
        refresh_star(
            StarSources(matches, awkward.players(), awkward.deliveries()),
            F.lit(True),
            warehouse,
        )
    assert warehouse.table(star.MATCH_FACT).version() == 0


def test_refresh_builds_star_schema_in_empty_warehouse(awkward, awkward_dir, warehouse):
    matches = prepare_matches(awkward.headers(), awkward.venue_rules())
    refresh_star(
        StarSources(matches, awkward.players(), awkward.deliveries()),
        F.lit(True),
        warehouse,
    )
    for spec in (star.MATCH_FACT, star.DELIVERY_FACT):
        assert_equals_sql(
            warehouse.read(spec),
            connect_duckdb(awkward_dir),
            load_sql_definition(spec.name),
        )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 100])
def test_deduplication_does_not_shuffle_unaffected_matches(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    """The smaller broadcast limit fits the single affected match ID, but not its duplicate keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr("scorebook.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    base_row = dict.fromkeys(
        ("season", "innings_no", "over_no", "extra_no", "wicket_no"), 1
    )
    balls = [
        {"match_id": match_id, "ball_no": ball_no}
        for match_id in (1, 2, 1)
        for ball_no in range(1, 5)
    ]
    rows = [base_row | ball | {"delivery_id": id_} for id_, ball in enumerate(balls)]
    table = Warehouse(session, str(tmp_path)).table(DELIVERIES_BY_SEASON)
    write, plans = table.replace_partitions, []
    write(make_df(session, inputs.MATCH_DELIVERIES, rows), "season")
    monkeypatch.setattr(
        table,
        "replace_partitions",
        lambda df, by: plans.append(get_final_plan(df)) or write(df, by),
    )
    assert deduplicate_table(table) == [1]
    assert to_multiset(table.read().select("delivery_id")) == to_multiset(
        (id_,) for id_ in range(8)
    )
    assert "Exchange" not in plans[0].partition("FileScan")[0]
