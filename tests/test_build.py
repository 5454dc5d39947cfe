"""End-to-end tests of the batch pipeline, from landing files to CSV export."""

import json

import pytest

from scorebook.definitions import load_sql_definition
from scorebook.plans import jobs
from scorebook.plans.build import build_warehouse
from scorebook.plans.clean import CLEAN_TABLES
from scorebook.plans.export import Export
from scorebook.plans.matches import built_in_venue_rules
from scorebook.plans.summaries import summarize_star_by_match
from scorebook.plans.update import update_warehouse
from scorebook.schemas import audit, layers, star
from scorebook.schemas.inputs import MATCH_RAW, VENUE_RULES
from scorebook.sources.landing import read_landing
from scorebook.sources.tables import Warehouse
from tests.support import plain_json
from tests.support.faults import stopping_before_commit
from tests.support.frames import (
    assert_equals_sql,
    to_multiset,
    connect_duckdb,
    write_tables,
)
from tests.support.matches import make_file_records, write_landing_files, match

EXPECTED_TEAM_MEASURES = {
    False: ((1, 6, 7, 4, 2, 0, 13, 1), (0, 2, 0, 0, 0, 1, 7, 0)),
    True: ((2, 5, 2, 4, 2, 0, 13, 1), (1, 2, 0, 0, 0, 1, 7, 0)),
}


def violations(warehouse, spec):
    failed_checks = warehouse.read(spec).filter("violations <> 0").collect()
    return {(row.check_name, row.table_name): row.violations for row in failed_checks}


@pytest.mark.parametrize("corrected", [False, True])
def test_build_matches_hand_computed_results(spark, tmp_path, corrected):
    # In the second match A1 is also in Beta's squad, and no venue rule fills in the missing city.
    second_match = match(event={"match_number": 10}, city="null", venue="Green")
    second_match["info"]["players"]["Beta"].append("A1")
    landing_dir = write_landing_files(
        tmp_path / "in",
        make_file_records(
            {"z.json.gz": match(), "a.json": [second_match], "cut.json": '{"meta"'}
        ),
    )
    build_warehouse(
        spark,
        landing_dir,
        str(tmp_path / "tables"),
        str(tmp_path / "csv"),
        corrected=corrected,
    )
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    export = Export(spark, str(tmp_path / "csv"))

    matches_df = warehouse.read(layers.CLEAN_MATCHES)
    assert to_multiset(
        matches_df.select(
            "match_number",
            "stg_file_name",
            "venue",
            "city",
            "tv_umpire",
            "toss_decision",
        )
    ) == to_multiset(
        [
            (1, "z.json.gz", "M Chinnaswamy Stadium", "Bengaluru", "NA", "Field"),
            (2, "a.json", "Green", None, "NA", "Field"),
        ]
    )
    assert to_multiset(export.read(star.TEAM_DIM)) == to_multiset(
        [(1, "Alpha"), (2, "Beta"), (3, "NA")]
    )
    (fact,) = export.read(star.MATCH_FACT).collect()
    measures = tuple(
        tuple(fact[f"{name}_by_team_{side}"] for name in star.SIDE_MEASURE_DIGITS)
        for side in "ab"
    )
    assert measures == EXPECTED_TEAM_MEASURES[corrected]

    a1_fanout_rows = 0 if corrected else 6
    assert export.read(star.DELIVERY_FACT).count() == 2 * (8 + a1_fanout_rows)
    assert to_multiset(warehouse.read(audit.DROPPED_MATCHES)) == to_multiset(
        [(2, "city", "a.json")]
    )
    assert to_multiset(warehouse.read(audit.INCOMPLETE_VENUES)) == to_multiset(
        [("Green", None, 1)]
    )
    assert to_multiset(
        warehouse.read(layers.REJECTED_DOCUMENTS).select("stg_file_name")
    ) == to_multiset([("cut.json",)])
    assert warehouse.read(audit.CLEAN_CHECKS).count() == 5 and not violations(
        warehouse, audit.CLEAN_CHECKS
    )
    assert violations(warehouse, audit.STAR_CHECKS) == {
        ("rows_lost", "match_fact"): 1,
        ("foreign_key", "delivery_fact"): 8 + a1_fanout_rows,
        **(
            {}
            if corrected
            else {("rows_multiplied", "delivery_fact"): 2 * a1_fanout_rows}
        ),
    }


def test_build_resumed_after_failure_in_each_layer_matches_sql(
    spark, tmp_path, awkward, awkward_dir
):
    files = awkward.files().toArrow().to_pylist()
    paths = (
        write_landing_files(tmp_path / "in", files),
        str(tmp_path / "tables"),
        str(tmp_path / "csv"),
    )
    failure_points = (
        layers.RAW_MATCHES,
        layers.CLEAN_PLAYERS,
        star.PLAYER_DIM,
        star.DELIVERY_FACT,
        audit.STAR_CHECKS,
    )
    for spec in failure_points:
        with stopping_before_commit(spec):
            build_warehouse(spark, *paths, awkward.venue_rules(), resume=True)
        assert Warehouse(spark, paths[1]).read(spec).isEmpty()
    build_warehouse(spark, *paths, awkward.venue_rules(), resume=True)
    warehouse = Warehouse(spark, paths[1])
    export = Export(spark, paths[2])
    receipts_before_rerun = to_multiset(export.receipts())
    build_warehouse(spark, *paths, awkward.venue_rules(), resume=True)

    assert to_multiset(export.receipts()) == receipts_before_rerun
    assert {
        warehouse.table(spec).version()
        for spec in (layers.RAW_MATCHES, *CLEAN_TABLES, *star.STAR_TABLES)
    } == {1}
    connection = plain_json.register_clean_layer(connect_duckdb(awkward_dir), files)
    assert_equals_sql(
        warehouse.read(layers.CLEAN_PLAYERS), connection, "FROM match_players"
    )
    assert_equals_sql(
        warehouse.read(layers.CLEAN_DELIVERIES), connection, "FROM match_deliveries"
    )
    for spec in star.STAR_TABLES:
        assert not export.read(spec).isEmpty()
        assert_equals_sql(export.read(spec), connection, load_sql_definition(spec.name))


def test_incremental_updates_match_full_build(spark, awkward, awkward_dir):
    files = (
        awkward.files().toArrow().to_pylist() + awkward.resends().toArrow().to_pylist()
    )
    connection = plain_json.register_clean_layer(
        connect_duckdb(awkward_dir),
        {file["file_name"]: file for file in files}.values(),
    )
    updated_df = jobs.warehouse_incremental_update(spark, awkward_dir).drop("match_id")
    assert_equals_sql(updated_df, connection, load_sql_definition("star_by_document"))


def test_update_after_build_is_retryable_and_idempotent(spark, tmp_path, warehouse):
    def make_playoff(match_date):
        return match(event={"name": "Cup"}, dates=[match_date])

    landing_dir = write_landing_files(
        tmp_path / "in", make_file_records({"second.json": make_playoff("2012-05-02")})
    )
    build_warehouse(spark, landing_dir, warehouse.root.path, str(tmp_path / "csv"))
    write_landing_files(
        tmp_path / "in", make_file_records({"first.json": make_playoff("2012-05-01")})
    )
    update_args = (
        read_landing(spark, landing_dir),
        built_in_venue_rules(spark),
        warehouse,
    )
    with stopping_before_commit(layers.CLEAN_MATCHES):
        update_warehouse(*update_args)
    for _ in range(2):
        update_warehouse(*update_args)

    summary_df = summarize_star_by_match(warehouse).select(
        "match_id", "play_offs", "delivery_rows"
    )
    assert to_multiset(summary_df) == to_multiset(
        [(1, "Eliminator", 8), (2, "Qualifier_1", 8)]
    )
    ids_df = warehouse.read(layers.CLEAN_DELIVERIES).select("delivery_id", "match_id")
    assert to_multiset(ids_df) == to_multiset(enumerate([1] * 8 + [2] * 8, start=1))


def read_star_with_natural_keys(warehouse):
    """Read the star schema and audit check tables, replacing surrogate keys with natural keys."""
    rows_by_table = {
        spec: warehouse.read(spec).collect()
        for spec in (*star.STAR_TABLES, audit.STAR_CHECKS, audit.CLEAN_CHECKS)
    }
    natural_keys = {
        spec: {row[0]: row[1:] for row in rows_by_table[spec]}
        for spec in star.STAR_TABLES
    }
    match_keys_df = warehouse.read(layers.CLEAN_MATCHES).select(
        "match_number", "stg_file_name", "stg_file_row_number"
    )
    natural_keys[star.MATCH_FACT] = {row[0]: row[1:] for row in match_keys_df.collect()}

    def resolve_keys(spec, row):
        parents = {"match_id": star.MATCH_FACT, **spec.parents}
        fields = (
            field
            for field in row.asDict().items()
            if field[0] in parents or not field[0].endswith("_id")
        )
        return [
            natural_keys[parents[name]][value] if name in parents else value
            for name, value in fields
        ]

    return {
        spec: to_multiset(resolve_keys(spec, row) for row in rows)
        for spec, rows in rows_by_table.items()
    }


def test_corrected_files_replace_previously_loaded_rows(spark, tmp_path, warehouse):
    def make_match(day, **info):
        return match(dates=[f"2012-04-{day}"], **info)

    misnamed_match = make_match(
        20,
        teams=["Alpha", "Betta"],
        players={"Betta": ["B1"]},
        venue="Nowhere",
        city=None,
    )
    initial_files = {
        "bundle": [make_match(10), make_match(11), make_match(12)],
        "short": make_match(13),
        "misnamed": misnamed_match,
    }
    initial_files |= {"spoilt": make_match(15), "same": make_match(16)}
    updated_files = {
        "bundle": [make_match(12), make_match(10)],
        "short": make_match(13) | {"innings": make_match(13)["innings"][1:]},
        "misnamed": make_match(14),
    }
    updated_files |= {"spoilt": "{", "new": make_match(17)}

    def run_update(contents):
        landing_dir = write_landing_files(tmp_path / "in", make_file_records(contents))
        update_warehouse(
            read_landing(spark, landing_dir), built_in_venue_rules(spark), warehouse
        )

    run_update(initial_files)
    for spec in (star.MATCH_FACT, layers.CLEAN_MATCHES):
        with stopping_before_commit(spec):
            run_update(updated_files)
    run_update(updated_files)

    build_warehouse(
        spark, str(tmp_path / "in"), str(tmp_path / "rebuilt"), str(tmp_path / "csv")
    )
    assert read_star_with_natural_keys(warehouse) == read_star_with_natural_keys(
        Warehouse(spark, str(tmp_path / "rebuilt"))
    )
    match_numbers = (
        warehouse.read(layers.CLEAN_MATCHES)
        .selectExpr("day(match_date)", "match_number")
        .collect()
    )
    assert {10: 1, 12: 3, 13: 4, 16: 6, 14: 7}.items() < dict(
        match_numbers
    ).items() and dict(match_numbers)[17] > 7


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "job",
    [
        jobs.delivery_clean,
        jobs.delivery_fact,
        jobs.delivery_fact_corrected,
        jobs.match_fact_corrected,
        jobs.season_repair_rewrite,
    ],
)
def test_large_table_code_paths_match_sql(spark, awkward_dir, job):
    assert_equals_sql(
        job(spark, awkward_dir),
        connect_duckdb(awkward_dir),
        load_sql_definition(job.__name__),
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.match_details_clean,
        jobs.player_roster_clean,
        jobs.delivery_clean,
        jobs.clean_layer_build,
    ],
)
def test_heavily_duplicated_documents_get_unique_ids(spark, tmp_path, job):
    first, second = plain_json.parse_typed_documents(
        make_file_records({"a": match(), "b": match(season="unknown")})
    )
    data_dir = write_tables(
        tmp_path, {MATCH_RAW: [second, *[first] * 600], VENUE_RULES: []}
    )
    assert_equals_sql(
        job(spark, data_dir),
        connect_duckdb(data_dir),
        load_sql_definition(job.__name__),
    )


def test_changed_file_with_same_mtime_is_not_a_duplicate(spark, tmp_path):
    full_match = match()
    shortened_match = match() | {"innings": match()["innings"][1:]}
    versions = [
        plain_json.parse_typed_documents(make_file_records({"a": document}))[0]
        for document in (full_match, shortened_match)
    ]
    deliveries_df = jobs.delivery_clean(
        spark, write_tables(tmp_path, {MATCH_RAW: versions})
    )
    assert to_multiset(deliveries_df.select("delivery_id")) == to_multiset(
        (delivery_id,) for delivery_id in range(1, 8 + 2 + 1)
    )


@pytest.mark.parametrize("number", [1, 4, 14, 15])
def test_innings_lookup_by_match_number(spark, sample_dir, number):
    match_relation = (
        connect_duckdb(sample_dir)
        .sql(load_sql_definition("numbered_documents"))
        .filter(f"match_number = {number}")
    )
    expected = [
        (
            number,
            file_name,
            innings_no,
            innings["team"],
            len(overs),
            sum(len(over["deliveries"] or []) for over in overs),
        )
        for file_name, all_innings in match_relation.select(
            "stg_file_name, innings"
        ).fetchall()
        for innings_no, innings in enumerate(all_innings, start=1)
        for overs in [innings["overs"] or []]
    ]
    actual = jobs.match_innings_lookup(spark, sample_dir, number).collect()
    assert [row[:-1] for row in actual] == expected
    assert all(
        len(json.loads(row.innings_json).get("overs", [])) == row.over_count
        for row in actual
    )
