"""Test each CLI command using the shared Spark session."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scorebook.cli import main
from scorebook.schemas.inputs import VENUE_RULES
from scorebook.streaming.scores import SCOREBOARD
from tests.support.frames import write_tables
from tests.support.matches import make_file_records, write_landing_files, match

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def places(tmp_path, warehouse):
    return [
        "--landing",
        write_landing_files(tmp_path / "in", make_file_records({"a.json": match()})),
        "--warehouse",
        warehouse.root.path,
    ]


def run_cli_query(warehouse, query, capsys):
    capsys.readouterr()
    main(["sql", "--warehouse", warehouse.root.path, query])
    return capsys.readouterr().out.replace(" ", "")


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    assert (
        "batting_careers              Give every batter's career record."
        in capsys.readouterr().out
    )


def test_built_warehouse_supports_sql_and_merge_venues(
    places, warehouse, tmp_path, capsys
):
    main(["build", *places, "--export", str(tmp_path / "csv")])
    assert str(tmp_path / "csv") in capsys.readouterr().out
    query = "SELECT team_name, sum(runs) FROM delivery_fact JOIN team_dim USING (team_id) GROUP BY 1"
    assert "|Alpha|9|" in run_cli_query(warehouse, query, capsys)

    rule = {
        "rule_id": 1,
        "rule_kind": "city_alias",
        "city": "Bengaluru",
        "new_value": "Hull",
    }
    rules_path = f"{write_tables(tmp_path, {VENUE_RULES: [rule]})}/venue_rules.parquet"
    main(["merge-venues", "--warehouse", warehouse.root.path, "--rules", rules_path])
    query = "SELECT city FROM match_fact JOIN venue_dim USING (venue_id) JOIN match_details_clean USING (city)"
    assert "|Hull|" in run_cli_query(warehouse, query, capsys)


def test_updated_warehouse_can_be_exported(places, warehouse, tmp_path, capsys):
    main(["update", *places])
    main(
        [
            "export",
            "--warehouse",
            warehouse.root.path,
            "--export",
            str(tmp_path / "csv"),
        ]
    )
    (teams_csv,) = Path(capsys.readouterr().out.splitlines()[-1], "team_dim").glob(
        "*.csv"
    )
    assert teams_csv.read_text() == "TEAM_ID,TEAM_NAME\n1,Alpha\n2,Beta\n3,NA\n"


def test_load_reports_ingested_file_count(places, capsys):
    for expected_count in (1, 0):
        main(["load", *places])
        assert json.loads(capsys.readouterr().out)["files_taken"] == expected_count


def test_watch_ingests_landing_files(places, warehouse, capsys):
    main(["watch", *places])
    assert "|a.json|" in run_cli_query(
        warehouse, "SELECT stg_file_name FROM match_raw_tbl", capsys
    )


def test_stream_populates_sink_table(awkward, warehouse, tmp_path):
    pq.write_to_dataset(
        awkward.deliveries().toArrow(), tmp_path / "match_deliveries.parquet"
    )
    main(
        [
            "stream",
            "scoreboard",
            "--data",
            str(tmp_path),
            "--warehouse",
            warehouse.root.path,
        ]
    )
    assert not warehouse.read(SCOREBOARD).isEmpty()


def test_run_passes_options_and_writes_the_result(awkward_dir, tmp_path):
    options = '{"match_id": 2}'
    main(
        [
            "run",
            "team_totals",
            "--data",
            awkward_dir,
            "--options",
            options,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert set(pq.read_table(tmp_path / "out")["match_id"].to_pylist()) == {2}


def test_changes_and_peek_inspect_landing_directory(places, capsys):
    main(["changes", *places])
    assert "|a.json|new|" in capsys.readouterr().out.replace(" ", "")
    main(["peek", *places[:2], "a.json"])
    assert "data_version" in capsys.readouterr().out
