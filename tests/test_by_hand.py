"""Test jobs on small synthetic inputs against hand-computed results."""

from datetime import date

import pytest

from scorebook.adhoc.tables import RESULTS_TABLE
from scorebook.catalog import get_all_jobs
from scorebook.schemas import inputs
from scorebook.schemas.layers import CLEAN_MATCHES
from tests.support import plain_json
from tests.support.frames import to_multiset, write_tables
from tests.support.matches import make_file_records, match

TABLES = {
    "documents": inputs.MATCH_RAW,
    "headers": inputs.MATCH_HEADERS,
    "players": inputs.MATCH_PLAYERS,
    "deliveries": inputs.MATCH_DELIVERIES,
    "rules": inputs.VENUE_RULES,
    "sheets": inputs.VENUE_SHEETS,
}

DEFAULT_HEADER = {
    **dict.fromkeys(
        (
            "event_name",
            "match_type",
            "city",
            "venue",
            "match_refree",
            "umpire1",
            "umpire2",
        ),
        "x",
    ),
    **{
        "season": "2012",
        "season_match_number": 1,
        "match_date": date(2012, 5, 5),
        "overs": 20,
    },
    **{
        "first_team": "Ants",
        "second_team": "Bees",
        "winner": "Ants",
        "toss_winner": "Ants",
    },
    "matach_result": "Result Declared",
}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, options=None, **records):
        data_dir = write_tables(
            tmp_path, {spec: records.get(table, []) for table, spec in TABLES.items()}
        )
        return get_all_jobs()[name](spark, data_dir, **(options or {}))

    return run_job


def make_deliveries(*overrides):
    """Build one delivery row per override dict, defaulting to the next ball of Ants' first over with A facing X."""
    defaults = dict.fromkeys(("match_id", "innings_no", "extra_no", "wicket_no"), 1) | {
        "over_no": 0,
        "season": 2012,
    }
    defaults |= {
        "team_name": "Ants",
        "batter": "A",
        "non_striker": "B",
        "bowler": "X",
        "runs": 0,
        "extras": 0,
    }
    rows = [
        defaults | {"delivery_id": number, "ball_no": number} | override
        for number, override in enumerate(overrides, 1)
    ]
    return [{"total": row["runs"] + row["extras"]} | row for row in rows]


def test_venue_remark_is_split_at_first_comma(run):
    headers = [{"venue": venue} for venue in ("Oval, Hull, North", "Oval,", "Oval")]
    expected = [("Oval, Hull, North", "Oval", " Hull, North"), ("Oval,", "Oval", "")]
    assert to_multiset(run("venue_remarks", headers=headers)) == to_multiset(expected)


def test_winning_squads_deduplicates_players_within_a_match(run):
    squads = {"Alpha": ["A1", "A1", None, "A2"], "Beta": ["B1"]}
    documents = plain_json.parse_typed_documents(
        make_file_records({"a": match(players=squads), "b": match()})
    )
    assert to_multiset(run("winning_squads", documents=documents)) == to_multiset(
        [("A1", 2), ("A2", 2), ("A3", 1)]
    )


def test_shared_referees_are_concatenated_in_dimension_format(run):
    documents = plain_json.parse_typed_documents(
        make_file_records({"a": match(officials={"match_referees": ['"R1"', "R [2]"]})})
    )
    assert [
        row.referees for row in run("shared_refereeing", documents=documents).collect()
    ] == ["R1,R 2"]


def test_added_column_persists_when_table_is_reopened(run, warehouse):
    run(
        "results_with_margin",
        {"root": warehouse.root.path},
        headers=[DEFAULT_HEADER | {"match_number": 1}],
    )
    assert to_multiset(
        warehouse.read(RESULTS_TABLE).select("winner", "margin")
    ) == to_multiset([("Ants", None)])


def test_reports_null_and_duplicate_keys(run):
    result_df = run(
        "repeated_ids", headers=[{"match_number": number} for number in (1, 2, 2, None)]
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("match_headers", "match_number", 2, 2),
            ("match_headers", "match_number", None, 1),
        ]
    )


@pytest.mark.parametrize(
    "order", [("playoff_labels", "match_cleanup"), ("match_cleanup", "playoff_labels")]
)
def test_playoff_labels_and_cleanup_do_not_overwrite_each_other(run, warehouse, order):
    headers = [
        DEFAULT_HEADER
        | {"match_number": 1, "season_match_number": None, "venue": "Oval, Hull"}
    ]
    for job_name in order:
        run(job_name, {"root": warehouse.root.path}, headers=headers)
    matches_df = warehouse.read(CLEAN_MATCHES).select("play_offs", "venue", "tv_umpire")
    assert to_multiset(matches_df) == to_multiset([("Qualifier_1", "Oval", "NA")])


def test_updates_are_applied_sequentially(run):
    headers = [
        DEFAULT_HEADER
        | {"match_number": 1, "venue": "Old, Hull", "city": "Hull ", "tv_umpire": "T"}
    ]
    rules = [
        {"rule_id": 1, "rule_kind": "venue_alias", "venue": "Old", "new_value": " New"},
        {
            "rule_id": 2,
            "rule_kind": "city_of_venue",
            "venue": "New",
            "new_value": "Hull",
        },
    ]
    assert to_multiset(
        run("match_table_updates", headers=headers, rules=rules)
    ) == to_multiset(
        [
            (1, 1, "play_offs", None, "NA", "NA"),
            (1, 3, "venue", "Old, Hull", "Old", "New"),
            (1, 4, "venue", "Old", " New", "New"),
            (1, 6, "venue", " New", "New", "New"),
            (1, 6, "city", "Hull ", "Hull", "Hull"),
        ]
    )


def test_venue_merge_reassigns_matches_to_lowest_id(run):
    # The remark suffix is stripped even without rules, so it never creates a separate dimension member.
    venues = ["Park", "Oval, Hull", "Oval", "Green", "Oval"]
    headers = [
        DEFAULT_HEADER | {"match_number": number, "venue": venue}
        for number, venue in enumerate(venues)
    ]
    rules = [
        {
            "rule_id": 1,
            "rule_kind": "venue_alias",
            "venue": "Green",
            "new_value": "Oval",
        }
    ]
    deliveries = make_deliveries(*({"match_id": number} for number in range(1, 5)))
    assert to_multiset(
        run("venue_member_merge", headers=headers, deliveries=deliveries, rules=rules)
    ) == to_multiset(
        [
            (1, "Green", "x", 1, "Oval", "x", 1, 4),
            (2, "Oval", "x", 1, "Oval", "x", 3, 0),
            (3, "Park", "x", 3, "Park", "x", 0, 0),
        ]
    )


def test_team_renames_are_resolved_transitively(run):
    squads = {
        (f"T{step}", 2000 + 2 * step): "abcdefghij"[step : step + 3]
        for step in range(6)
    }
    squads |= {("Half", 2001): "abyz", ("Late", 2013): "fgh", ("Twin", 2000): "abc"}
    players = [
        {"team": team, "season": season, "player_name": name}
        for (team, season), names in squads.items()
        for name in names * 2
    ]
    result_df = run("team_succession", players=players).select(
        "team", "successor", "shared_players", "current_team"
    )
    renamed_teams = [(f"T{step}", f"T{step + 1}", 2, "T5") for step in range(5)]
    current_teams = [(team, None, None, team) for team in ("T5", "Half", "Late")]
    assert to_multiset(result_df) == to_multiset(
        [*renamed_teams, ("Twin", "T1", 2, "T5"), *current_teams]
    )


def test_declared_results_are_reconciled_with_scores(run):
    overrides = [
        {},
        {"match_type": "MDM"},
        {"matach_result": "Tie"},
        {"winner": "ants"},
        {"matach_result": None},
        {},
    ]
    headers = [
        DEFAULT_HEADER | {"match_number": number} | override
        for number, override in enumerate(overrides)
    ]
    innings = [
        {"runs": 4},
        *(
            {"team_name": "Bees", "innings_no": innings_no, "runs": 3 * innings_no - 3}
            for innings_no in (2, 3)
        ),
    ]
    deliveries = make_deliveries(
        *(ball | {"match_id": number} for number in range(5) for ball in innings)
    )
    deliveries.append(deliveries[1] | {"delivery_id": 99})
    actual = (
        run("match_result_audit", headers=headers, deliveries=deliveries)
        .orderBy("match_number")
        .collect()
    )
    assert [row[3:] for row in actual] == [
        (4, 3, "Ants", "agrees"),
        (4, 9, "Bees", "differs"),
        (4, 3, "Ants", "differs"),
        (4, 3, "Ants", "unknown_winner"),
        (4, 3, "Ants", "undecided"),
        (None, None, None, "missing_scores"),
    ]


# Covers a four, a six, a wide with byes, B run out on the last ball of a maiden over, and A retiring hurt.
INNINGS_DELIVERIES = make_deliveries(
    {"runs": 4},
    {"runs": 6},
    {"extras": 3, "extra_type": "byes", "extra_runs": 2},
    {"extras": 3, "extra_type": "wides", "extra_runs": 1, "ball_no": 3, "extra_no": 2},
    *[{"over_no": 1, "bowler": "Y"}] * 5,
    {
        "over_no": 1,
        "bowler": "Y",
        "player_out": "B",
        "player_out_kind": "run out",
        "player_out_fielders": ["F", "G"],
    },
    {
        "over_no": 2,
        "batter": "C",
        "non_striker": "A",
        "runs": 1,
        "player_out": "A",
        "player_out_kind": "retired hurt",
    },
    {
        "over_no": 2,
        "batter": "C",
        "player_out": "C",
        "player_out_kind": "caught",
        "player_out_fielders": ["F", "F"],
    },
    {
        "innings_no": 2,
        "team_name": "Bees",
        "batter": "X",
        "non_striker": "Y",
        "bowler": "A",
        "runs": 5,
    },
)


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "batting_careers": [
            ("A", 1, 10, 1, 1, 10, 0, 8, 0, None, 125.0),
            ("C", 1, 1, 0, 0, 1, 0, 2, 1, 1.0, 50.0),
            ("X", 1, 5, 1, 0, 5, 0, 1, 0, None, 500.0),
        ],
        "bowling_season_figures": [
            (2012, "X", 4, 12, 1, 0, 18.0),
            (2012, "Y", 6, 0, 0, 1, 0.0),
            (2012, "A", 1, 5, 0, 0, 30.0),
        ],
        "batting_partnerships": [
            (1, 1, 1, "A", "B", 0, 1, 9, 13),
            (1, 1, 2, "A", "C", 2, 2, 1, 1),
            (1, 1, 3, "B", "C", 2, 2, 1, 0),
            (1, 2, 1, "X", "Y", 0, 0, 1, 5),
        ],
        "fielding_credits": [(2012, "F", 1, 0, 1, 0, 1), (2012, "G", 0, 0, 1, 0, 1)],
        "over_by_over_progress": [
            (1, 1, 0, 13, 0, 13, 0, None),
            (1, 1, 1, 0, 1, 13, 1, None),
            (1, 1, 2, 1, 2, 14, 3, None),
            (1, 2, 0, 5, 0, 5, 0, 10),
        ],
        "match_size_plausibility": [(1, False, 0, 0, 13, -22, -227)],
    }.items(),
)
def test_single_match_statistics(run, name, expected):
    assert to_multiset(run(name, deliveries=INNINGS_DELIVERIES)) == to_multiset(
        expected
    )


def date_in_may(day):
    return date(2012, 5, day)


# Ants win twice on one day (the second is a duplicate), then tie, win with the team order swapped, and lose a playoff.
SEASON_HEADERS = [
    DEFAULT_HEADER
    | {
        "match_number": number,
        "match_date": date_in_may(day),
        "stg_file_hashkey": "same",
    }
    | override
    for number, (day, override) in enumerate(
        [
            (1, {}),
            (1, {}),
            (2, {"winner": "NA", "tv_umpire": "T,x,NA"}),
            (3, {"first_team": "Bees", "second_team": "Ants"}),
            (4, {"season_match_number": None, "winner": "Bees"}),
        ],
        start=1,
    )
]


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "points_table": [
            ("x", "2012", "Ants", 4, 3, 0, 7, 1, 8.4, 30.0),
            ("x", "2012", "Bees", 4, 0, 3, 1, 2, 30.0, 8.4),
        ],
        "team_win_streaks": [
            ("Ants", 5, 2, date_in_may(1), date_in_may(1), 0),
            ("Bees", 5, 1, date_in_may(4), date_in_may(4), 1),
        ],
        "team_head_to_head": [("Ants", "Bees", 5, 3, 1, 1, 5, "Bees")],
        "official_workload": [
            ("2012", "x", 5, 5, 1, 5, date_in_may(1), date_in_may(4)),
            ("2012", "T", 1, 0, 1, 0, date_in_may(2), date_in_may(2)),
        ],
        "duplicate_fixtures": [(2, 1, 2, True, 0)],
    }.items(),
)
def test_single_season_statistics(run, name, expected):
    assert to_multiset(
        run(name, headers=SEASON_HEADERS, deliveries=INNINGS_DELIVERIES)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "player_team_spells": [
            ("A", 1, "Ants", 2009, 2009, 1, False),
            ("A", 2, "Ants", 2011, 2012, 2, True),
            ("A", 3, "Bees", 2012, 2012, 1, True),
        ],
        "ambiguous_player_report": [(2012, "A", 2, "Ants|Bees", 10, 1, 1, 12)],
    }.items(),
)
def test_single_career_statistics(run, name, expected):
    career = [("Ants", 2009), ("Ants", 2011), ("Ants", 2012), ("Bees", 2012)]
    players = [
        {"player_name": "A", "team": team, "season": year, "match_number": year}
        for team, year in career * 2
    ]
    assert to_multiset(
        run(name, players=players, deliveries=INNINGS_DELIVERIES)
    ) == to_multiset(expected)
