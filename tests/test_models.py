"""Test ratings and graph algorithms against Python reference implementations, and fitted models on holdout matches."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebook.catalog import get_all_jobs
from scorebook.definitions import load_sql_definition
from scorebook.functions.cricket import BOWLER_WICKET_TYPES
from scorebook.models import forecasts, identity, jobs, networks, ratings, styles
from scorebook.schemas.inputs import MATCH_DELIVERIES, MATCH_PLAYERS
from scorebook.sources.inputs import Inputs
from scorebook.sources.tables import Warehouse
from tests.support.frames import assert_equals_sql, to_multiset, connect_duckdb, make_df


def collect_two_team_matches(headers):
    return [
        row
        for row in headers.collect()
        if len({row.first_team, row.second_team} - {None}) == 2
    ]


def test_team_strengths_match_reference_implementation(spark, awkward, awkward_dir):
    opponents, wins = defaultdict(list), Counter()
    for row in collect_two_team_matches(awkward.headers()):
        if row.winner in (row.first_team, row.second_team):
            opponents[row.first_team].append(row.second_team)
            opponents[row.second_team].append(row.first_team)
            wins[row.winner] += 1
    strength = dict.fromkeys(opponents, 1.0)
    for _ in range(20):
        strength = {
            team: (wins[team] + 1)
            / (
                2 / (current + 1)
                + sum(1 / (current + strength[other]) for other in opponents[team])
            )
            for team, current in strength.items()
        }
    actual = {
        row.team_name: row[1:]
        for row in jobs.team_strength_ratings(spark, awkward_dir).collect()
    }
    assert actual == {
        team: (
            len(opponents[team]),
            wins[team],
            pytest.approx(strength[team], rel=1e-12),
        )
        for team in strength
    }


@pytest.mark.parametrize("matches_per_task", [ratings.MATCHES_PER_TASK, 12])
def test_elo_matches_reference_implementation_for_any_batch_size(
    awkward, matches_per_task
):
    rating, expected = defaultdict(lambda: 1500.0), {}
    matches = [
        row
        for row in collect_two_team_matches(awkward.headers())
        if row.event_name is not None and row.match_date
    ]
    for row in sorted(matches, key=lambda row: (row.match_date, row.match_number)):
        result = {row.first_team: 1, row.second_team: 0}.get(row.winner, 0.5)
        if result != 0.5 or row.matach_result == "Tie":
            first = (row.event_name, row.first_team)
            second = (row.event_name, row.second_team)
            win_prob = 1 / (1 + 10 ** ((rating[second] - rating[first]) / 400))
            rating[first] += 20 * (result - win_prob)
            rating[second] -= 20 * (result - win_prob)
            expected_values = win_prob, rating[first], rating[second]
            expected[row.match_number, row.event_name] = pytest.approx(
                expected_values, rel=1e-12
            )
    history = ratings.compute_elo_history(awkward.headers(), matches_per_task).collect()
    assert (
        len(history) == len(expected)
        and {row[:2]: row[2:] for row in history} == expected
    )


def test_dismissal_pagerank_matches_reference_implementation(awkward):
    dangling_node_filter = "bowler = 'None' OR player_out <> 'None'"
    deliveries = awkward.deliveries().where(dangling_node_filter)
    edges = [
        (row.player_out, row.bowler)
        for row in deliveries.collect()
        if row.extra_no == 1
        and row.player_out_kind in BOWLER_WICKET_TYPES
        and row.player_out not in (None, row.bowler)
    ]
    dismissals, wickets = (Counter(endpoints) for endpoints in zip(*edges, strict=True))
    players = dismissals.keys() | wickets.keys()
    score = dict.fromkeys(players, 1 / len(players))
    for _ in range(15):
        dangling_mass = sum(score[player] for player in players - dismissals.keys())
        contributions = dict.fromkeys(players, dangling_mass / len(players))
        for batter, bowler in edges:
            contributions[bowler] += score[batter] / dismissals[batter]
        score = {
            player: 0.15 / len(players) + 0.85 * contributions[player]
            for player in players
        }
    assert dangling_mass > 0
    actual = {
        row.player: row[1:]
        for row in networks.compute_dismissal_pagerank(deliveries).collect()
    }
    assert actual == {
        name: (wickets[name], dismissals[name], pytest.approx(score[name], rel=1e-12))
        for name in players
    }


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_teammate_groups_match_merged_lineups(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    listings = Inputs(spark, data_dir).players().collect()
    lineups, groups = defaultdict(set), []
    for row in listings:
        lineups[row.match_number, row.team].add(row.player_name)
    for lineup in lineups.values():
        disjoint_groups = [group for group in groups if not group & lineup]
        groups = [
            *disjoint_groups,
            lineup.union(*(group for group in groups if group & lineup)),
        ]
    expected = [
        (
            name,
            min(group),
            len(group),
            len({row.team for row in listings if row.player_name in group}),
        )
        for group in groups
        for name in group
    ]
    assert to_multiset(jobs.teammate_groups(spark, data_dir)) == to_multiset(expected)


def test_chase_features_match_reference_sql(spark, awkward_dir):
    features_df = jobs.chase_win_probability(spark, awkward_dir).drop("win_probability")
    holdout_sql = f"SELECT * EXCLUDE (is_training) FROM ({load_sql_definition('chase_situations')}) WHERE NOT is_training"
    assert_equals_sql(features_df, connect_duckdb(awkward_dir), holdout_sql)


def test_first_innings_features_match_reference_sql(spark, awkward_dir):
    features_df = jobs.innings_score_forecast(spark, awkward_dir).drop(
        "predicted_score"
    )
    holdout_sql = f"SELECT * EXCLUDE (is_training) FROM ({load_sql_definition('halfway_scores')}) WHERE NOT is_training"
    assert_equals_sql(features_df, connect_duckdb(awkward_dir), holdout_sql)


def training_mean(data_dir, query_name, column):
    return (
        connect_duckdb(data_dir)
        .sql(load_sql_definition(query_name))
        .filter("is_training")
        .df()[column]
        .mean()
    )


def test_chase_win_probability_beats_base_rate_on_holdout(spark, large_dir):
    predictions = jobs.chase_win_probability(spark, large_dir).toPandas()
    base_rate = training_mean(large_dir, "chase_situations", "chase_won")
    assert predictions.win_probability.between(0, 1).all()
    brier_score = ((predictions.win_probability - predictions.chase_won) ** 2).mean()
    assert brier_score <= 0.7 * ((base_rate - predictions.chase_won) ** 2).mean()


def test_score_forecast_beats_mean_baseline_on_holdout(spark, large_dir):
    predictions = jobs.innings_score_forecast(spark, large_dir).toPandas()
    mean = training_mean(large_dir, "halfway_scores", "final_score")
    error = np.linalg.norm(predictions.predicted_score - predictions.final_score)
    assert error <= 0.75 * np.linalg.norm(mean - predictions.final_score)


def test_forecasts_do_not_leak_future_data(awkward):
    headers = awkward.headers()
    deliveries = awkward.deliveries()
    holdout_ids = [
        row.match_number
        for row in headers.where(F.col("match_date") >= forecasts.TRAIN_UNTIL).collect()
    ]

    def perturb_late_overs(innings):
        is_late_over = F.col("match_id").isin(holdout_ids) & F.expr(
            f"innings_no = {innings} AND over_no >= 10"
        )
        return deliveries.withColumn(
            "total", F.when(is_late_over, 36).otherwise(F.col("total"))
        )

    def predict_win_probabilities(deliveries_df):
        return to_multiset(
            forecasts.predict_chase_win_probability(headers, deliveries_df).where(
                "over_no <= 10"
            )
        )

    def predict_scores(deliveries_df):
        return to_multiset(
            forecasts.forecast_first_innings_scores(headers, deliveries_df).drop(
                "final_score"
            )
        )

    assert predict_win_probabilities(deliveries) == predict_win_probabilities(
        perturb_late_overs(2)
    )
    assert predict_scores(deliveries) == predict_scores(perturb_late_overs(1))


def test_forecasts_fall_back_to_heuristics_without_training_data(spark, awkward_dir):
    probabilities = jobs.chase_win_probability(
        spark, awkward_dir, train_until="1900-01-01"
    ).collect()
    scores = jobs.innings_score_forecast(
        spark, awkward_dir, train_until="1900-01-01"
    ).collect()
    assert {row.win_probability for row in probabilities} == {0.5}
    assert scores and all(row.predicted_score == 2 * row.runs_at_ten for row in scores)


def test_batting_style_clusters_are_compact(spark, large_dir):
    clustered = jobs.batter_style_clusters(spark, large_dir)
    assert_equals_sql(
        clustered.drop("cluster_id"),
        connect_duckdb(large_dir),
        load_sql_definition("scoring_shares"),
    )
    batters = clustered.toPandas()
    shares = batters.filter(like="_share")
    points = (shares - shares.mean()) / shares.std(ddof=0)
    centroids = points.groupby(batters.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == batters.cluster_id).mean() >= 0.9
    assert (
        distances[batters.index, batters.cluster_id].sum()
        <= (points**2).to_numpy().sum() / 2
    )


@pytest.mark.parametrize("scores", [(1, 1, 1), (0, 0, 4)])
def test_batters_with_identical_features_share_a_cluster(spark, scores):
    balls = [
        {"batter": f"B{n}", "runs": runs, "extra_no": 1, "wicket_no": 1}
        for n, runs in enumerate(scores)
    ] * 60
    clustered = styles.cluster_batting_styles(
        make_df(spark, MATCH_DELIVERIES, balls)
    ).collect()
    assert len({(row.dot_share, row.cluster_id) for row in clustered}) == len(
        {row.cluster_id for row in clustered}
    )
    assert len({row.cluster_id for row in clustered}) == len(set(scores))


# One list of (player_name, team, season, match_number) listings per synthetic player.
LISTINGS_BY_PLAYER = [
    [
        ("JB Pérez", "Ants", 2010, 1),
        ("JB. Pe\u0301rez ", "Ants", 2010, 2),
        ("JB PÉREZ", "Bees", 2011, 11),
    ],
    [("JB Perez", "Ants", 2010, 1)],
    [("A Twin", "Ants", 2010, 1), ("A Twin", "Ants", 2011, 11)],
    [
        ("A Twin", "Bees", 2010, 1),
        ("A Twin", "Bees", 2012, 20),
        ("A Twin", "Cats", 2013, 31),
    ],
    [
        ("C Loan", "Ants", 2010, 1),
        ("C Loan", "Bees", 2010, 2),
        ("C Loan", "Ants", 2011, 11),
    ],
    [("D Elder", "Ants", 2010, 1)],
    [("D Elder", "Dogs", 2024, 90)],
    [("E Far", "Ants", 2011, 11), ("E Far", "Dogs", 2012, 25)],
    [("F Host", "Bees", 2013, 31)],
    [("G Heir", "Ants", 2006, -9), ("G Heir", "Ants", 2010, 1)],
    [("G Heir", "Ants", 2024, 91)],
]


def get_resolved_player_ids(warehouse, listings, deliveries=()):
    spark = warehouse.spark
    records = [
        dict(
            zip(("player_name", "team", "season", "match_number"), listing, strict=True)
        )
        for listing in listings
    ]
    deliveries_df = make_df(spark, MATCH_DELIVERIES, list(deliveries))
    resolved_df = identity.resolve_players(
        make_df(spark, MATCH_PLAYERS, records), deliveries_df, warehouse
    )
    return {
        (row.player_name, row.team, row.season): row.player_id
        for row in resolved_df.collect()
    }


def test_entity_resolution_merges_name_variants_and_transfers_but_not_namesakes(
    spark, warehouse
):
    listings = [listing for player in LISTINGS_BY_PLAYER for listing in player]
    ball = {"match_id": 1, "season": 2010, "team_name": "Ants"}
    ball |= {"batter": "a twin", "non_striker": "C Loan", "bowler": "A. Twin"}
    ids = get_resolved_player_ids(warehouse, listings, [ball])
    ids_per_player = [
        {ids[listing[:3]] for listing in player} for player in LISTINGS_BY_PLAYER
    ]
    assert all(len(id_set) == 1 for id_set in ids_per_player) and len(
        set().union(*ids_per_player)
    ) == len(LISTINGS_BY_PLAYER)
    assert ids["a twin", "Ants", 2010] == ids["A Twin", "Ants", 2010]
    assert ids["A. Twin", "Bees", 2010] == ids["A Twin", "Bees", 2010]
    assert (
        get_resolved_player_ids(
            Warehouse(spark), [listing for listing in listings if listing[2] <= 2010]
        ).items()
        <= ids.items()
    )


def test_player_ids_are_stable_after_backfill(warehouse):
    listings = [listing for player in LISTINGS_BY_PLAYER for listing in player]
    initial_ids = get_resolved_player_ids(
        warehouse, [listing for listing in listings if listing[2] > 2010]
    )
    backfilled_ids = get_resolved_player_ids(warehouse, listings)
    assert initial_ids.items() <= backfilled_ids.items()
    assert len(set(backfilled_ids.values())) == len(LISTINGS_BY_PLAYER)
    # Only the backfilled rows reveal that "A Twin" is two players. Previously assigned IDs cannot be changed.
    assert (
        backfilled_ids["A Twin", "Ants", 2010] != backfilled_ids["A Twin", "Bees", 2010]
    )
    assert [
        len({backfilled_ids[listing[:3]] for listing in player})
        for player in LISTINGS_BY_PLAYER
    ] == [1, 1, 1, 2, 1, 1, 1, 1, 1, 1, 1]


@pytest.mark.parametrize(
    "name",
    [name for name, job in get_all_jobs().items() if job.__module__ == jobs.__name__],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert get_all_jobs()[name](spark, empty_dir).isEmpty()
