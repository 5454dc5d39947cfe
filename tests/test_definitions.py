"""Check that each job with a SQL definition returns the same schema and rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from scorebook.catalog import get_all_jobs
from scorebook.definitions import load_sql_definition
from tests.support.frames import assert_equals_sql, connect_duckdb

TESTED_WITHOUT_SQL = {
    "approx_distinct_players",
    "approx_frequent_batters",
    "approx_innings_quantiles",
    "batter_style_clusters",
    "chase_win_probability",
    "dismissal_network_rank",
    "innings_score_forecast",
    "landed_roots",
    "match_innings_lookup",
    "player_identity_resolution",
    "team_elo_history",
    "team_strength_ratings",
    "teammate_groups",
    "warehouse_incremental_update",
}
JOBS = {
    name: job for name, job in get_all_jobs().items() if name not in TESTED_WITHOUT_SQL
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons in a thread pool, since query planning dominates runtime on small tables."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name, data):
        with connect_duckdb(data_dirs[data]) as connection:
            assert_equals_sql(
                JOBS[name](spark, data_dirs[data]),
                connection,
                load_sql_definition(name),
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()
