"""Check that approximate aggregations stay within their error bounds of the exact results."""

import numpy as np
import pytest

from scorebook.analytics import jobs
from scorebook.definitions import load_sql_definition
from tests.support.frames import connect_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_players(spark, data_dir):
    exact = (
        connect_duckdb(data_dir)
        .sql(load_sql_definition("distinct_player_counts"))
        .fetchall()
    )
    actual = {
        row.scope: (row.delivery_rows, row[2:])
        for row in jobs.approx_distinct_players(spark, data_dir).collect()
    }
    assert actual == {
        scope: (row_count, pytest.approx(tuple(counts), rel=0.05, abs=2))
        for scope, row_count, *counts in exact
    }


def test_score_quantiles(spark, data_dir):
    exact = (
        connect_duckdb(data_dir).sql(load_sql_definition("scores_by_season")).fetchall()
    )
    actual = {
        row[:2]: row for row in jobs.approx_innings_quantiles(spark, data_dir).collect()
    }
    assert len(actual) == len(exact)
    for match_type, season, score_list in exact:
        row, scores = actual[match_type, season], np.array(score_list)
        assert (row.scores, row.max_score) == (len(scores), scores.max())
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in scores
            assert (scores < estimate).sum() <= (quantile + 0.005) * len(scores) + 1
            assert (scores <= estimate).sum() >= (quantile - 0.005) * len(scores) - 1


def test_frequent_batters(spark, data_dir):
    balls_by_batter = dict(
        connect_duckdb(data_dir)
        .sql(load_sql_definition("innings_scores"))
        .aggregate("batter, sum(balls)")
        .fetchall()
    )
    total = sum(balls_by_batter.values())
    actual = {
        row.batter: row[1:]
        for row in jobs.approx_frequent_batters(spark, data_dir).collect()
    }
    assert actual == {
        batter: (count, total)
        for batter, count in balls_by_batter.items()
        if count >= 0.0015 * total
    }
