"""Tests for physical plan properties that cannot be verified from query results on small tables."""

import re

import pytest

from scorebook.adhoc.deliveries import teams_by_runs
from scorebook.adhoc.matches import host_cities
from scorebook.analytics import jobs as analytics
from scorebook.catalog import get_all_jobs
from scorebook.definitions import load_sql_definition
from scorebook.operators import joins
from scorebook.plans import dimensions
from scorebook.plans.clean import DELIVERIES, number_documents
from scorebook.plans.delivery_facts import build_delivery_fact
from scorebook.plans.documents import delivery_rows
from scorebook.plans.jobs import revision_changes
from scorebook.plans.match_facts import with_dimension_ids
from scorebook.plans.matches import find_playoff_matches, prepare_matches
from scorebook.sources.scratch import interim_table
from tests.support.frames import connect_duckdb, get_final_plan


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in get_all_jobs().items()
        if job.__module__ == analytics.__name__
    ],
)
def test_dashboard_queries_avoid_python_udfs_broadcasts_and_global_windows(
    spark, sample_dir, name
):
    plan = (
        get_all_jobs()[name](spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|Broadcast|Cartesian", plan)
    assert not re.search(r"Window.*\n.*Sort.*\n.*SinglePartition", plan)


def get_delivery_fact_plan(awkward):
    dim_dfs = dimensions.for_each_dimension(
        dimensions.Dimension.build,
        dimensions.DELIVERY_DIMENSIONS,
        awkward.headers(),
        awkward.players(),
    )
    return get_final_plan(build_delivery_fact(awkward.deliveries(), dim_dfs))


def test_deliveries_are_not_shuffled_when_dimensions_are_small(awkward):
    plan = get_delivery_fact_plan(awkward)
    assert (plan.count("FileScan"), plan.count("hashpartitioning")) == (1, 0)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_deliveries_are_scanned_twice_and_shuffled_once_when_dimensions_are_large(
    awkward, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        joins,
        "interim_table",
        lambda df: plans.append(get_final_plan(df)) or interim_table(df),
    )
    plans.append(get_delivery_fact_plan(awkward))
    assert len(re.findall(r"FileScan parquet \[delivery_id", "".join(plans))) == 2
    assert plans[-1].partition("FileScan")[0].count("Exchange") == 1


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_match_dimensions_are_each_scanned_once(awkward):
    matches_df = interim_table(
        prepare_matches(awkward.headers(), awkward.venue_rules())
    )
    dim_dfs = dimensions.for_each_dimension(
        lambda dimension, source: interim_table(dimension.build(source)),
        dimensions.MATCH_DIMENSIONS,
        matches_df,
    )
    plan = get_final_plan(with_dimension_ids(matches_df, dim_dfs))
    assert (plan.count("FileScan"), plan.count("Join")) == (len(dim_dfs) + 3, 3)


def test_deliveries_are_flattened_once_and_never_sorted(awkward):
    numbered_df = number_documents(awkward.documents(), [DELIVERIES])
    plan = get_final_plan(delivery_rows(numbered_df).select("place", "match_number"))
    assert plan.count("Generate") == 5 and "Sort" not in plan.rpartition("Generate")[0]


def test_single_match_scorecard_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir
):
    plan = get_final_plan(analytics.batter_runs(spark, sample_dir, match_id=9))
    assert "EqualTo(match_id,9)" in plan
    assert (
        "ReadSchema: struct<match_id:bigint,team_name:string,batter:string,runs:bigint>"
        in plan
    )


def test_unused_nested_fields_are_pruned(spark, sample_dir, capsys):
    revision_changes(spark, sample_dir).explain("formatted")
    schemas = re.findall("ReadSchema: (.*)", capsys.readouterr().out)
    assert schemas and not any(
        "bowler" in schema or "players" in schema for schema in schemas
    )


def test_playoffs_apply_window_group_limit_before_shuffle(awkward):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_final_plan(find_playoff_matches(awkward.headers())),
    )


@pytest.mark.parametrize("job", [host_cities, teams_by_runs])
def test_sorted_queries_preserve_row_order(spark, awkward_dir, job):
    assert (
        job(spark, awkward_dir).collect()
        == connect_duckdb(awkward_dir).sql(load_sql_definition(job.__name__)).fetchall()
    )
