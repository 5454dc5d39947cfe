"""Graph analysis of player dismissals and teammate relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.cricket import is_bowler_wicket
from scorebook.operators.graphs import (
    MessagePassingGraph,
    connected_components,
    iterate,
)
from scorebook.operators.joins import join_null_safe, lookup_join, with_group_totals
from scorebook.sources.literals import create_literal_df
from scorebook.sources.scratch import truncate_lineage

PAGERANK_ITERATIONS = 15
DAMPING_FACTOR = 0.85

# Player node ids are non-negative, so this id is free for the node that pools the scores of dangling nodes.
_DANGLING_POOL_NODE = -1


def _build_transition_edges(
    edges: DataFrame, players: DataFrame, player_count: int, dangling_count: int
) -> DataFrame:
    """Build the edges along which a target receives ``weight`` times the source's score plus a fixed ``bonus``.

    Players who were never dismissed are dangling nodes, whose score is spread evenly over all players. An
    extra pool node receives a copy of their incoming contributions, so it always holds their total score.
    Each iteration is then a single join and sum, with no global aggregation to wait for in between.
    """
    dangling_weight = DAMPING_FACTOR / player_count
    teleport = (1 - DAMPING_FACTOR) / player_count
    edges = lookup_join(
        edges,
        players,
        {"player_out": "player"},
        {"source": "node", "dismissals": "dismissals"},
    )
    edges = lookup_join(
        edges, players, {"bowler": "player"}, {"target": "node", "onward": "dismissals"}
    )
    bowler_edges = edges.selectExpr(
        "source",
        f"explode(if(onward = 0, array(target, {_DANGLING_POOL_NODE}), array(target))) AS target",
        f"{DAMPING_FACTOR}D * times / dismissals AS weight",
        "0D AS bonus",
    )
    pool_edges = players.select(
        F.lit(_DANGLING_POOL_NODE), "node", F.lit(dangling_weight), F.lit(teleport)
    )
    pool_self_loop = [
        (
            _DANGLING_POOL_NODE,
            _DANGLING_POOL_NODE,
            dangling_weight * dangling_count,
            teleport * dangling_count,
        )
    ]
    return bowler_edges.union(pool_edges).union(
        create_literal_df(edges.sparkSession, dict(bowler_edges.dtypes), pool_self_loop)
    )


def compute_dismissal_pagerank(
    deliveries: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Run PageRank on edges from each dismissed player to the bowler, so highly ranked wickets are worth more."""
    dismissals = deliveries.filter(
        is_bowler_wicket() & (F.col("player_out") != F.col("bowler"))
    )
    edges = dismissals.groupBy("player_out", "bowler").agg(F.count("*").alias("times"))
    endpoints = dismissals.selectExpr(
        "stack(2, bowler, 1, 0, player_out, 0, 1) AS (player, wickets, dismissals)"
    )
    player_totals = endpoints.groupBy("player").agg(
        *(F.sum(name).alias(name) for name in ("wickets", "dismissals"))
    )
    players = truncate_lineage(
        player_totals.withColumn("node", F.monotonically_increasing_id())
    )
    player_count, dangling_count = players.selectExpr(
        "greatest(count(*), 1)", "count_if(dismissals = 0)"
    ).first()

    graph = MessagePassingGraph(
        _build_transition_edges(edges, players, player_count, dangling_count)
    )
    pool_rows = [(_DANGLING_POOL_NODE, dangling_count / player_count)]
    initial_scores = create_literal_df(
        edges.sparkSession, {"node": "bigint", "score": "double"}, pool_rows
    )
    initial_scores = initial_scores.union(
        players.select("node", F.lit(1 / player_count))
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        messages = graph.send(scores, "score").groupBy(F.col("target").alias("node"))
        return messages.agg(F.expr("sum(score * weight + bonus)").alias("score"))

    return players.join(
        iterate(initial_scores, update_scores, iterations), "node"
    ).drop("node")


def find_teammate_components(players: DataFrame) -> DataFrame:
    """Return each player's connected component in the teammate graph, labelled by its alphabetically first name."""
    # Linking every player to one member of the line-up gives the same components as linking all pairs.
    lineup_key = ["match_number", "team"]
    representatives = players.groupBy(*lineup_key).agg(
        F.min("player_name").alias("target")
    )
    edges = join_null_safe(players, representatives, lineup_key).selectExpr(
        "player_name AS source", "target"
    )
    components = connected_components(edges.distinct()).withColumnRenamed(
        "node", "player_name"
    )

    teams = (
        players.select("player_name", "team")
        .distinct()
        .join(components, "player_name")
        .drop("player_name")
    )
    groups = with_group_totals(
        truncate_lineage(
            components.unionByName(teams.distinct(), allowMissingColumns=True)
        ),
        keys=["component"],
        spread_by=["player_name", "team"],
        sums={
            "group_size": F.isnull("team").cast("bigint"),
            "group_teams": F.isnotnull("team").cast("bigint"),
        },
        minimums={"group_name": F.col("player_name")},
    )
    return groups.filter("team IS NULL").select(
        "player_name", "group_name", "group_size", "group_teams"
    )
