"""The delivery fact table: one row per delivery, with foreign keys to its team and three players.

If the dimensions are small enough to broadcast, the deliveries are not shuffled. Otherwise they are
read twice and shuffled once, and the player dimension is joined once for all three roles.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.cricket import PLAYER_ROLES
from scorebook.functions.labels import label_first_null_column
from scorebook.operators.joins import (
    fits_in_broadcast,
    lookup_join,
    lookup_by_block,
    salted_lookup_join,
)
from scorebook.schemas.spec import TableSpec
from scorebook.schemas.star import DELIVERY_FACT, PLAYER_DIM, SIDES, TEAM_DIM
from scorebook.sources.scratch import interim_table
from scorebook.sources.tables import REJECTED_SEGMENT

# Default values that dashboards show for a delivery without extras or without a wicket.
NULL_DEFAULTS = {
    "extra_runs": 0,
    "extya_type": "None",
    "player_out": "None",
    "player_out_kind": "None",
}

# Join keys and output columns for the batting team lookup.
_TEAM_LOOKUP = {"team_name": "team_name"}, {"team_id": "team_id"}


def _to_fact_schema(resolved_df: DataFrame, *extra_columns: str) -> DataFrame:
    renamed_df = resolved_df.withColumnsRenamed(
        {"delivery_id": "deleviry_id", "over_no": "over", "extra_type": "extya_type"}
    )
    return renamed_df.select(*DELIVERY_FACT.columns, *extra_columns).fillna(
        NULL_DEFAULTS
    )


def _prepare_player_dim(dimensions: Mapping[TableSpec, DataFrame]) -> DataFrame:
    return (
        dimensions[PLAYER_DIM]
        .withColumn("season", F.col("season_name").try_cast("bigint"))
        .drop("season_name")
    )


def _resolve_by_block(
    deliveries_df: DataFrame,
    teams_df: DataFrame,
    extra_key_columns: Sequence[str],
    lookup_player: Callable[[DataFrame], DataFrame],
    result_columns: Sequence[str],
) -> DataFrame:
    """Add a ``<role>_found`` array per role, holding the team id and ``result_columns`` for each matching player."""
    can_broadcast_teams = fits_in_broadcast(teams_df)

    def resolve_keys(keys_df: DataFrame) -> DataFrame:
        keys_df = lookup_player(keys_df)
        if can_broadcast_teams:
            keys_df = lookup_join(keys_df, F.broadcast(teams_df), *_TEAM_LOOKUP, "left")
        else:
            keys_df = salted_lookup_join(
                interim_table(keys_df), teams_df, *_TEAM_LOOKUP, ["block"], "left"
            )
        return keys_df.withColumn("answer", F.struct("team_id", *result_columns))

    def build_lookup_key(role: str) -> Column:
        return F.struct(
            F.col(role).alias("name"),
            F.lit(role == "bowler").alias("bowls"),
            "team_name",
            *extra_key_columns,
        )

    return lookup_by_block(
        deliveries_df,
        "delivery_id",
        {f"{role}_found": build_lookup_key(role) for role in PLAYER_ROLES},
        resolve_keys,
    )


def build_delivery_fact(
    deliveries_df: DataFrame, dimensions: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Build the default delivery fact, which joins players on name and season only.

    Deliveries with an unknown team or player are dropped, and a name listed by two teams in the same
    season fans out to one row per team. :func:`build_corrected_delivery_fact` avoids the fan-out.
    """
    teams_df = dimensions[TEAM_DIM]
    players_df = _prepare_player_dim(dimensions)

    def build_join_keys(name_column: str) -> dict[str, str]:
        return {name_column: "player_name", "season": "season"}

    def lookup_player(keys_df: DataFrame) -> DataFrame:
        return salted_lookup_join(
            keys_df,
            players_df,
            build_join_keys("name"),
            {"player_id": "player_id"},
            ["block"],
        )

    if fits_in_broadcast(teams_df, players_df):
        df = lookup_join(deliveries_df, F.broadcast(teams_df), *_TEAM_LOOKUP)
        for role in PLAYER_ROLES:
            df = lookup_join(
                df,
                F.broadcast(players_df),
                build_join_keys(role),
                {f"{role}_id": "player_id"},
            )
    else:
        df = _resolve_by_block(
            deliveries_df, teams_df, ["season"], lookup_player, ["player_id"]
        )
        df = df.withColumn("team_id", F.get("batter_found.team_id", 0)).filter(
            "team_id IS NOT NULL"
        )
        for role in PLAYER_ROLES:
            df = df.withColumn(f"{role}_id", F.explode(f"{role}_found.player_id"))
    return _to_fact_schema(df)


def _with_fielding_team(df: DataFrame, match_teams_df: DataFrame) -> DataFrame:
    team_columns = {name: name for name in SIDES.values()}
    fielding_team = F.expr(
        "CASE team_name WHEN first_team THEN second_team WHEN second_team THEN first_team END"
    )
    return lookup_join(
        df, match_teams_df, {"match_id": "match_number"}, team_columns, "left"
    ).withColumn("fielding_team", fielding_team)


def build_corrected_delivery_fact(
    deliveries_df: DataFrame,
    matches_df: DataFrame,
    dimensions: Mapping[TableSpec, DataFrame],
) -> DataFrame:
    """Build the corrected fact, which looks up batters in the batting team and the bowler in the fielding team.

    Every delivery produces exactly one row. If the fielding team cannot be determined or a dimension
    lookup finds no match, the row is flagged as ``rejected`` with a ``reason``.
    """
    teams_df = dimensions[TEAM_DIM]
    players_df = _prepare_player_dim(dimensions)
    match_teams_df = matches_df.select("match_number", *SIDES.values())

    def build_join_keys(name_column: str, team_column: str) -> dict[str, str]:
        return {
            name_column: "player_name",
            team_column: "team_name",
            "season": "season",
        }

    def lookup_player(keys_df: DataFrame) -> DataFrame:
        keys_df = _with_fielding_team(keys_df, match_teams_df).withColumn(
            "own_team", F.expr("if(bowls, fielding_team, team_name)")
        )
        return salted_lookup_join(
            keys_df,
            players_df,
            build_join_keys("name", "own_team"),
            {"player_id": "player_id"},
            ["block"],
            "left",
        )

    if fits_in_broadcast(teams_df, players_df, match_teams_df):
        df = lookup_join(
            _with_fielding_team(deliveries_df, F.broadcast(match_teams_df)),
            F.broadcast(teams_df),
            *_TEAM_LOOKUP,
            "left",
        )
        for role in PLAYER_ROLES:
            team_column = "fielding_team" if role == "bowler" else "team_name"
            df = lookup_join(
                df,
                F.broadcast(players_df),
                build_join_keys(role, team_column),
                {f"{role}_id": "player_id"},
                "left",
            )
    else:
        df = _resolve_by_block(
            deliveries_df,
            teams_df,
            ["season", "match_id"],
            lookup_player,
            ["player_id", "fielding_team"],
        )
        player_ids = {
            f"{role}_id": F.get(f"{role}_found.player_id", 0) for role in PLAYER_ROLES
        }
        df = df.withColumns(
            player_ids
            | {
                name: F.get(f"bowler_found.{name}", 0)
                for name in ("team_id", "fielding_team")
            }
        )
    reason = label_first_null_column(
        ["fielding_team", "team_id", *(f"{role}_id" for role in PLAYER_ROLES)]
    )
    return _to_fact_schema(
        df.withColumns({"reason": reason, REJECTED_SEGMENT: reason.isNotNull()}),
        "reason",
        REJECTED_SEGMENT,
    )
