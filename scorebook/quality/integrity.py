"""Not-null, uniqueness, foreign key and row count checks that run before anything is written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.cricket import NOT_APPLICABLE, PLAYER_ROLES, is_ball
from scorebook.operators.constraints import (
    null_report,
    find_duplicate_keys,
    width_report,
)
from scorebook.operators.reshape import stack, union_all
from scorebook.plans import dimensions
from scorebook.plans.delivery_facts import (
    build_delivery_fact,
    build_corrected_delivery_fact,
)
from scorebook.plans.dimensions import Dimension, for_each_dimension
from scorebook.plans.documents import delivery_rows, explode_balls, player_rows
from scorebook.plans.match_facts import REQUIRED_COLUMNS, build_match_fact
from scorebook.plans.star import StarSources
from scorebook.schemas.spec import TableSpec
from scorebook.schemas.star import DELIVERY_FACT, MATCH_FACT
from scorebook.sources.tables import REJECTED_SEGMENT


def count_required_nulls(headers: DataFrame, documents: DataFrame) -> DataFrame:
    """Count nulls in the match columns required by the star schema and the ball fields required by the clean layer."""
    role_columns = (f"ball.{role}" for role in PLAYER_ROLES)
    balls = explode_balls(documents).selectExpr(
        "info.season", "team_name AS team", "over_no AS over", *role_columns
    )
    return null_report(headers, "match_headers", REQUIRED_COLUMNS).union(
        null_report(balls, "match_raw", balls.columns)
    )


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Report duplicate keys as ``|``-delimited strings. ``tables`` maps each name to its DataFrame and key columns."""
    return union_all(
        find_duplicate_keys(df, key).select(
            F.lit(name).alias("table_name"),
            F.concat_ws("|", *key).alias("key_text"),
            "row_count",
        )
        for name, (df, key) in tables.items()
    )


def find_orphan_keys(
    headers: DataFrame, players: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Find match, team and player foreign keys that have no parent row, with their child row counts.

    All foreign keys are normalized to one schema, so each table is scanned once for all its checks.
    """

    def key_fields(
        kind: str, number: str = "0L", name: str = "''"
    ) -> dict[str, Column]:
        return {"kind": F.lit(kind), "number": F.expr(number), "name": F.expr(name)}

    def stack_checks(**foreign_keys: dict[str, Column]) -> Column:
        return stack(
            *(
                {"check_name": F.lit(check), **fields}
                for check, fields in foreign_keys.items()
            )
        )

    child_keys = union_all(
        [
            headers.select(
                stack_checks(
                    toss_team=key_fields("team", name="toss_winner"),
                    winner_team=key_fields("team", name="winner"),
                )
            ),
            players.select(
                stack_checks(player_match=key_fields("match", "match_number"))
            ),
            deliveries.select(
                stack_checks(
                    delivery_match=key_fields("match", "match_id"),
                    delivery_team=key_fields("team", name="team_name"),
                    **{
                        role: key_fields("player", "season", role)
                        for role in PLAYER_ROLES
                    },
                )
            ),
        ]
    )
    parent_keys = headers.select(
        stack(
            key_fields("match", "match_number"),
            key_fields("team", name="first_team"),
            key_fields("team", name="second_team"),
        )
    ).union(players.select(stack(key_fields("player", "season", "player_name"))))

    join_keys = ["kind", "number", "name"]
    child_counts = child_keys.groupBy("check_name", *join_keys).agg(
        F.count("*").alias("child_rows")
    )
    needs_parent = (
        f"name IS NOT NULL AND NOT (kind = 'team' AND name = '{NOT_APPLICABLE}')"
    )
    orphans = child_counts.filter(needs_parent).join(
        parent_keys.distinct(), join_keys, "left_anti"
    )
    key_expr = "CASE kind WHEN 'match' THEN string(number) WHEN 'team' THEN name ELSE concat(number, '|', name) END"
    return orphans.selectExpr("check_name", f"{key_expr} AS missing_key", "child_rows")


def _build_dimension_members(sources: StarSources) -> dict[TableSpec, DataFrame]:
    return for_each_dimension(
        Dimension.without_ids,
        dimensions.ALL_DIMENSIONS,
        sources.matches,
        sources.players,
    )


def count_oversized_values(sources: StarSources) -> DataFrame:
    """Count the values that would exceed their declared column widths in either fact table."""
    members = _build_dimension_members(sources)
    match_report = width_report(
        build_match_fact(sources.matches, sources.deliveries, members), MATCH_FACT
    )
    return match_report.union(
        width_report(build_delivery_fact(sources.deliveries, members), DELIVERY_FACT)
    )


def reconcile_row_counts(documents: DataFrame, sources: StarSources) -> DataFrame:
    """Compare the input (``expected``) and output (``actual``) row counts of each build step."""
    matches, _, deliveries = sources
    members = _build_dimension_members(sources)

    def flag_rows(
        step: str, df: DataFrame, is_input: Column | bool, is_output: Column | bool
    ) -> DataFrame:
        return df.select(
            F.lit(step).alias("check_name"),
            F.lit(is_input).alias("in"),
            F.lit(is_output).alias("out"),
        )

    is_complete = F.isnull("reason")
    steps = {
        "match_details_clean": [(documents, True, True)],
        "player_roster_clean": [(player_rows(documents), True, is_complete)],
        "delivery_clean": [(delivery_rows(documents), is_ball(), is_complete)],
        "match_fact": [
            (matches, True, False),
            (build_match_fact(matches, deliveries, members), False, True),
        ],
        "delivery_fact": [
            (deliveries, True, False),
            (build_delivery_fact(deliveries, members), False, True),
        ],
        "delivery_fact_corrected": [
            (
                build_corrected_delivery_fact(deliveries, matches, members),
                True,
                ~F.col(REJECTED_SEGMENT),
            )
        ],
    }
    step_counts = (
        union_all(flag_rows(step, *part) for part in parts).select(
            F.lit(step).alias("check_name"),
            F.count_if("in").alias("expected"),
            F.count_if("out").alias("actual"),
        )
        for step, parts in steps.items()
    )
    return union_all(step_counts).withColumn(
        "difference", F.col("actual") - F.col("expected")
    )
