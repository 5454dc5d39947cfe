"""Member extraction and surrogate key assignment for the ten dimensions.

Ids are assigned from 1 in natural key order, so rebuilding from the same rows is deterministic.
Once dashboards use a dimension, :func:`extend_dimension` adds members without changing existing ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.concurrency import map_concurrently
from scorebook.functions.cricket import NOT_APPLICABLE
from scorebook.functions.dates import is_weekend, iso_weekday
from scorebook.operators.numbering import max_or_zero, with_row_number
from scorebook.schemas import star
from scorebook.schemas.spec import TableSpec
from scorebook.sources.literals import create_literal_df
from scorebook.sources.tables import Table, Warehouse


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension table is populated.

    Attributes:
        spec: The table spec. Its required columns, excluding the id, form the natural key.
        members: Function that extracts the distinct members from a source table.
        closing_member: Optional member that sorts last when ids are assigned.
    """

    spec: TableSpec
    members: Callable[[DataFrame], DataFrame]
    closing_member: str | None = None

    @property
    def natural_key(self) -> list[str]:
        """The columns that uniquely identify a member."""
        return [name for name in self.spec.required if name != self.spec.key]

    def number(self, members_df: DataFrame, start: int = 1) -> DataFrame:
        """Assign consecutive ids to ``members_df`` in natural key order."""
        order_by: list[Column | str] = list(self.natural_key)
        if self.closing_member is not None:
            order_by.insert(0, F.col(self.natural_key[0]) == self.closing_member)
        return with_row_number(
            members_df.drop(self.spec.key), order_by, self.spec.key, start
        )

    def build(self, source: DataFrame) -> DataFrame:
        """Return the members of ``source`` with ids from 1, skipping the sort if they already have ids."""
        members_df = self.members(source)
        return (
            members_df
            if self.spec.key in members_df.columns
            else self.number(members_df)
        )

    def without_ids(self, source: DataFrame) -> DataFrame:
        """Return the members with a placeholder id of 0, for checks that only test whether a lookup matches."""
        return self.members(source).withColumn(self.spec.key, F.lit(0))


def _make_member_extractor(
    *columns: str, alias: str
) -> Callable[[DataFrame], DataFrame]:
    def extract_members(matches: DataFrame) -> DataFrame:
        return (
            matches.select(F.explode(F.array(*columns)).alias(alias))
            .dropna()
            .distinct()
        )

    return extract_members


def _extract_teams(matches: DataFrame) -> DataFrame:
    teams_df = matches.select(
        F.explode(F.array(*star.SIDES.values())).alias("team_name")
    ).dropna()
    placeholder_df = create_literal_df(
        matches.sparkSession, {"team_name": "string"}, [(NOT_APPLICABLE,)]
    )
    return teams_df.unionByName(placeholder_df).distinct()


def _extract_tv_umpires(matches: DataFrame) -> DataFrame:
    return matches.select("tv_umpire").fillna(NOT_APPLICABLE).distinct()


def _extract_venues(matches: DataFrame) -> DataFrame:
    return matches.selectExpr("venue AS venue_name", "city").dropna().distinct()


def _extract_players(players: DataFrame) -> DataFrame:
    members_df = players.select("player_name", "team", "season").distinct()
    return members_df.selectExpr(
        "player_name", "team AS team_name", "CAST(season AS string) AS season_name"
    )


def calendar(matches: DataFrame) -> DataFrame:
    """Return one row per day from the first ``match_date`` to the last, with ``date_id`` and calendar attributes."""
    date_range_df = matches.select(
        F.min("match_date").alias("first_day"), F.max("match_date").alias("last_day")
    )
    date_ids_df = date_range_df.selectExpr(
        "first_day",
        "explode(sequence(1, datediff(last_day, first_day) + 1)) AS date_id",
    )
    dates_df = date_ids_df.selectExpr(
        "date_id", "date_add(first_day, date_id - 1) AS full_dt"
    )
    attribute_funcs = {
        "day": F.dayofmonth,
        "month": F.month,
        "year": F.year,
        "quarter": F.quarter,
        "dayofweek": iso_weekday,
        "dayofmonth": F.dayofmonth,
        "dayofyear": F.dayofyear,
        "dayofweekname": F.dayname,
        "isweekend": is_weekend,
    }
    return dates_df.withColumns(
        {name: func("full_dt") for name, func in attribute_funcs.items()}
    )


DATES = Dimension(star.DATE_DIM, calendar)
REFEREES = Dimension(
    star.REFEREE_DIM, _make_member_extractor("match_refree", alias="refere")
)
TV_UMPIRES = Dimension(star.TV_UMPIRE_DIM, _extract_tv_umpires)
UMPIRES = Dimension(
    star.UMPIRES_DIM, _make_member_extractor("umpire1", "umpire2", alias="umpire")
)
TEAMS = Dimension(star.TEAM_DIM, _extract_teams, closing_member=NOT_APPLICABLE)
SEASONS = Dimension(star.SEASON_DIM, _make_member_extractor("season", alias="season"))
VENUES = Dimension(star.VENUE_DIM, _extract_venues)
MATCH_TYPES = Dimension(
    star.MATCH_TYPE_DIM, _make_member_extractor("match_type", alias="match_type")
)
STAGES = Dimension(
    star.PLAY_OFF_DIM, _make_member_extractor("play_offs", alias="play_offs")
)
PLAYERS = Dimension(star.PLAYER_DIM, _extract_players)

MATCH_DIMENSIONS = (
    DATES,
    REFEREES,
    TV_UMPIRES,
    UMPIRES,
    TEAMS,
    SEASONS,
    VENUES,
    MATCH_TYPES,
    STAGES,
)
DELIVERY_DIMENSIONS = (TEAMS, PLAYERS)
ALL_DIMENSIONS = (*MATCH_DIMENSIONS, PLAYERS)


def for_each_dimension(
    func: Callable[[Dimension, DataFrame], DataFrame],
    dimensions: Iterable[Dimension],
    matches: DataFrame,
    players: DataFrame | None = None,
) -> dict[TableSpec, DataFrame]:
    """Apply ``func`` concurrently to each dimension and its source table."""

    def apply(dimension: Dimension) -> tuple[TableSpec, DataFrame]:
        return dimension.spec, func(
            dimension, players if dimension is PLAYERS else matches
        )

    return dict(map_concurrently(matches.sparkSession, apply, dimensions))


def store_dimension(
    dimension: Dimension, source: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite a dimension table with the members of ``source`` and return the stored rows."""
    return warehouse.store(dimension.spec, lambda: dimension.build(source))


def extend_dimension(
    dimension: Dimension, source: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append new members from ``source`` with ids above the high-water mark, and return the updated table."""
    table = warehouse.table(dimension.spec)
    existing_df = table.read()
    if dimension is DATES:
        # The calendar must also cover any gap between the existing dates and the new matches.
        source = source.select("match_date").unionByName(
            existing_df.selectExpr("full_dt AS match_date")
        )
    new_members_df = dimension.members(source).join(
        existing_df, dimension.natural_key, "left_anti"
    )
    last_id = _get_id_high_water_mark(table)
    table.noting(last_id=last_id).append(
        dimension.number(new_members_df, start=last_id + 1),
        _segment_name(table.version() + 1),
    )
    return table.read()


def _get_id_high_water_mark(table: Table) -> int:
    return max(
        max_or_zero(table.read(), table.spec.key), table.notes().get("last_id", 0)
    )


def with_id_high_water_mark(table: Table) -> Table:
    """Return the table set to record its id high-water mark on write, so deleted members' ids are never reused."""
    return table.noting(last_id=_get_id_high_water_mark(table))


def delete_members(table: Table, members_df: DataFrame) -> None:
    """Delete the given members from a dimension table."""
    if not members_df.isEmpty():
        with_id_high_water_mark(table).delete(members_df.select(table.spec.key))


def read_added_members(table: Table, load_numbers: Iterable[int]) -> DataFrame:
    """Read the members appended by the given incremental loads. The n-th write to a table is load n."""
    return table.read(_segment_name(load_no) for load_no in load_numbers)


def _segment_name(load_no: int) -> str:
    return f"load-{load_no}"


def incomplete_venues(matches: DataFrame) -> DataFrame:
    """Count matches per (venue, city) pair excluded from the dimension because either value is null."""
    incomplete_df = matches.filter("venue IS NULL OR city IS NULL")
    return incomplete_df.groupBy("venue", "city").agg(F.count("*").alias("matches"))
