"""Clean the match table: label playoffs, fill missing TV umpires and standardise venue names."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.cricket import NOT_APPLICABLE
from scorebook.operators.ranking import top_n_per_group
from scorebook.operators.updates import update_from
from scorebook.schemas.inputs import VENUE_RULES
from scorebook.sources.literals import create_literal_df

# The playoff stages of a season in playing order, and the early seasons that had semi-finals instead.
FINAL = "Final"
PLAYOFF_STAGES = ("Qualifier_1", "Eliminator", "Qualifier_2", FINAL)
SEMI_FINAL_STAGES = ("SemiFinal_1", "SemiFinal_2", FINAL)
SEMI_FINAL_SEASONS = ("2007/08", "2009")

# Maps each kind of venue rule to (join columns, target column).
RULE_KINDS = {
    "venue_alias": (("venue",), "venue"),
    "city_alias": (("city",), "city"),
    "city_at_venue": (("venue", "city"), "city"),
    "city_of_venue": (("venue",), "city"),
}

# Default rules for well-known venues, for users without a rule table: (kind, venue, city, new value).
BUILT_IN_VENUE_RULES = (
    ("venue_alias", "M.Chinnaswamy Stadium", None, "M Chinnaswamy Stadium"),
    (
        "venue_alias",
        "Punjab Cricket Association IS Bindra Stadium",
        None,
        "Punjab Cricket Association Stadium",
    ),
    ("city_alias", None, "Bangalore", "Bengaluru"),
    ("city_at_venue", "Dr DY Patil Sports Academy", "Mumbai", "Navi Mumbai"),
    ("city_of_venue", "Dubai International Cricket Stadium", None, "Dubai"),
    ("city_of_venue", "Sharjah Cricket Stadium", None, "Sharjah"),
)


def built_in_venue_rules(spark: SparkSession) -> DataFrame:
    """Return the built-in venue rules as a DataFrame."""
    rules = (
        (rule_id, *rule) for rule_id, rule in enumerate(BUILT_IN_VENUE_RULES, start=1)
    )
    return create_literal_df(spark, VENUE_RULES.columns, rules)


def find_playoff_matches(
    matches: DataFrame, order: Sequence[Column | str] = ("match_number",)
) -> DataFrame:
    """Return only the playoff matches, with their stage in ``play_offs``.

    Source feeds number only league matches, so the stage is derived from a match's rank among the
    unnumbered matches of its competition and season, sorted by ``order``.
    """
    unnumbered = matches.filter("season_match_number IS NULL AND season IS NOT NULL")
    ranked = top_n_per_group(
        unnumbered, ["event_name", "season"], order, len(PLAYOFF_STAGES)
    )
    had_semi_finals = F.col("season").isin(*SEMI_FINAL_SEASONS)
    stages = F.when(had_semi_finals, F.lit(list(SEMI_FINAL_STAGES))).otherwise(
        F.lit(list(PLAYOFF_STAGES))
    )
    labelled = ranked.withColumn(
        "play_offs", F.try_element_at(stages, F.col("place").cast("int"))
    )
    return labelled.filter("play_offs IS NOT NULL").drop("place")


def label_playoffs(
    matches: DataFrame, order: Sequence[Column | str] = ("match_number",)
) -> DataFrame:
    """Add a ``play_offs`` column with each match's playoff stage, or ``NA`` if it has none."""
    stages = find_playoff_matches(matches, order).select("match_number", "play_offs")
    return matches.join(stages, "match_number", "left").fillna(
        {"play_offs": NOT_APPLICABLE}
    )


def _rule_join_key(kind: str) -> Column:
    """Build the join key between rows and rules of this kind. The key is null if any of its columns is null."""
    key_columns, _ = RULE_KINDS[kind]
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
    return F.when(F.expr(all_not_null), F.array(F.lit(kind), *key_columns))


def resolve_rule_conflicts(rules: DataFrame) -> DataFrame:
    """Return one ``new_value`` per ``rule_key``, taken from the rule with the lowest id.

    All rule kinds share one key column, so Spark computes this table once for all cleaning steps.
    """
    key = F.coalesce(
        *(
            F.when(F.col("rule_kind") == kind, _rule_join_key(kind))
            for kind in RULE_KINDS
        )
    )
    return rules.groupBy(key.alias("rule_key")).agg(
        F.min_by("new_value", "rule_id").alias("new_value")
    )


def apply_rules(rows: DataFrame, winners: DataFrame, kind: str) -> DataFrame:
    """Apply the rules of one kind from ``winners``, the output of :func:`resolve_rule_conflicts`."""
    _, target_column = RULE_KINDS[kind]
    keyed = rows.withColumn("rule_key", _rule_join_key(kind))
    return update_from(
        keyed, winners, {"rule_key": "rule_key"}, target_column, "new_value"
    ).drop("rule_key")


class Repair(NamedTuple):
    """A cleaning step that updates ``columns``, given the rows and the output of :func:`resolve_rule_conflicts`."""

    columns: tuple[str, ...]
    apply: Callable[[DataFrame, DataFrame], DataFrame]


def _make_sql_repair(**expressions: str) -> Repair:
    return Repair(
        tuple(expressions),
        lambda rows, _: rows.withColumns(
            {name: F.expr(sql) for name, sql in expressions.items()}
        ),
    )


def _make_rule_repair(kind: str) -> Repair:
    _, target_column = RULE_KINDS[kind]
    return Repair((target_column,), partial(apply_rules, kind=kind))


# Order matters: alias rules run after the venue is truncated at its first comma but before whitespace
# is trimmed, while city_at_venue and city_of_venue rules match on trimmed, standardised names.
VENUE_REPAIRS = (
    _make_sql_repair(venue="substring_index(venue, ',', 1)"),
    _make_rule_repair("venue_alias"),
    _make_rule_repair("city_alias"),
    _make_sql_repair(venue="trim(venue)", city="trim(city)"),
    _make_rule_repair("city_at_venue"),
    _make_rule_repair("city_of_venue"),
)

# All steps that transform uncleaned match headers into prepared matches.
REPAIRS = (
    Repair(("play_offs",), lambda rows, _: label_playoffs(rows.drop("play_offs"))),
    _make_sql_repair(tv_umpire=f"coalesce(tv_umpire, '{NOT_APPLICABLE}')"),
    *VENUE_REPAIRS,
)


def clean_venues(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Standardise the ``venue`` and ``city`` columns by applying ``VENUE_REPAIRS`` in order."""
    resolved_rules = resolve_rule_conflicts(rules)
    for repair in VENUE_REPAIRS:
        rows = repair.apply(rows, resolved_rules)
    return rows


def clean_matches(matches: DataFrame, venue_rules: DataFrame) -> DataFrame:
    """Fill missing TV umpires with ``NA`` and standardise venue and city."""
    return clean_venues(matches.fillna({"tv_umpire": NOT_APPLICABLE}), venue_rules)


def prepare_matches(matches: DataFrame, venue_rules: DataFrame) -> DataFrame:
    """Label playoffs and clean the matches for use in the star schema."""
    return clean_matches(label_playoffs(matches), venue_rules)
