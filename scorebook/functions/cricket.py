"""Cricket scoring conventions shared by all jobs.

The grain of a delivery table is one row per ball, extra type and wicket, so a ball with two extra types and
two wickets has four rows. The predicates here select each ball, extra or wicket once to avoid double counting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.functions.text import to_day

# Sentinel value for "no winner", "no TV umpire" and "not a playoff".
NOT_APPLICABLE = "NA"

BALLS_PER_OVER = 6
T20_OVERS = 20

INNINGS_KEY = ("match_id", "innings_no")
OVER_KEY = (*INNINGS_KEY, "over_no")
BALL_KEY = (*OVER_KEY, "ball_no")
DELIVERY_KEY = (*BALL_KEY, "extra_no", "wicket_no")

PLAYER_ROLES = ("bowler", "batter", "non_striker")

# Dismissals that are credited to the bowler, and extras that are charged to the bowler.
BOWLER_WICKET_TYPES = (
    "bowled",
    "caught",
    "caught and bowled",
    "lbw",
    "stumped",
    "hit wicket",
)
BOWLER_EXTRA_TYPES = ("wides", "noballs")


def is_ball() -> Column:
    """Return a predicate that selects one row per ball."""
    return F.expr("extra_no = 1 AND wicket_no = 1")


def is_distinct_extra_row() -> Column:
    """Return a predicate that filters out repeats of an extra on a ball with multiple wickets."""
    return F.expr("wicket_no = 1")


def is_distinct_wicket_row() -> Column:
    """Return a predicate that filters out repeats of a wicket on a ball with multiple extra types."""
    return F.expr("extra_no = 1")


def is_wicket() -> Column:
    """Return a predicate that selects one row per dismissal of any type."""
    return is_distinct_wicket_row() & F.isnotnull("player_out")


def is_bowler_wicket() -> Column:
    """Return a predicate that selects one row per dismissal credited to the bowler."""
    return is_distinct_wicket_row() & F.col("player_out_kind").isin(
        *BOWLER_WICKET_TYPES
    )


def is_wide_or_no_ball() -> Column:
    """Return a predicate that selects one row per wide or no-ball."""
    return is_distinct_extra_row() & F.col("extra_type").isin(*BOWLER_EXTRA_TYPES)


def is_four() -> Column:
    """Check for four runs off the bat, or five with an overthrow."""
    return F.expr("runs BETWEEN 4 AND 5")


def is_six() -> Column:
    """Check for six or more runs off the bat."""
    return F.expr("runs >= 6")


def has_two_teams() -> Column:
    """Check whether the match has two distinct teams."""
    return F.expr("first_team <> second_team")


def is_match_team(column: str) -> Column:
    """Check whether ``column`` equals one of the match's two teams."""
    return F.expr(f"{column} IN (first_team, second_team)")


def parse_document_date() -> Column:
    """Parse the first date in a match document, ignoring any time component."""
    return to_day(F.substring(F.get("info.dates", 0), 1, 10))
