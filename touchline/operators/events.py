"""Column predicates and values over raw event records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def type_name() -> Column:
    return F.col("type.name")


def team_id() -> Column:
    return F.col("team.id")


def player_id() -> Column:
    return F.col("player.id")


def is_type(name: str) -> Column:
    return F.coalesce(type_name() == F.lit(name), F.lit(False))


def is_pass() -> Column:
    return is_type("Pass")


def is_shot() -> Column:
    return is_type("Shot")


def is_completed_pass() -> Column:
    """A pass with no outcome recorded is a completed pass."""
    return is_pass() & F.col("pass.outcome").isNull()


def is_shot_goal() -> Column:
    return F.coalesce(F.col("shot.outcome.name") == F.lit("Goal"), F.lit(False))


def is_own_goal_for() -> Column:
    return is_type("Own Goal For")


def is_goal() -> Column:
    """A goal credited to the event's team: a scoring shot or an own goal in its favour."""
    return is_shot_goal() | is_own_goal_for()


def is_card() -> Column:
    return F.col("foul_committed.card").isNotNull() | F.col("bad_behaviour.card").isNotNull()


def card_name() -> Column:
    return F.coalesce(F.col("foul_committed.card.name"), F.col("bad_behaviour.card.name"))


def xg() -> Column:
    """Expected goals of a shot as supplied by the data provider."""
    return F.col("shot.provider_xg")


def location_xy(location: Column) -> tuple[Column, Column]:
    """The two coordinates; NULL where the location lacks one."""
    return F.get(location, 0), F.get(location, 1)


def on_pitch(location: Column) -> Column:
    """Two-element location inside the 120 by 80 pitch, bounds included."""
    x, y = location_xy(location)
    return ((F.size(location) == 2) & x.between(0, 120) & y.between(0, 80))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))
