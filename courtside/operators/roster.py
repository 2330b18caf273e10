"""Trade handling and the gold publication rules.

A player who played for several teams in one season has one stint row per
team plus a marker row (team ``2TM``, ``3TM`` or ``4TM``) holding the sums of
those stints. Gold keeps the stints of current teams only, flags the players
who changed team, and drops the markers so that sums never double-count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.contracts import GOLD_PLAYER, GOLD_TEAM, names
from courtside.functions.codes import CURRENT_TEAMS, MARKERS


def filter_season(df: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    """Rows of the requested seasons; ``None`` keeps every season."""
    if seasons is None:
        return df
    return df.filter(F.col("season").isin([int(s) for s in seasons]))


def marker_rows(df: DataFrame, markers: Sequence[str] = MARKERS) -> DataFrame:
    """Rows whose team is exactly one of ``markers``."""
    return df.filter(F.col("team").isin(list(markers)))


def stint_rows(df: DataFrame, markers: Sequence[str] = MARKERS) -> DataFrame:
    """Rows that are not markers (NULL teams drop too), with ``team_count = 1``."""
    return df.filter(~F.col("team").isin(list(markers))).withColumn("team_count", F.lit(1))


def filter_valid_teams(df: DataFrame, teams: Sequence[str] = CURRENT_TEAMS) -> DataFrame:
    """Rows of the listed team codes, compared exactly (case and spaces matter)."""
    return df.filter(F.col("team").isin(list(teams)))


def lookup_rows(df: DataFrame, **equals: object) -> DataFrame:
    """Rows whose columns equal the given values, e.g. ``player_id='x'``."""
    cond = F.lit(True)
    for k, v in equals.items():
        cond = cond & (F.col(k) == F.lit(v))
    return df.filter(cond)


def traded_players(silver: DataFrame, markers: Sequence[str] = MARKERS) -> DataFrame:
    """Distinct ``(season, player_id)`` having a marker row."""
    return marker_rows(silver, markers).select("season", "player_id").distinct()


def marker_team_counts(silver: DataFrame, markers: Sequence[str] = MARKERS) -> DataFrame:
    """The number of teams written in each marker row: 3 for ``3TM``."""
    return marker_rows(silver, markers).select(
        "season",
        "player_id",
        "team",
        F.regexp_extract("team", r"(\d)", 1).try_cast("int").alias("team_count"),
    )


def flag_changed_team(silver: DataFrame, markers: Sequence[str] = MARKERS) -> DataFrame:
    """Add ``changed_team``: 1 on every row of a player-season that has a marker.

    The flag is per season and is computed before any team filter, so a stint
    whose sibling stints are dropped is still flagged. It is a window over
    ``(season, player_id)`` rather than a join to the traded-player list: one
    shuffle instead of two, and after de-duplication each window holds at most
    one row per team code of that player-season.
    """
    w = Window.partitionBy("season", "player_id")
    is_marker = F.col("team").isin(list(markers)).cast("int")
    return silver.withColumn("changed_team", F.coalesce(F.max(is_marker).over(w), F.lit(0)))


def gold_players(
    silver: DataFrame,
    seasons: Iterable[int] | None = None,
    markers: Sequence[str] = MARKERS,
    teams: Sequence[str] = CURRENT_TEAMS,
) -> DataFrame:
    """Typed stint rows of current teams, with the trade flag.

    ``team_count`` is always 1 on published rows; the number of teams of a
    traded player lives on its marker row (see :func:`marker_team_counts`).
    Codes outside ``teams`` (defunct, unknown, lower case or ``5TM``) are not
    published; their players' other stints keep their flags.
    """
    # Rows of other teams are neither published nor needed for the flag.
    df = filter_valid_teams(filter_season(silver, seasons), [*teams, *markers])
    df = flag_changed_team(df, markers)
    df = filter_valid_teams(df, teams).withColumn("team_count", F.lit(1))
    cols = []
    for n, t in GOLD_PLAYER:
        cols.append(F.col(n).cast(t).alias(n))
    return df.select(*cols)


def gold_teams(silver_teams: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Typed team rows of the requested seasons; every code is kept."""
    return filter_season(silver_teams, seasons).select(*names(GOLD_TEAM))


def distinct_teams(df: DataFrame) -> DataFrame:
    """The distinct team values."""
    return df.select("team").distinct()
