"""Team reports over the gold team table (every season, newest load)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import teams
from courtside.plans.layers import gold_team_rows
from courtside.plans.sql_common import gold_teams_sql_with, ratio_sql

TEAMS_WITH = gold_teams_sql_with()


def team_points_trend_last_ten(spark: SparkSession, raw_dir: str, n: int = 10) -> DataFrame:
    """Points per game of every team over the last ``n`` seasons present."""
    return teams.team_scoring_trend(gold_team_rows(spark, raw_dir), n)


TEAM_POINTS_TREND_LAST_TEN_SQL = TEAMS_WITH + """
SELECT abbreviation, season, pts_per_game FROM gold_teams
WHERE season IN (SELECT DISTINCT season FROM gold_teams ORDER BY season DESC LIMIT 10)
"""


def team_ratings_by_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Win percentage and games-weighted ratings per team, per season and overall."""
    return teams.team_ratings(gold_team_rows(spark, raw_dir))


def _ratings_sql() -> str:
    def agg(scope: str, group: str) -> str:
        ok_o = "o_rtg IS NOT NULL AND w + l IS NOT NULL"
        ok_d = "d_rtg IS NOT NULL AND w + l IS NOT NULL"
        return f"""SELECT abbreviation, {scope} AS scope, CAST(sum(w) AS BIGINT) AS w, CAST(sum(l) AS BIGINT) AS l,
    sum(CASE WHEN {ok_o} THEN o_rtg * (w + l) END) AS o_num, sum(CASE WHEN {ok_o} THEN w + l END) AS o_den,
    sum(CASE WHEN {ok_d} THEN d_rtg * (w + l) END) AS d_num, sum(CASE WHEN {ok_d} THEN w + l END) AS d_den
  FROM gold_teams GROUP BY {group}"""

    return TEAMS_WITH + f"""
, a AS (
  {agg('CAST(season AS VARCHAR)', 'abbreviation, season')}
  UNION ALL
  {agg("'all'", 'abbreviation')}
)
SELECT abbreviation, scope, w, l, {ratio_sql('w', 'w + l')} AS win_pct, {ratio_sql('o_num', 'o_den')} AS o_rtg,
       {ratio_sql('d_num', 'd_den')} AS d_rtg, {ratio_sql('o_num', 'o_den')} - {ratio_sql('d_num', 'd_den')} AS n_rtg
FROM a
"""


TEAM_RATINGS_BY_SEASON_SQL = _ratings_sql()


def playoff_season_streaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs of consecutive winning or losing seasons per franchise code."""
    return teams.season_streaks(gold_team_rows(spark, raw_dir))


PLAYOFF_SEASON_STREAKS_SQL = TEAMS_WITH + """
, o AS (
  SELECT abbreviation, season, CASE WHEN w > l THEN 'W' ELSE 'L' END AS outcome FROM gold_teams
  WHERE w IS NOT NULL AND l IS NOT NULL
), i AS (
  SELECT *, season - row_number() OVER (PARTITION BY abbreviation, outcome ORDER BY season) AS island FROM o
), r AS (
  SELECT abbreviation, outcome, min(season) AS first_season, max(season) AS last_season,
         CAST(count(*) AS INTEGER) AS length
  FROM i GROUP BY abbreviation, outcome, island
)
SELECT abbreviation, CAST(row_number() OVER (PARTITION BY abbreviation ORDER BY first_season) AS INTEGER) AS streak_no,
       outcome, first_season, last_season, length
FROM r
"""


def team_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Teams ranked by winning percentage within each season."""
    return teams.team_standings(gold_team_rows(spark, raw_dir))


TEAM_STANDINGS_SQL = TEAMS_WITH + f"""
, s AS (SELECT *, {ratio_sql('w', 'w + l')} AS win_pct FROM gold_teams WHERE w IS NOT NULL AND l IS NOT NULL)
SELECT season, abbreviation, w, l, win_pct,
       CAST(row_number() OVER (PARTITION BY season ORDER BY win_pct DESC NULLS LAST, w DESC, abbreviation) AS INTEGER) AS rank,
       playoffs
FROM s
"""


def league_pace_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """League pace, scoring and offensive rating per season, weighted by games."""
    return teams.league_pace_trend(gold_team_rows(spark, raw_dir))


def _weighted_sql(c: str) -> str:
    ok = f"{c} IS NOT NULL AND g IS NOT NULL"
    return ratio_sql(f"sum(CASE WHEN {ok} THEN {c} * g END)", f"sum(CASE WHEN {ok} THEN g END)")


LEAGUE_PACE_TREND_SQL = TEAMS_WITH + f"""
SELECT season, count(*) AS teams, {_weighted_sql('pace')} AS pace, {_weighted_sql('pts_per_game')} AS pts_per_game,
       {_weighted_sql('o_rtg')} AS o_rtg
FROM gold_teams GROUP BY season
"""
