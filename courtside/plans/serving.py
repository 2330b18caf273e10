"""SQL over the published gold tables, as dashboards and analysts use it.

:func:`open_gold` makes the tables visible as ``gold_players`` and ``gold_teams`` and adds the dashboards'
questions as table functions, so they can be asked, filtered and joined like tables::

    SELECT * FROM top_scorers(2016, 10)
    SELECT * FROM three_point_leaders(10)
    SELECT * FROM team_points_trend(10) WHERE abbreviation = 'BOS'
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.sources import lake

TOP_SCORERS = """
CREATE OR REPLACE TEMPORARY FUNCTION top_scorers(since INT DEFAULT 2016, places INT DEFAULT 10)
RETURNS TABLE(rank INT, player_id STRING, player STRING, total_pts DOUBLE)
RETURN SELECT rank, player_id, player, total_pts FROM (
  SELECT row_number() OVER (ORDER BY total_pts DESC, player_id) AS rank, player_id, player, total_pts FROM (
    SELECT player_id, max_by(trim(player), season) AS player, sum(pts) AS total_pts
    FROM gold_players WHERE season >= top_scorers.since GROUP BY player_id
  ) WHERE total_pts IS NOT NULL
) WHERE rank <= top_scorers.places
"""

THREE_POINT_LEADERS = """
CREATE OR REPLACE TEMPORARY FUNCTION three_point_leaders(places INT DEFAULT 10, least_attempts DOUBLE DEFAULT 1)
RETURNS TABLE(rank INT, player_id STRING, x3p DOUBLE, x3pa DOUBLE, x3p_pct DOUBLE)
RETURN SELECT rank, player_id, x3p, x3pa, x3p_pct FROM (
  SELECT row_number() OVER (ORDER BY x3p / x3pa DESC NULLS LAST, x3pa DESC, player_id) AS rank, player_id, x3p, x3pa, x3p / x3pa AS x3p_pct
  FROM (SELECT player_id, sum(x3p) AS x3p, sum(x3pa) AS x3pa FROM gold_players GROUP BY player_id)
  WHERE x3pa >= three_point_leaders.least_attempts AND x3pa > 0
) WHERE rank <= three_point_leaders.places
"""

TEAM_POINTS_TREND = """
CREATE OR REPLACE TEMPORARY FUNCTION team_points_trend(seasons INT DEFAULT 10)
RETURNS TABLE(abbreviation STRING, season INT, pts_per_game DOUBLE)
RETURN SELECT abbreviation, season, pts_per_game FROM (
  SELECT abbreviation, season, pts_per_game, dense_rank() OVER (ORDER BY season DESC) AS age FROM gold_teams
) WHERE age <= team_points_trend.seasons
"""


def open_gold(spark: SparkSession, gold_player_root: str, gold_team_root: str) -> None:
    """Make the published tables and the dashboard functions visible to SQL in this session."""
    lake.read_gold_players(spark, gold_player_root).createOrReplaceTempView("gold_players")
    lake.read_gold_teams(spark, gold_team_root).createOrReplaceTempView("gold_teams")
    for function in (TOP_SCORERS, THREE_POINT_LEADERS, TEAM_POINTS_TREND):
        spark.sql(function)


def query_gold(
    spark: SparkSession, gold_player_root: str, gold_team_root: str, sql: str, args: dict | None = None
) -> DataFrame:
    """Run SQL over the published gold tables (see :func:`open_gold`).

    Filters on ``season`` and ``team`` prune partition folders. ``args``
    binds named parameters (``:name``) so values never need quoting.
    """
    open_gold(spark, gold_player_root, gold_team_root)
    return spark.sql(sql, args=args or {})
