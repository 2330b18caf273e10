"""Player reports over the gold player table (every season, newest load).

Each report is a function of ``(spark, raw_dir)`` that builds gold from the raw
player totals and applies one operator. Next to each function is a reference
SQL statement for DuckDB over the raw tables that states the same result
independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import network, players, similar_players
from courtside.plans.layers import gold_player_rows
from courtside.plans.sql_common import gold_players_sql_with, ratio_sql

GOLD_WITH = gold_players_sql_with()


def top_scorers_since_2016(spark: SparkSession, raw_dir: str, since: int = 2016, k: int = 10) -> DataFrame:
    """Leaderboard: the ``k`` players with the most points since ``since``."""
    return players.top_scorers(gold_player_rows(spark, raw_dir), since, k)


TOP_SCORERS_SINCE_2016_SQL = GOLD_WITH + """
, totals AS (
  SELECT player_id, sum(pts) AS total_pts, arg_max(trim(player), season) AS player
  FROM gold_players WHERE season >= 2016 GROUP BY player_id HAVING sum(pts) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY total_pts DESC, player_id) AS INTEGER) AS rank, player_id, player, total_pts
FROM totals ORDER BY total_pts DESC, player_id LIMIT 10
"""


def top_three_point_percentage(spark: SparkSession, raw_dir: str, k: int = 10, min_attempts: float = 1) -> DataFrame:
    """The ``k`` best career three-point percentages among players with attempts."""
    return players.top_three_point(gold_player_rows(spark, raw_dir), k, min_attempts)


TOP_THREE_POINT_PERCENTAGE_SQL = GOLD_WITH + f"""
, s AS (
  SELECT player_id, sum(x3p) AS x3p, sum(x3pa) AS x3pa FROM gold_players GROUP BY player_id HAVING sum(x3pa) >= 1
), p AS (SELECT *, {ratio_sql('x3p', 'x3pa')} AS x3p_pct FROM s)
SELECT CAST(row_number() OVER (ORDER BY x3p_pct DESC NULLS LAST, x3pa DESC, player_id) AS INTEGER) AS rank,
       player_id, x3p, x3pa, x3p_pct
FROM p ORDER BY x3p_pct DESC NULLS LAST, x3pa DESC, player_id LIMIT 10
"""


def compare_top_scorers(
    spark: SparkSession,
    raw_dir: str,
    n: int = 3,
    ids: list[str] | None = None,
    seasons: list[int] | None = None,
    teams: list[str] | None = None,
) -> DataFrame:
    """Side-by-side season lines of chosen players, optionally of some seasons and teams.

    Without ``ids`` the players are the ``n`` leading scorers since 2016.
    """
    gold = gold_player_rows(spark, raw_dir)
    chosen = players.top_scorers(gold, 2016, n).select("player_id") if ids is None else ids
    return players.compare_players(gold, chosen, seasons, teams)


COMPARE_TOP_SCORERS_SQL = GOLD_WITH + f"""
, leaders AS (
  SELECT player_id FROM gold_players WHERE season >= 2016 GROUP BY player_id HAVING sum(pts) IS NOT NULL
  ORDER BY sum(pts) DESC, player_id LIMIT 3
), s AS (
  SELECT player_id, season, count(*) AS n_teams, sum(g) AS g, sum(pts) AS pts, sum(trb) AS trb, sum(ast) AS ast,
         sum(fg) AS fg, sum(fga) AS fga, sum(x3p) AS x3p, sum(x3pa) AS x3pa, sum(ft) AS ft, sum(fta) AS fta
  FROM gold_players WHERE player_id IN (SELECT player_id FROM leaders) GROUP BY player_id, season
)
SELECT player_id, season, CAST(n_teams AS INTEGER) AS n_teams, CAST(g AS BIGINT) AS g,
       {ratio_sql('pts', 'g')} AS pts_pg, {ratio_sql('trb', 'g')} AS trb_pg, {ratio_sql('ast', 'g')} AS ast_pg,
       {ratio_sql('fg', 'fga')} AS fg_pct, {ratio_sql('x3p', 'x3pa')} AS x3p_pct, {ratio_sql('ft', 'fta')} AS ft_pct
FROM s
"""


def player_season_averages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-game averages per player and season, stints merged."""
    return players.player_season_averages(gold_player_rows(spark, raw_dir))


PLAYER_SEASON_AVERAGES_SQL = GOLD_WITH + f"""
, s AS (
  SELECT player_id, season, count(*) AS n_teams, sum(g) AS g, sum(pts) AS pts, sum(trb) AS trb, sum(ast) AS ast,
         sum(stl) AS stl, sum(blk) AS blk, sum(tov) AS tov, sum(mp) AS mp
  FROM gold_players GROUP BY player_id, season
)
SELECT player_id, season, CAST(n_teams AS INTEGER) AS n_teams, CAST(g AS BIGINT) AS g,
  {ratio_sql('pts', 'g')} AS pts_pg, {ratio_sql('trb', 'g')} AS trb_pg, {ratio_sql('ast', 'g')} AS ast_pg,
  {ratio_sql('stl', 'g')} AS stl_pg, {ratio_sql('blk', 'g')} AS blk_pg, {ratio_sql('tov', 'g')} AS tov_pg,
  {ratio_sql('mp', 'g')} AS mp_pg
FROM s
"""


def player_career_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Career totals and averages per player."""
    return players.player_career_stats(gold_player_rows(spark, raw_dir))


PLAYER_CAREER_STATS_SQL = GOLD_WITH + f"""
, s AS (
  SELECT player_id, CAST(count(DISTINCT season) AS INTEGER) AS seasons, min(season) AS first_season,
         max(season) AS last_season, CAST(sum(g) AS BIGINT) AS g, sum(pts) AS pts, sum(trb) AS trb, sum(ast) AS ast
  FROM gold_players GROUP BY player_id
)
SELECT *, {ratio_sql('pts', 'g')} AS pts_pg, {ratio_sql('pts', 'seasons')} AS pts_per_season FROM s
"""


def shooting_percentages_by_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shooting percentages per player and season as ratios of sums."""
    return players.shooting_percentages(gold_player_rows(spark, raw_dir), ["player_id", "season"])


def _shooting_sql(by: str) -> str:
    return GOLD_WITH + f"""
, s AS (
  SELECT {by}, sum(fg) AS fg, sum(fga) AS fga, sum(x2p) AS x2p, sum(x2pa) AS x2pa, sum(x3p) AS x3p,
         sum(x3pa) AS x3pa, sum(ft) AS ft, sum(fta) AS fta
  FROM gold_players GROUP BY {by}
)
SELECT {by}, fga, x3pa, fta, {ratio_sql('fg', 'fga')} AS fg_pct, {ratio_sql('x2p', 'x2pa')} AS x2p_pct,
       {ratio_sql('x3p', 'x3pa')} AS x3p_pct, {ratio_sql('ft', 'fta')} AS ft_pct,
       {ratio_sql('fg + 0.5 * x3p', 'fga')} AS e_fg_pct
FROM s
"""


SHOOTING_PERCENTAGES_BY_SEASON_SQL = _shooting_sql("player_id, season")


def shooting_percentages_career(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Career shooting percentages per player as ratios of career sums."""
    return players.shooting_percentages(gold_player_rows(spark, raw_dir), ["player_id"])


SHOOTING_PERCENTAGES_CAREER_SQL = _shooting_sql("player_id")


def preview_rows(spark: SparkSession, raw_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` gold rows by season, team and player."""
    return players.preview(gold_player_rows(spark, raw_dir), ("season", "team", "player_id"), n)


PREVIEW_ROWS_SQL = GOLD_WITH + """
SELECT * FROM gold_players ORDER BY season, team, player_id LIMIT 20
"""


def player_team_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each team a player played for, with first and last season."""
    return players.player_team_history(gold_player_rows(spark, raw_dir))


PLAYER_TEAM_HISTORY_SQL = GOLD_WITH + """
, s AS (
  SELECT player_id, team, min(season) AS first_season, max(season) AS last_season,
         CAST(count(DISTINCT season) AS INTEGER) AS seasons, CAST(sum(g) AS BIGINT) AS g
  FROM gold_players GROUP BY player_id, team
)
SELECT *, CAST(row_number() OVER (PARTITION BY player_id ORDER BY first_season, team) AS INTEGER) AS stop_no FROM s
"""


def season_stat_leaders(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` per season in points, rebounds, assists, steals and blocks."""
    return players.season_stat_leaders(gold_player_rows(spark, raw_dir), k)


SEASON_STAT_LEADERS_SQL = GOLD_WITH + """
, t AS (
  SELECT season, player_id, sum(pts) AS pts, sum(trb) AS trb, sum(ast) AS ast, sum(stl) AS stl, sum(blk) AS blk
  FROM gold_players GROUP BY season, player_id
), l AS (
  SELECT season, player_id, 'pts' AS stat, pts AS value FROM t
  UNION ALL SELECT season, player_id, 'trb', trb FROM t
  UNION ALL SELECT season, player_id, 'ast', ast FROM t
  UNION ALL SELECT season, player_id, 'stl', stl FROM t
  UNION ALL SELECT season, player_id, 'blk', blk FROM t
), r AS (
  SELECT *, row_number() OVER (PARTITION BY season, stat ORDER BY value DESC, player_id) AS rank
  FROM l WHERE value IS NOT NULL
)
SELECT season, stat, CAST(rank AS INTEGER) AS rank, player_id, value FROM r WHERE rank <= 10
"""


def player_year_over_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Change in points per game from one season to the next."""
    return players.player_year_over_year(gold_player_rows(spark, raw_dir))


PLAYER_SEASONS_CTE = f"""
, ps AS (
  SELECT player_id, season, sum(g) AS g, sum(pts) AS pts, {ratio_sql('sum(pts)', 'sum(g)')} AS pts_pg
  FROM gold_players GROUP BY player_id, season
)"""

PLAYER_YEAR_OVER_YEAR_SQL = GOLD_WITH + PLAYER_SEASONS_CTE + """
SELECT c.player_id, c.season, c.pts_pg, p.pts_pg AS prev_pts_pg, c.pts_pg - p.pts_pg AS change
FROM ps c JOIN ps p ON c.player_id = p.player_id AND p.season = c.season - 1
"""


def career_points_milestones(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The season each player's career points first reached 5,000, 10,000 and 20,000."""
    return players.career_points_milestones(gold_player_rows(spark, raw_dir))


CAREER_POINTS_MILESTONES_SQL = GOLD_WITH + PLAYER_SEASONS_CTE + """
, cum AS (
  SELECT player_id, season,
         sum(coalesce(pts, 0)) OVER (PARTITION BY player_id ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pts
  FROM ps
), m AS (SELECT unnest([5000, 10000, 20000]) AS milestone)
SELECT player_id, CAST(milestone AS INTEGER) AS milestone, min(season) AS season,
       arg_min(cumulative_pts, season) AS cumulative_pts
FROM cum JOIN m ON cumulative_pts >= milestone GROUP BY player_id, milestone
"""


def roster_continuity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each team-season's players who were on that team the season before."""
    return players.roster_continuity(gold_player_rows(spark, raw_dir))


ROSTER_CONTINUITY_SQL = GOLD_WITH + f"""
, pairs AS (SELECT DISTINCT team, season, player_id FROM gold_players)
, s AS (
  SELECT c.team, c.season, count(*) AS players, count(p.player_id) AS n_returning
  FROM pairs c LEFT JOIN pairs p ON p.team = c.team AND p.player_id = c.player_id AND p.season = c.season - 1
  GROUP BY c.team, c.season
)
SELECT team, season, players, n_returning AS "returning", {ratio_sql('n_returning', 'players')} AS share FROM s
"""


def league_era_averages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """League-wide scoring and shooting per season."""
    return players.league_era_averages(gold_player_rows(spark, raw_dir))


LEAGUE_ERA_AVERAGES_SQL = GOLD_WITH + f"""
, s AS (
  SELECT season, count(DISTINCT player_id) AS players,
    sum(CASE WHEN pts IS NOT NULL AND mp IS NOT NULL THEN pts END) AS a_pts,
    sum(CASE WHEN pts IS NOT NULL AND mp IS NOT NULL THEN mp END) AS a_mp,
    sum(CASE WHEN x3pa IS NOT NULL AND fga IS NOT NULL THEN x3pa END) AS b_x3pa,
    sum(CASE WHEN x3pa IS NOT NULL AND fga IS NOT NULL THEN fga END) AS b_fga,
    sum(fg) AS fg, sum(fga) AS fga, sum(ft) AS ft, sum(fta) AS fta
  FROM gold_players GROUP BY season
)
SELECT season, players, {ratio_sql('36 * a_pts', 'a_mp')} AS pts_per_36, {ratio_sql('b_x3pa', 'b_fga')} AS x3pa_rate,
       {ratio_sql('fg', 'fga')} AS fg_pct, {ratio_sql('ft', 'fta')} AS ft_pct
FROM s
"""


def age_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scoring by whole age across all seasons."""
    return players.age_curve(gold_player_rows(spark, raw_dir))


AGE_CURVE_SQL = GOLD_WITH + f"""
, s AS (
  SELECT CAST(floor(age) AS INTEGER) AS age, count(DISTINCT (player_id, season)) AS player_seasons,
         CAST(sum(g) AS BIGINT) AS g, sum(pts) AS pts
  FROM gold_players WHERE age IS NOT NULL GROUP BY 1
)
SELECT age, player_seasons, g, {ratio_sql('pts', 'g')} AS pts_pg FROM s
"""


def position_scoring_shares(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each season's points by listed position."""
    return players.position_scoring_shares(gold_player_rows(spark, raw_dir))


POSITION_SCORING_SHARES_SQL = GOLD_WITH + f"""
, p AS (
  SELECT season, coalesce(nullif(split_part(upper(trim(pos)), '-', 1), ''), 'UNK') AS position, pts FROM gold_players
), s AS (SELECT season, position, sum(pts) AS pts FROM p GROUP BY season, position)
SELECT season, position, pts, {ratio_sql('pts', 'sum(pts) OVER (PARTITION BY season)')} AS share FROM s
"""


def debut_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cohorts by debut season: size, span, and survival five seasons on."""
    return players.debut_cohorts(gold_player_rows(spark, raw_dir))


DEBUT_COHORTS_SQL = GOLD_WITH + """
, pl AS (SELECT player_id, min(season) AS debut, max(season) AS last FROM gold_players GROUP BY player_id)
SELECT debut, count(*) AS players, avg(last - debut + 1) AS avg_span,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM gold_players g WHERE g.player_id = pl.player_id AND g.season = pl.debut + 5)) AS still_active_5
FROM pl GROUP BY debut
"""


def gold_partition_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, players and traded players per gold ``(season, team)`` partition."""
    return players.gold_partition_inventory(gold_player_rows(spark, raw_dir))


GOLD_PARTITION_INVENTORY_SQL = GOLD_WITH + """
SELECT season, team, count(*) AS n_rows, count(DISTINCT player_id) AS n_players,
       count(*) FILTER (WHERE changed_team = 1) AS n_changed
FROM gold_players GROUP BY season, team
"""


def approx_points_quantiles_by_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of season points per player."""
    return players.approx_points_quantiles(gold_player_rows(spark, raw_dir))


def teammate_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Connected networks of teammates, labelled by their smallest player id."""
    return network.teammate_components(gold_player_rows(spark, raw_dir))


def player_similarity(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """For every player-season, the ``k`` players of that season with the most similar profile per 36 minutes."""
    return similar_players.similar_players(gold_player_rows(spark, raw_dir), k)


def true_shooting_by_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    """True shooting percentage per player and season, stints merged."""
    return players.true_shooting(gold_player_rows(spark, raw_dir))


TRUE_SHOOTING_BY_SEASON_SQL = GOLD_WITH + f"""
, s AS (SELECT player_id, season, sum(pts) AS pts, sum(fga) AS fga, sum(fta) AS fta FROM gold_players GROUP BY player_id, season)
SELECT player_id, season, pts, fga, fta, {ratio_sql('pts', '2.0 * (fga + 0.44 * fta)')} AS ts_pct FROM s
"""
