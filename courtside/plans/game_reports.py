"""Reports over the game log (one row per team per game)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import games
from courtside.plans.layers import current_game_sides, gold_team_rows, scored_game_sides
from courtside.plans.sql_common import SIDES_WITH, ratio_sql, silver_teams_cte
from courtside.sources import lake


def dedupe_team_games(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The current row of every team side of every game."""
    return current_game_sides(spark, raw_dir)


DEDUPE_TEAM_GAMES_SQL = SIDES_WITH + """
SELECT * FROM current_sides
"""


def team_ratings_from_games(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Record and per-100-possession ratings from the game log."""
    return games.ratings_from_games(scored_game_sides(spark, raw_dir))


TEAM_RATINGS_FROM_GAMES_SQL = SIDES_WITH + f"""
, a AS (
  SELECT season, abbreviation, count(*) AS games, count(*) FILTER (WHERE pts > opp_pts) AS wins,
         count(*) FILTER (WHERE NOT pts > opp_pts) AS losses,
         sum(CASE WHEN poss IS NOT NULL THEN pts END) AS p, sum(CASE WHEN poss IS NOT NULL THEN opp_pts END) AS o,
         sum(poss) AS poss
  FROM sides GROUP BY season, abbreviation
)
SELECT season, abbreviation, games, wins, losses, {ratio_sql('wins', 'games')} AS win_pct,
       {ratio_sql('100 * p', 'poss')} AS o_rtg, {ratio_sql('100 * o', 'poss')} AS d_rtg,
       {ratio_sql('100 * p', 'poss')} - {ratio_sql('100 * o', 'poss')} AS n_rtg
FROM a
"""


def win_loss_streaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs of consecutive wins or losses per team and season."""
    return games.streaks(scored_game_sides(spark, raw_dir))


STREAKS_CTE = """
, o AS (
  SELECT abbreviation, season, game_date, game_id, CASE WHEN pts > opp_pts THEN 'W' ELSE 'L' END AS outcome FROM sides
), f AS (
  SELECT *, CASE WHEN lag(outcome) OVER w IS DISTINCT FROM outcome THEN 1 ELSE 0 END AS start
  FROM o WINDOW w AS (PARTITION BY abbreviation, season ORDER BY game_date, game_id)
), n AS (
  SELECT *, sum(start) OVER (PARTITION BY abbreviation, season ORDER BY game_date, game_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak_no FROM f
), streaks AS (
  SELECT abbreviation, season, CAST(streak_no AS INTEGER) AS streak_no, min(outcome) AS outcome,
         min(game_date) AS start_date, max(game_date) AS end_date, CAST(count(*) AS INTEGER) AS length
  FROM n GROUP BY abbreviation, season, streak_no
)"""

WIN_LOSS_STREAKS_SQL = SIDES_WITH + STREAKS_CTE + """
SELECT * FROM streaks
"""


def longest_streak_per_team_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Longest winning and losing run of every team in every season."""
    return games.longest_streaks(games.streaks(scored_game_sides(spark, raw_dir)))


LONGEST_STREAK_PER_TEAM_SEASON_SQL = SIDES_WITH + STREAKS_CTE + """
SELECT abbreviation, season, CAST(sum(length) AS INTEGER) AS games,
       coalesce(max(length) FILTER (WHERE outcome = 'W'), 0) AS longest_win,
       coalesce(max(length) FILTER (WHERE outcome = 'L'), 0) AS longest_loss
FROM streaks GROUP BY abbreviation, season
"""


def home_away_splits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Home and away record and scoring per team and season."""
    return games.home_away_splits(scored_game_sides(spark, raw_dir))


HOME_AWAY_SPLITS_SQL = SIDES_WITH + """
SELECT season, abbreviation, is_home, count(*) AS games, count(*) FILTER (WHERE pts > opp_pts) AS wins,
       avg(pts) AS avg_pts, avg(opp_pts) AS avg_opp_pts, avg(pts - opp_pts) AS avg_margin
FROM sides GROUP BY season, abbreviation, is_home
"""


def rolling_point_margin(spark: SparkSession, raw_dir: str, window: int = 10) -> DataFrame:
    """Ten-game rolling mean margin for every team game, within each season."""
    return games.rolling_margin(scored_game_sides(spark, raw_dir), window)


ROLLING_POINT_MARGIN_SQL = SIDES_WITH + """
SELECT abbreviation, season, game_id, game_date,
       CAST(row_number() OVER w AS INTEGER) AS game_no, CAST(pts - opp_pts AS INTEGER) AS margin,
       avg(pts - opp_pts) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rolling_margin
FROM sides WINDOW w AS (PARTITION BY abbreviation, season ORDER BY game_date, game_id)
"""


def team_rolling_form(spark: SparkSession, raw_dir: str, window: int = 10) -> DataFrame:
    """Ten-game rolling win percentage of every team, beside its season rating in the gold team table."""
    return games.rolling_form(scored_game_sides(spark, raw_dir), gold_team_rows(spark, raw_dir), window)


TEAM_ROLLING_FORM_SQL = SIDES_WITH + ", " + silver_teams_cte() + """
SELECT season, abbreviation, game_id, is_home, game_date, CAST(row_number() OVER w AS INTEGER) AS game_no, pts > opp_pts AS won,
       CAST(count(*) OVER last_ten AS INTEGER) AS form_games, avg(CAST(pts > opp_pts AS INTEGER)) OVER last_ten AS form_win_pct, n_rtg
FROM sides LEFT JOIN (SELECT season, abbreviation, n_rtg FROM gold_teams) USING (season, abbreviation)
WINDOW w AS (PARTITION BY season, abbreviation ORDER BY game_date, game_id, is_home),
       last_ten AS (PARTITION BY season, abbreviation ORDER BY game_date, game_id, is_home ROWS 9 PRECEDING)
"""


def head_to_head_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Record of every team against every opponent, per season."""
    return games.head_to_head(scored_game_sides(spark, raw_dir))


HEAD_TO_HEAD_RECORDS_SQL = SIDES_WITH + """
SELECT season, abbreviation, opp_abbreviation, count(*) AS games, count(*) FILTER (WHERE pts > opp_pts) AS wins,
       count(*) FILTER (WHERE NOT pts > opp_pts) AS losses, CAST(sum(pts) AS BIGINT) AS points_for,
       CAST(sum(opp_pts) AS BIGINT) AS points_against
FROM sides GROUP BY season, abbreviation, opp_abbreviation
"""


def back_to_back_games(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Results in the second game of back-to-back days versus other games."""
    return games.back_to_back(scored_game_sides(spark, raw_dir))


BACK_TO_BACK_GAMES_SQL = SIDES_WITH + f"""
, f AS (
  SELECT season, abbreviation, pts > opp_pts AS won,
         coalesce(game_date - lag(game_date) OVER (PARTITION BY abbreviation, season ORDER BY game_date, game_id) = 1, false) AS b2b
  FROM sides
), a AS (
  SELECT season, abbreviation, count(*) FILTER (WHERE b2b) AS b2b_games, count(*) FILTER (WHERE b2b AND won) AS b2b_wins,
         count(*) FILTER (WHERE NOT b2b) AS other_games, count(*) FILTER (WHERE NOT b2b AND won) AS other_wins
  FROM f GROUP BY season, abbreviation
)
SELECT *, {ratio_sql('b2b_wins', 'b2b_games')} AS b2b_win_pct, {ratio_sql('other_wins', 'other_games')} AS other_win_pct
FROM a
"""


def game_pair_mismatches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Games whose two sides are missing or disagree, with the first problem found."""
    return games.game_pair_problems(current_game_sides(spark, raw_dir))


GAME_PAIR_MISMATCHES_SQL = SIDES_WITH + """
, h AS (SELECT * FROM current_sides WHERE is_home), a AS (SELECT * FROM current_sides WHERE NOT is_home),
p AS (
  SELECT coalesce(h.game_id, a.game_id) AS game_id,
    CASE
      WHEN h.game_id IS NULL OR a.game_id IS NULL THEN 'one_side'
      WHEN h.abbreviation <> a.opp_abbreviation OR h.opp_abbreviation <> a.abbreviation
           OR h.game_date <> a.game_date OR h.season <> a.season THEN 'team_mismatch'
      WHEN h.pts IS DISTINCT FROM a.opp_pts OR h.opp_pts IS DISTINCT FROM a.pts THEN 'score_mismatch'
      WHEN h.pts = a.pts THEN 'tie'
    END AS problem
  FROM h FULL OUTER JOIN a ON h.game_id = a.game_id
)
SELECT game_id, problem FROM p WHERE problem IS NOT NULL
"""


def clean_game_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The current game log without the sides of problem games (see ``game_pair_mismatches``)."""
    clean, _quarantined = games.split_game_log(current_game_sides(spark, raw_dir))
    return clean


CLEAN_GAME_LOG_SQL = GAME_PAIR_MISMATCHES_SQL.replace(
    "SELECT game_id, problem FROM p WHERE problem IS NOT NULL",
    "SELECT * FROM current_sides WHERE game_id NOT IN (SELECT game_id FROM p WHERE problem IS NOT NULL)",
)


def publish_game_log(spark: SparkSession, raw_dir: str, root: str) -> dict[str, str]:
    """Write the current game log split in two: clean games, and problem games quarantined.

    Both tables are partitioned by season; the quarantine keeps the problem
    found for each game beside its sides.
    """
    current = current_game_sides(spark, raw_dir)
    problems = games.game_pair_problems(current)
    clean = current.join(problems, "game_id", "left_anti")
    quarantined = current.join(problems, "game_id", "inner")
    paths = {"clean": f"{root}/clean", "quarantine": f"{root}/quarantine"}
    lake.write_partitions(clean, paths["clean"], ["season"])
    lake.write_partitions(quarantined, paths["quarantine"], ["season"])
    return paths


def approx_team_score_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of team points per season."""
    return games.score_quantiles(scored_game_sides(spark, raw_dir))


def team_srs_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Schedule-adjusted team strength per season."""
    return games.srs_ratings(scored_game_sides(spark, raw_dir))


def elo_team_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Elo rating of every team through each season."""
    return games.elo_ratings(current_game_sides(spark, raw_dir))
