"""Shared building blocks of the reference SQL used to test the reports.

The reference SQL restates each report independently for DuckDB over the raw
tables (registered as views under their table names). These common table
expressions restate the cleansing rules once; each report's SQL constant
prepends the ones it needs.
"""

from __future__ import annotations

from courtside.contracts import SILVER_PLAYER, TEAM_PER_GAME_MEASURES, TEAM_SUMMARY_MEASURES
from courtside.functions.codes import CURRENT_TEAMS, MARKERS


def _typed_sql(col: str, dtype: str, src: str = "") -> str:
    ref = f"{src}{col}"
    if dtype == "double":
        return f"TRY_CAST(trim(CAST({ref} AS VARCHAR)) AS DOUBLE) AS {col}"
    if dtype == "int":
        return f"TRY_CAST(trunc(TRY_CAST(trim(CAST({ref} AS VARCHAR)) AS DOUBLE)) AS INTEGER) AS {col}"
    if dtype == "bigint":
        return f"CAST({ref} AS BIGINT) AS {col}"
    return f"{ref} AS {col}"


def _in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


TEAMS_IN = _in_list(CURRENT_TEAMS)
MARKERS_IN = _in_list(MARKERS)

_SILVER_COLS = ",\n    ".join(
    _typed_sql(c, t) if c not in ("season",) else "CAST(season AS INTEGER) AS season" for c, t in SILVER_PLAYER
)


def silver_players_cte(month: str | None = None) -> str:
    """``silver_players``: newest version per stint as of ``month``, typed."""
    cond = "" if month is None else f" AND ingest_date <= '{month}'"
    return f"""silver_newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY season, player_id, team ORDER BY ingest_date DESC, seas_id DESC) AS _rn
    FROM player_totals
    WHERE season IS NOT NULL AND player_id IS NOT NULL AND team IS NOT NULL{cond}
  ) WHERE _rn = 1
),
silver_players AS (
  SELECT
    {_SILVER_COLS}
  FROM silver_newest
)"""


GOLD_PLAYERS_CTE = f"""gold_flagged AS (
  SELECT *, CASE WHEN max(CASE WHEN team IN ({MARKERS_IN}) THEN 1 ELSE 0 END)
              OVER (PARTITION BY season, player_id) = 1 THEN 1 ELSE 0 END AS changed_team
  FROM silver_players
),
gold_players AS (
  SELECT season, player_id, player, team, pos, age, g, gs, mp, fg, fga, fg_percent, x3p, x3pa, x3p_percent,
         x2p, x2pa, x2p_percent, e_fg_percent, ft, fta, ft_percent, orb, drb, trb, ast, stl, blk, tov, pts,
         1 AS team_count, changed_team
  FROM gold_flagged WHERE team IN ({TEAMS_IN})
)"""


def gold_players_sql_with(month: str | None = None) -> str:
    """A WITH clause defining ``silver_players`` and ``gold_players``."""
    return "WITH " + silver_players_cte(month) + ",\n" + GOLD_PLAYERS_CTE


def _team_newest(table: str, month: str | None) -> str:
    cond = "" if month is None else f"WHERE ingest_date <= '{month}'"
    return f"""SELECT * FROM (
    SELECT * EXCLUDE (abbreviation), upper(trim(abbreviation)) AS abbreviation,
           row_number() OVER (PARTITION BY season, upper(trim(abbreviation)) ORDER BY ingest_date DESC) AS _rn
    FROM {table} {cond}
  ) WHERE _rn = 1"""


def silver_teams_cte(month: str | None = None) -> str:
    """``silver_teams``: one typed wide row per team and season as of ``month``."""
    summary = ",\n    ".join(_typed_sql(c, t, "s.") for c, t in TEAM_SUMMARY_MEASURES)
    per_game = ",\n    ".join(_typed_sql(c, t, "p.") for c, t in TEAM_PER_GAME_MEASURES)
    return f"""ts_newest AS ({_team_newest('team_summaries', month)}),
tp_newest AS ({_team_newest('team_per_game', month)}),
silver_teams AS (
  SELECT CAST(s.season AS INTEGER) AS season, s.abbreviation, trim(s.team) AS team, trim(s.arena) AS arena,
    {_typed_sql('w', 'int', 's.')}, {_typed_sql('l', 'int', 's.')}, {_typed_sql('g', 'int', 'p.')},
    CASE trim(s.playoffs) WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false ELSE NULL END AS playoffs,
    {summary},
    {per_game},
    s.ingest_date
  FROM ts_newest s LEFT JOIN tp_newest p ON s.season = p.season AND s.abbreviation = p.abbreviation
),
gold_teams AS (SELECT * EXCLUDE (ingest_date) FROM silver_teams)"""


def gold_teams_sql_with(month: str | None = None) -> str:
    return "WITH " + silver_teams_cte(month)


CURRENT_SIDES_CTE = """current_sides AS (
  SELECT game_id, is_home, game_date, season, upper(trim(abbreviation)) AS abbreviation,
         upper(trim(opp_abbreviation)) AS opp_abbreviation, pts, opp_pts, overtimes, poss, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id, is_home ORDER BY loaded_at DESC) AS _rn FROM team_games)
  WHERE _rn = 1
),
sides AS (SELECT * FROM current_sides WHERE pts IS NOT NULL AND opp_pts IS NOT NULL)"""

SIDES_WITH = "WITH " + CURRENT_SIDES_CTE


def ratio_sql(num: str, den: str) -> str:
    """``num / den`` as a double, NULL for a zero or NULL denominator."""
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"
