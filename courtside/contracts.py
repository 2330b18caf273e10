"""Typed contracts of the silver and gold tables.

Each contract is an ordered list of ``(column, type)`` pairs. The order is the
column order of the published table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Silver player rows: every column of the raw player totals, typed.
SILVER_PLAYER = [
    ("seas_id", "bigint"),
    ("season", "int"),
    ("lg", "string"),
    ("player", "string"),
    ("player_id", "string"),
    ("birth_year", "int"),
    ("pos", "string"),
    ("age", "double"),
    ("experience", "int"),
    ("team", "string"),
    ("g", "int"),
    ("gs", "int"),
    ("mp", "double"),
    ("fg", "double"),
    ("fga", "double"),
    ("fg_percent", "double"),
    ("x3p", "double"),
    ("x3pa", "double"),
    ("x3p_percent", "double"),
    ("x2p", "double"),
    ("x2pa", "double"),
    ("x2p_percent", "double"),
    ("e_fg_percent", "double"),
    ("ft", "double"),
    ("fta", "double"),
    ("ft_percent", "double"),
    ("orb", "double"),
    ("drb", "double"),
    ("trb", "double"),
    ("ast", "double"),
    ("stl", "double"),
    ("blk", "double"),
    ("tov", "double"),
    ("pf", "double"),
    ("pts", "double"),
    ("ingest_date", "string"),
]

# The player cast list of the gold job: 3 strings, 4 integers, 23 doubles. It is an
# open contract: unlisted columns pass through in place.
PLAYER_CASTS = [
    ("player_id", "string"), ("player", "string"), ("pos", "string"),
    ("g", "int"), ("gs", "int"), ("team_count", "int"), ("changed_team", "int"),
    ("age", "double"), ("mp", "double"), ("pts", "double"), ("fg", "double"), ("fga", "double"),
    ("fg_percent", "double"), ("x3p", "double"), ("x3pa", "double"), ("x3p_percent", "double"),
    ("x2p", "double"), ("x2pa", "double"), ("x2p_percent", "double"), ("e_fg_percent", "double"),
    ("ft", "double"), ("fta", "double"), ("ft_percent", "double"), ("orb", "double"), ("drb", "double"),
    ("trb", "double"), ("ast", "double"), ("stl", "double"), ("blk", "double"), ("tov", "double"),
]

# Columns that identify one stint: a player's line for one team in one season.
STINT_KEY = ["season", "player_id", "team"]

# Gold player rows: stints of current teams with the trade flag.
GOLD_PLAYER = [
    ("season", "int"),
    ("player_id", "string"),
    ("player", "string"),
    ("team", "string"),
    ("pos", "string"),
    ("age", "double"),
    ("g", "int"),
    ("gs", "int"),
    ("mp", "double"),
    ("fg", "double"),
    ("fga", "double"),
    ("fg_percent", "double"),
    ("x3p", "double"),
    ("x3pa", "double"),
    ("x3p_percent", "double"),
    ("x2p", "double"),
    ("x2pa", "double"),
    ("x2p_percent", "double"),
    ("e_fg_percent", "double"),
    ("ft", "double"),
    ("fta", "double"),
    ("ft_percent", "double"),
    ("orb", "double"),
    ("drb", "double"),
    ("trb", "double"),
    ("ast", "double"),
    ("stl", "double"),
    ("blk", "double"),
    ("tov", "double"),
    ("pts", "double"),
    ("team_count", "int"),
    ("changed_team", "int"),
]

# Advanced team measures, from the team summaries.
TEAM_SUMMARY_MEASURES = [
    ("age", "double"),
    ("o_rtg", "double"),
    ("d_rtg", "double"),
    ("n_rtg", "double"),
    ("pace", "double"),
    ("f_tr", "double"),
    ("x3p_ar", "double"),
    ("ts_percent", "double"),
    ("e_fg_percent", "double"),
    ("tov_percent", "double"),
    ("orb_percent", "double"),
    ("ft_fga", "double"),
    ("opp_e_fg_percent", "double"),
    ("opp_tov_percent", "double"),
    ("drb_percent", "double"),
    ("opp_ft_fga", "double"),
]

# Per-game team measures, from the per-game team table.
TEAM_PER_GAME_MEASURES = [
    ("mp_per_game", "double"),
    ("pts_per_game", "double"),
    ("fg_per_game", "double"),
    ("fga_per_game", "double"),
    ("fg_percent", "double"),
    ("x3p_per_game", "double"),
    ("x3pa_per_game", "double"),
    ("x3p_percent", "double"),
    ("x2p_per_game", "double"),
    ("x2pa_per_game", "double"),
    ("x2p_percent", "double"),
    ("ft_per_game", "double"),
    ("fta_per_game", "double"),
    ("ft_percent", "double"),
    ("orb_per_game", "double"),
    ("drb_per_game", "double"),
    ("trb_per_game", "double"),
    ("ast_per_game", "double"),
    ("stl_per_game", "double"),
    ("blk_per_game", "double"),
    ("tov_per_game", "double"),
    ("pf_per_game", "double"),
]

# Gold team rows: one wide row per team and season.
GOLD_TEAM = (
    [
        ("season", "int"),
        ("abbreviation", "string"),
        ("team", "string"),
        ("arena", "string"),
        ("w", "int"),
        ("l", "int"),
        ("g", "int"),
        ("playoffs", "boolean"),
    ]
    + TEAM_SUMMARY_MEASURES
    + TEAM_PER_GAME_MEASURES
)

SILVER_TEAM = GOLD_TEAM + [("ingest_date", "string")]

# The team cast list of the gold job: every gold team column but the season.
TEAM_CASTS = [(n, t) for n, t in GOLD_TEAM if n != "season"]

# One row per team per game, after cleansing of the game log.
GAME_SIDE = [
    ("game_id", "bigint"),
    ("is_home", "boolean"),
    ("game_date", "date"),
    ("season", "int"),
    ("abbreviation", "string"),
    ("opp_abbreviation", "string"),
    ("pts", "int"),
    ("opp_pts", "int"),
    ("overtimes", "int"),
    ("poss", "int"),
    ("loaded_at", "timestamp"),
]

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def struct_type(contract: list[tuple[str, str]]) -> T.StructType:
    """The Spark schema of a contract; every column nullable."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in contract])


def names(contract: list[tuple[str, str]]) -> list[str]:
    return [n for n, _ in contract]
