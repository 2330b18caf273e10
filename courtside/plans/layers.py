"""The lake's layers, built from a folder of raw tables.

Reports read the layer they need through these functions, so each one states
its input as "silver as of a month", "gold over every season" or "the current
game log" rather than repeating the cleansing rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators.cleanse import silver_players, silver_teams
from courtside.operators.games import current_sides, game_sides
from courtside.operators.roster import gold_players, gold_teams
from courtside.sources.raw import read_raw


def silver_player_rows(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """Silver player stints as of ``month`` (every load when ``None``)."""
    return silver_players(read_raw(spark, raw_dir, "player_totals"), month)


def gold_player_rows(spark: SparkSession, raw_dir: str, month: str | None = None, seasons=None) -> DataFrame:
    """Gold player rows over ``seasons`` (every season when ``None``)."""
    return gold_players(silver_player_rows(spark, raw_dir, month), seasons)


def silver_team_rows(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """Silver team-season rows as of ``month``."""
    return silver_teams(read_raw(spark, raw_dir, "team_summaries"), read_raw(spark, raw_dir, "team_per_game"), month)


def gold_team_rows(spark: SparkSession, raw_dir: str, month: str | None = None, seasons=None) -> DataFrame:
    """Gold team rows over ``seasons`` (every season when ``None``)."""
    return gold_teams(silver_team_rows(spark, raw_dir, month), seasons)


def current_game_sides(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest arrival of every game side, scores possibly NULL."""
    return current_sides(read_raw(spark, raw_dir, "team_games"))


def scored_game_sides(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Newest arrival of every game side with both scores."""
    return game_sides(read_raw(spark, raw_dir, "team_games"))
