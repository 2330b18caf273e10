"""The monthly refresh: landed archives through bronze and silver to both published gold tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtside.plans.ingest import land_archives
from courtside.plans.publish import bronze_to_silver_players, bronze_to_silver_teams, publish_all_gold
from courtside.plans.serving import query_gold
from courtside.session import new_work_folder
from courtside.sources import archives, lake
from courtside.sources.raw import read_raw


@dataclass
class Lake:
    """The folders of one lake."""

    root: str

    def __post_init__(self) -> None:
        self.bronze, self.silver = f"{self.root}/bronze", f"{self.root}/silver"
        self.gold_players, self.gold_teams = f"{self.root}/gold/players", f"{self.root}/gold/teams"


def newest_landed_month(spark: SparkSession, bronze_root: str) -> str:
    """The newest month with a readable archive."""
    months = [r[0] for r in archives.read_slices(spark, bronze_root).select("ingest_date").distinct().collect()]
    if not months:
        raise ValueError(f"no readable archive has landed in {bronze_root}")
    return max(months)


def refresh_month(spark: SparkSession, files: DataFrame, where: Lake, month: str | None = None) -> str:
    """Land these archives and bring silver of ``month`` (the newest landed) and both gold tables up to date.

    Every step checks its rows before it replaces anything and writes only what changed, so a refresh that
    stopped, or one that is run twice, ends in the same tables. Returns the month.
    """
    land_archives(files, where.bronze)
    month = month or newest_landed_month(spark, where.bronze)
    # Archives of earlier months may have landed again, so silver is built from all loads.
    bronze_to_silver_players(spark, where.bronze, where.silver, month, rebuild=True)
    bronze_to_silver_teams(spark, where.bronze, where.silver, month)
    players, teams = lake.read_silver_players(spark, where.silver, month), lake.read_silver_teams(spark, where.silver, month)
    publish_all_gold(players, teams, where.gold_players, where.gold_teams)
    return month


#: Per team and season: players, points, the top scorer, and the team's record and offence.
TEAM_SEASONS = """
WITH players AS (
  SELECT season, team, count(DISTINCT player_id) AS players, sum(pts) AS pts,
         min_by(player_id, struct(-pts, player_id)) FILTER (WHERE pts IS NOT NULL) AS top_scorer
  FROM gold_players GROUP BY season, team
)
SELECT season, team, coalesce(players, 0L) AS players, pts, top_scorer, w, l, o_rtg
FROM players FULL OUTER JOIN (SELECT season, abbreviation AS team, w, l, o_rtg FROM gold_teams) USING (season, team)
"""


def monthly_refresh(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """Refresh a new lake from all landed archives, then ask the published tables for every team's season."""
    where = Lake(new_work_folder(spark, "lake"))
    refresh_month(spark, read_raw(spark, raw_dir, "source_archives"), where, month)
    return query_gold(spark, where.gold_players, where.gold_teams, TEAM_SEASONS)


def silver_teams_from_archives(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """Land every archive, then publish team silver of ``month`` (the newest landed) and read it back."""
    where = Lake(new_work_folder(spark, "lake"))
    land_archives(read_raw(spark, raw_dir, "source_archives"), where.bronze)
    month = month or newest_landed_month(spark, where.bronze)
    bronze_to_silver_teams(spark, where.bronze, where.silver, month)
    return lake.read_silver_teams(spark, where.silver, month).select(
        "season", "abbreviation", "team", "playoffs", "w", "l", "o_rtg", "d_rtg", "pace", "g", "pts_per_game", "ingest_date"
    )
