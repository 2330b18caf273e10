"""Publishing jobs: raw loads to silver, silver to gold, and season backfills.

Every job checks before it publishes: required columns and types, and rows for
every requested season, counted while the result is written to a staging folder. A failed check raises
``ValueError`` and leaves the published tables as they were. Gold tables are then written by
partition, with dynamic partition overwrite (see ``courtside.sources.lake``).

The ``(spark, raw_dir)`` functions at the end run a job into a fresh folder
under the session's work folder and return the published table read back.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.contracts import GOLD_PLAYER, GOLD_TEAM, SILVER_PLAYER, SILVER_TEAM, STINT_KEY
from courtside.operators.audit import newest_month
from courtside.operators.checks import assert_schema, schema_check_report
from courtside.operators.cleanse import latest_per_key, silver_players, silver_teams, update_silver_players
from courtside.functions.casts import clean_code
from courtside.operators.roster import gold_players, gold_teams
from courtside.plans.layers import gold_player_rows, gold_team_rows
from courtside.plans.sql_common import gold_players_sql_with, silver_players_cte, silver_teams_cte
from courtside.session import ensure_checkpoint_dir, new_work_folder
from courtside.sources import archives, lake
from courtside.sources.archives import read_bronze_table
from courtside.sources.raw import read_raw
from courtside.sources.staging import staged
from courtside.streaming.merge import merge_latest

# Raw text columns the team inputs must carry (types are checked as text or numbers).
TEAM_SUMMARY_INPUT = [("season", "int"), ("abbreviation", "string"), ("ingest_date", "string")] + [
    (c, t) for c, t in SILVER_TEAM if c not in ("season", "abbreviation", "ingest_date", "g") and not c.endswith("_per_game")
    and c not in ("fg_percent", "x3p_percent", "x2p_percent", "ft_percent")
]
TEAM_PER_GAME_INPUT = [("season", "int"), ("abbreviation", "string"), ("ingest_date", "string"), ("g", "int")] + [
    (c, t) for c, t in SILVER_TEAM if c.endswith("_per_game") or c in ("fg_percent", "x3p_percent", "x2p_percent", "ft_percent")
]


#: A stopped backfill loses the work on at most so many seasons.
SEASONS_PER_WRITE = 20


@dataclass
class SilverResult:
    """Where a silver snapshot was written, and its data-quality report."""

    path: str
    month: str
    quality: DataFrame


def publish_silver_players(
    raw: DataFrame, silver_root: str, month: str | None = None, previous: DataFrame | None = None
) -> SilverResult:
    """Cleanse player totals up to ``month`` and write that month's silver snapshot.

    With ``previous``, an earlier snapshot, ``raw`` needs only the loads since then.

    The input must carry every contract column as text or numbers; the
    per-column report counts values that fail to cast. The snapshot replaces
    only the folder of ``month`` and is partitioned by season and team.
    """
    assert_schema(raw, SILVER_PLAYER)
    month = month or newest_month(raw)
    if month is None:
        raise ValueError("no player rows to publish")
    upto = raw.filter(F.col("ingest_date") <= F.lit(month))
    silver = silver_players(upto) if previous is None else update_silver_players(previous, upto)
    # A stint is left as soon as one row has its whole key, so nothing needs to be worked out to know whether there are any.
    if upto.dropna("any", subset=STINT_KEY).isEmpty() and (previous is None or previous.isEmpty()):
        raise ValueError(f"no silver player rows up to {month}")
    path = lake.write_silver(silver, silver_root, "playerdata", month, ["season", "team"])
    # The per-column counts of values that failed to cast sit beside the snapshot,
    # in a folder readers of the dataset skip.
    quality_path = f"{lake.silver_path(silver_root, '_quality', month)}/playerdata"
    schema_check_report(upto, SILVER_PLAYER).coalesce(1).write.mode("overwrite").parquet(quality_path)
    return SilverResult(path, month, raw.sparkSession.read.parquet(quality_path))


def publish_silver_teams(summaries: DataFrame, per_game: DataFrame, silver_root: str, month: str | None = None) -> str:
    """Cleanse and merge both team inputs up to ``month``; write that month's snapshot."""
    assert_schema(summaries, TEAM_SUMMARY_INPUT)
    assert_schema(per_game, TEAM_PER_GAME_INPUT)
    month = month or newest_month(summaries)
    if month is None:
        raise ValueError("no team rows to publish")
    with staged(silver_teams(summaries, per_game, month), what=f"silver team rows up to {month}") as teams:
        return lake.write_silver(teams, silver_root, "teamdata", month, ["season"])


def publish_gold_players(silver: DataFrame, gold_root: str, seasons) -> None:
    """Publish gold player rows of ``seasons``; every season must have rows."""
    seasons = sorted({int(s) for s in seasons})
    with staged(gold_players(silver, seasons), seasons, "gold player rows") as gold:
        lake.write_gold_player(gold, gold_root)


def publish_gold_teams(silver_teams_df: DataFrame, gold_root: str, seasons) -> None:
    """Publish gold team rows of ``seasons``, replacing only those seasons."""
    seasons = sorted({int(s) for s in seasons})
    with staged(gold_teams(silver_teams_df, seasons), seasons, "gold team rows") as gold:
        lake.write_gold_team(gold, gold_root)


def backfill_gold(
    silver_player_df: DataFrame,
    silver_team_df: DataFrame,
    gold_player_root: str,
    gold_team_root: str,
    first: int,
    last: int,
    seasons_per_write: int = SEASONS_PER_WRITE,
) -> int:
    """Rebuild both gold tables for the inclusive range ``first..last``; returns how many partitions were written.

    Both tables are checked for every season before either is written. They are then
    written ``seasons_per_write`` seasons at a time, leaving out partitions that already hold the same rows.
    A run that was stopped can simply be started again: what it had finished is compared but not written
    again. Partitions of other seasons are untouched.
    """
    seasons = list(range(int(first), int(last) + 1))
    steps = [seasons[i : i + seasons_per_write] for i in range(0, len(seasons), seasons_per_write)]
    with (
        staged(gold_players(silver_player_df, seasons), seasons, "gold player rows") as players,
        staged(gold_teams(silver_team_df, seasons), seasons, "gold team rows") as teams,
    ):
        written = sum(lake.write_changed(players, gold_player_root, GOLD_PLAYER, ["season", "team"], step) for step in steps)
        return written + sum(lake.write_changed(teams, gold_team_root, GOLD_TEAM, ["season"], step) for step in steps)


def publish_all_gold(silver_player_df: DataFrame, silver_team_df: DataFrame, gold_player_root: str, gold_team_root: str) -> int:
    """Bring both gold tables up to date with silver, every season; returns how many partitions had to be written."""
    written = 0
    for gold, root, contract, partition_cols in (
        (gold_players(silver_player_df), gold_player_root, GOLD_PLAYER, ["season", "team"]),
        (gold_teams(silver_team_df), gold_team_root, GOLD_TEAM, ["season"]),
    ):
        with staged(gold, what="gold rows") as rows:
            written += lake.write_changed(rows, root, contract, partition_cols)
    return written


def refresh_gold_players(silver: DataFrame, gold_root: str) -> DataFrame:
    """Rewrite only those partitions of the gold player table whose rows differ from ``silver``'s, and report them.

    Returns ``season``, ``team``, ``rows_before``, ``rows_after``, ``rows_added`` and ``rows_changed``. Only keys and hashes of partitions
    that differ are shuffled to compare the tables.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    with staged(gold_players(silver), what="gold player rows") as rows:
        sides = [(rows, "after")]
        if lake.path_exists(silver.sparkSession, gold_root):
            published = lake.read_gold_players(silver.sparkSession, gold_root)
            differing = lake.changed_partitions(rows, published, ["season", "team"]).checkpoint()
            sides = [(lake.match_rows(df, differing, ["season", "team"], few=True), side) for df, side in ((rows, "after"), (published, "before"))]
        hashed = reduce(DataFrame.unionByName, (
            df.select("season", "team", "player_id", F.xxhash64(*df.columns).alias("hash"), F.lit(side).alias("side")) for df, side in sides
        ))
        version = lambda side: F.max(F.when(F.col("side") == side, F.col("hash"))).alias(side)
        versions = hashed.groupBy("season", "team", "player_id").agg(version("before"), version("after"))
        changes = versions.groupBy("season", "team").agg(
            F.count("before").alias("rows_before"),
            F.count("after").alias("rows_after"),
            F.count_if(F.col("before").isNull()).alias("rows_added"),
            F.count_if(F.col("before") != F.col("after")).alias("rows_changed"),
            F.count_if(F.col("after").isNull()).alias("_removed"),
        )
        changes = changes.filter("rows_added + rows_changed + _removed > 0").drop("_removed").checkpoint()
        if changes.count():
            changed = lake.match_rows(rows, changes, ["season", "team"], few=True)
            lake.write_gold_player(lake.with_placeholders(changed, changes, ["season", "team"]), gold_root)
    return changes


def upsert_silver_month(spark: SparkSession, raw: DataFrame, silver_table: str, month: str) -> DataFrame:
    """Merge one monthly load into a current silver table; each stint keeps its newest version.

    Only the ``(season, team)`` partitions in which the load changes something are read in full
    and rewritten (dynamic overwrite); all others stay as they are. Merging the same month again
    writes nothing.
    """
    incoming = silver_players(raw.filter(F.col("ingest_date") == F.lit(month)))
    merge_latest(incoming, silver_table, STINT_KEY, ["ingest_date", "seas_id"], ["season", "team"])
    return lake.read_table(spark, silver_table, SILVER_PLAYER)


def typed_ids(rows: DataFrame) -> DataFrame:
    """Parsed text rows with ``season`` (and ``seas_id``) as numbers and empty fields as NULL."""
    text = [F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" and c != "ingest_date" else F.col(c) for c, t in rows.dtypes]
    rows = rows.select(*text).withColumn("season", F.trim("season").try_cast("int"))
    return rows.withColumn("seas_id", F.trim("seas_id").try_cast("bigint")) if "seas_id" in rows.columns else rows


def bronze_to_silver_players(
    spark: SparkSession, bronze_root: str, silver_root: str, month: str, rebuild: bool = False
) -> SilverResult:
    """Publish the player silver snapshot of ``month`` from the landed CSV members.

    The newest earlier snapshot is taken over, and only the loads landed since then are parsed from bronze
    (malformed lines are quarantined, never guessed at); ids and season are typed, and the rows go
    through the same cleansing and checks as :func:`publish_silver_players`. With ``rebuild``, as after a change to
    an earlier load, every load up to ``month`` is parsed instead; the result is the same.
    """
    columns = [c for c, _ in SILVER_PLAYER if c != "ingest_date"]
    earlier = [] if rebuild else [
        m for m in lake.snapshot_months(spark, silver_root)
        if m < month and lake.path_exists(spark, lake.silver_path(silver_root, "playerdata", m))
    ]
    since = max(earlier, default=None)
    rows, _quarantine = read_bronze_table(spark, bronze_root, "csv/Player Totals.csv", columns, month, upto=True, since=since)
    raw = typed_ids(rows.select(*columns, "ingest_date"))
    previous = None if since is None else lake.read_silver_players(spark, silver_root, since)
    return publish_silver_players(raw, silver_root, month, previous)


def _one_line_per_team(rows: DataFrame) -> DataFrame:
    """Of a month's lines for one team and season, the last one of the last archive; lines without either go."""
    rows = rows.filter("season IS NOT NULL AND abbreviation IS NOT NULL").withColumn("_code", clean_code("abbreviation"))
    return latest_per_key(rows, ["ingest_date", "season", "_code"], ["archive", "line_number"]).drop("_code")


def bronze_to_silver_teams(spark: SparkSession, bronze_root: str, silver_root: str, month: str) -> tuple[str, list[str]]:
    """Publish the team silver snapshot of ``month`` from the landed team CSV members.

    The exports carry fewer measures than the full contract; absent measures
    are published as NULL and listed in the returned report.
    """
    summary_cols = [c for c, _ in TEAM_SUMMARY_INPUT if c != "ingest_date"] + ["lg"]
    per_game_cols = [c for c, _ in TEAM_PER_GAME_INPUT if c != "ingest_date"] + ["lg", "team"]
    summaries, _ = read_bronze_table(spark, bronze_root, "csv/Team Summaries.csv", summary_cols, month, upto=True)
    per_game, _ = read_bronze_table(spark, bronze_root, "csv/Team Stats Per Game.csv", per_game_cols, month, upto=True)
    missing = []
    for df_name, df in (("summaries", summaries), ("per_game", per_game)):
        empty = [c for c in df.columns if c not in ("archive", "member", "line_number", "ingest_date")]
        nulls = df.select(*[F.count_if(F.col(c).isNotNull()).alias(c) for c in empty]).first().asDict()
        missing += [f"{df_name}.{c}" for c, n in nulls.items() if n == 0]
    path = publish_silver_teams(*(_one_line_per_team(typed_ids(df)) for df in (summaries, per_game)), silver_root, month)
    return path, missing


def bronze_to_silver(spark: SparkSession, bronze_root: str, silver_root: str, dataset: str, month: str):
    """Cleanse one month of a landed dataset (``playerdata`` or ``teamdata``) into silver."""
    if dataset == "playerdata":
        return bronze_to_silver_players(spark, bronze_root, silver_root, month)
    if dataset == "teamdata":
        return bronze_to_silver_teams(spark, bronze_root, silver_root, month)
    raise ValueError(f"unknown dataset {dataset!r}")


# ------------------------------------------------------ named queries ------


def _run_month(raw: DataFrame, month: str | None) -> str:
    m = month or newest_month(raw)
    if m is None:
        raise ValueError("no rows")
    return m


def silver_players_from_bronze(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """Publish the player silver snapshot of ``month`` (newest) and read it back."""
    root = new_work_folder(spark, "silver")
    result = publish_silver_players(read_raw(spark, raw_dir, "player_totals"), root, month)
    return lake.read_silver_players(spark, root, result.month)


def silver_teams_from_bronze(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """Publish the team silver snapshot of ``month`` (newest) and read it back."""
    root = new_work_folder(spark, "silver")
    summaries = read_raw(spark, raw_dir, "team_summaries")
    month = _run_month(summaries, month)
    publish_silver_teams(summaries, read_raw(spark, raw_dir, "team_per_game"), root, month)
    return lake.read_silver_teams(spark, root, month)


def _newest_season(raw: DataFrame, month: str | None, keys: tuple[str, ...]) -> int:
    """The newest season with any usable row up to ``month``: a max over the raw rows, no de-duplication."""
    df = raw if month is None else raw.filter(F.col("ingest_date") <= F.lit(month))
    for k in keys:
        df = df.filter(F.col(k).isNotNull())
    value = df.agg(F.max("season")).first()[0]
    if value is None:
        raise ValueError("no rows to publish")
    return int(value)


def gold_players_for_season(spark: SparkSession, raw_dir: str, season: int | None = None, month: str | None = None) -> DataFrame:
    """Publish one season of gold player rows (the newest by default) and read it back."""
    raw = read_raw(spark, raw_dir, "player_totals")
    silver = silver_players(raw, month)
    season = season if season is not None else _newest_season(raw, month, ("season", "player_id", "team"))
    root = new_work_folder(spark, "gold-players")
    publish_gold_players(silver, root, [season])
    return lake.read_gold_players(spark, root).filter(F.col("season") == season)


def gold_teams_for_season(spark: SparkSession, raw_dir: str, season: int | None = None, month: str | None = None) -> DataFrame:
    """Publish one season of gold team rows (the newest by default) and read it back."""
    summaries = read_raw(spark, raw_dir, "team_summaries")
    teams = silver_teams(summaries, read_raw(spark, raw_dir, "team_per_game"), month)
    season = season if season is not None else _newest_season(summaries, month, ("season", "abbreviation"))
    root = new_work_folder(spark, "gold-teams")
    publish_gold_teams(teams, root, [season])
    return lake.read_gold_teams(spark, root).filter(F.col("season") == season)


def backfill_gold_seasons(
    spark: SparkSession, raw_dir: str, first: int = 2016, last: int | None = None, month: str | None = None
) -> DataFrame:
    """Backfill both gold tables for ``first..last`` and read the player table back.

    ``last`` defaults to the year of the newest load.
    """
    raw = read_raw(spark, raw_dir, "player_totals")
    month = _run_month(raw, month)
    last = last if last is not None else int(month[:4])
    silver_p = silver_players(raw, month)
    silver_t = silver_teams(read_raw(spark, raw_dir, "team_summaries"), read_raw(spark, raw_dir, "team_per_game"), month)
    work = new_work_folder(spark, "backfill")
    backfill_gold(silver_p, silver_t, f"{work}/players", f"{work}/teams", first, last)
    return lake.read_gold_players(spark, f"{work}/players").filter(F.col("season").between(first, last))


def silver_upsert_new_month(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """Silver as of the month before ``month`` (newest), merged with ``month``'s load, read back."""
    raw = read_raw(spark, raw_dir, "player_totals")
    months = [r[0] for r in raw.select("ingest_date").distinct().orderBy("ingest_date").collect()]
    month = month or months[-1]
    before = [m for m in months if m < month]
    table = new_work_folder(spark, "silver-current")
    if before:
        lake.write_partitions(silver_players(raw, before[-1]), table, ["season", "team"])
    return upsert_silver_month(spark, raw, table, month)


def scan_season_team_partition(
    spark: SparkSession, raw_dir: str, season: int | None = None, team: str | None = None
) -> DataFrame:
    """Publish gold, then read one ``(season, team)`` partition back with partition pruning.

    By default the partition is the newest season's first team in code order,
    looked up from the published table's partition values.
    """
    silver = silver_players(read_raw(spark, raw_dir, "player_totals"))
    root = new_work_folder(spark, "gold-players")
    lake.write_gold_player(gold_players(silver), root)
    if season is None or team is None:
        gold = lake.read_gold_players(spark, root)
        first = gold.select("season", "team").distinct().orderBy(F.desc("season"), F.asc("team")).first()
        season = season if season is not None else first["season"]
        team = team if team is not None else first["team"]
    return lake.scan_partition(spark, root, season=int(season), team=team)


def silver_players_from_archives(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land every archive in bronze, then publish player silver of the newest month from it."""
    files = read_raw(spark, raw_dir, "source_archives")
    landed, _unreadable = archives.bronze_members(files)
    work = new_work_folder(spark, "archive-chain")
    archives.land_bronze(landed, f"{work}/bronze")
    months = [r[0] for r in archives.read_bronze(spark, f"{work}/bronze").select("ingest_date").distinct().collect()]
    result = bronze_to_silver_players(spark, f"{work}/bronze", f"{work}/silver", max(months))
    return lake.read_silver_players(spark, f"{work}/silver", result.month)


def latest_silver_file(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per silver dataset folder, the newest Parquet file, from the file listing table."""
    return lake.latest_files(read_raw(spark, raw_dir, "snapshot_files"))


def ad_hoc_gold_sql(
    spark: SparkSession,
    raw_dir: str,
    sql: str | None = None,
    args: dict | None = None,
) -> DataFrame:
    """Run analyst SQL over the gold tables, registered as ``gold_players`` and ``gold_teams``.

    The default statement is a dashboard query: each season's top scoring
    team by points per game, with the season's best individual scorer.
    """
    gold_player_rows(spark, raw_dir).createOrReplaceTempView("gold_players")
    gold_team_rows(spark, raw_dir).createOrReplaceTempView("gold_teams")
    sql = sql or DASHBOARD_SQL
    return spark.sql(sql, args=args or {"since": 2016})


# A dashboard statement over the gold views: per season since :since, the team
# with the most points per game and the player with the most points.
DASHBOARD_SQL = """
WITH team_best AS (
  SELECT season, max_by(abbreviation, struct(pts_per_game, abbreviation)) AS top_team, max(pts_per_game) AS top_team_ppg
  FROM gold_teams WHERE season >= :since GROUP BY season
), player_totals AS (
  SELECT season, player_id, sum(pts) AS pts FROM gold_players WHERE season >= :since GROUP BY season, player_id
), player_best AS (
  SELECT season, max_by(player_id, struct(pts, player_id)) AS top_player, max(pts) AS top_player_pts
  FROM player_totals GROUP BY season
)
SELECT t.season, t.top_team, t.top_team_ppg, p.top_player, p.top_player_pts
FROM team_best t FULL OUTER JOIN player_best p ON t.season = p.season
"""


# ------------------------------------------------------ reference SQL ------
# DuckDB statements over the raw tables that state what each named query
# returns, used by the tests.

SILVER_PLAYERS_FROM_BRONZE_SQL = "WITH " + silver_players_cte() + "\nSELECT * FROM silver_players"

SILVER_UPSERT_NEW_MONTH_SQL = SILVER_PLAYERS_FROM_BRONZE_SQL

SILVER_TEAMS_FROM_BRONZE_SQL = "WITH " + silver_teams_cte() + "\nSELECT * FROM silver_teams"

GOLD_PLAYERS_FOR_SEASON_SQL = gold_players_sql_with() + """
SELECT * FROM gold_players WHERE season = (SELECT max(season) FROM silver_players)
"""

GOLD_TEAMS_FOR_SEASON_SQL = "WITH " + silver_teams_cte() + """
SELECT * FROM gold_teams WHERE season = (SELECT max(season) FROM silver_teams)
"""

BACKFILL_GOLD_SEASONS_SQL = gold_players_sql_with() + """
SELECT * FROM gold_players
WHERE season BETWEEN 2016 AND (SELECT CAST(substr(max(ingest_date), 1, 4) AS INTEGER) FROM player_totals)
"""

SCAN_SEASON_TEAM_PARTITION_SQL = gold_players_sql_with() + """
, first_partition AS (SELECT season, team FROM gold_players ORDER BY season DESC, team LIMIT 1)
SELECT * FROM gold_players WHERE (season, team) IN (SELECT (season, team) FROM first_partition)
"""

LATEST_SILVER_FILE_SQL = """
SELECT dataset, ingest_date, path, modification_time FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, ingest_date ORDER BY modification_time DESC, path) AS rn
  FROM snapshot_files WHERE suffix(path, '.parquet')
) WHERE rn = 1
"""
