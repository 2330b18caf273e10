"""Reports over raw loads and the silver player layer.

These look at the data before the gold rules apply: the loads as landed, the
versions of each stint, the marker rows of traded players and data quality.
Each function takes ``(spark, raw_dir)``; reference SQL for DuckDB sits beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.contracts import SILVER_PLAYER, names

# Columns of the raw player totals (the silver contract's names, as text).
SILVER_PLAYER_RAW_COLUMNS = names(SILVER_PLAYER)
from courtside.functions.codes import CURRENT_TEAMS, MARKERS
from courtside.operators import audit, checks, cleanse, players, roster
from courtside.plans.layers import silver_player_rows
from courtside.plans.sql_common import MARKERS_IN, TEAMS_IN, silver_players_cte
from courtside.sources.raw import read_raw

SILVER_WITH = "WITH " + silver_players_cte()


def marker_team_counts(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """The number of teams on each traded player's marker row."""
    return roster.marker_team_counts(silver_player_rows(spark, raw_dir, month))


MARKER_TEAM_COUNTS_SQL = SILVER_WITH + f"""
SELECT season, player_id, team, CAST(substr(team, 1, 1) AS INTEGER) AS team_count
FROM silver_players WHERE team IN ({MARKERS_IN})
"""


def traded_players_by_season(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """Distinct players per season who have a marker row."""
    return roster.traded_players(silver_player_rows(spark, raw_dir, month))


TRADED_PLAYERS_BY_SEASON_SQL = SILVER_WITH + f"""
SELECT DISTINCT season, player_id FROM silver_players WHERE team IN ({MARKERS_IN})
"""


def busiest_player_id(silver: DataFrame) -> DataFrame:
    """The player with the most silver rows (ties: smallest id), as a one-row frame."""
    counts = silver.groupBy("player_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), F.asc("player_id")).limit(1).select("player_id")


def player_lookup(spark: SparkSession, raw_dir: str, player_id: str | None = None, month: str | None = None) -> DataFrame:
    """Every silver row of one player, markers and unlisted teams included.

    Without ``player_id`` the player with the most rows is shown, chosen by
    the query itself.
    """
    silver = silver_player_rows(spark, raw_dir, month)
    if player_id is not None:
        return roster.lookup_rows(silver, player_id=player_id)
    # One row: the busiest player's id.
    return silver.join(F.broadcast(busiest_player_id(silver)), "player_id", "left_semi").select(*silver.columns)


PLAYER_LOOKUP_SQL = SILVER_WITH + """
, busiest AS (SELECT player_id FROM silver_players GROUP BY player_id ORDER BY count(*) DESC, player_id LIMIT 1)
SELECT * FROM silver_players WHERE player_id IN (SELECT player_id FROM busiest)
"""


def impute_missing_measures(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """Silver rows with missing ages and positions filled, and what was filled."""
    return cleanse.impute_missing(silver_player_rows(spark, raw_dir, month))


IMPUTE_MISSING_MEASURES_SQL = SILVER_WITH + """
, means AS (
  SELECT season, avg(age) AS mean_age FROM silver_players
  WHERE team NOT IN ('2TM', '3TM', '4TM', '5TM') GROUP BY season
), p AS (
  SELECT s.*, m.mean_age, nullif(trim(s.pos), '') AS pos_clean FROM silver_players s LEFT JOIN means m USING (season)
)
SELECT season, player_id, team, coalesce(age, mean_age) AS age, coalesce(pos_clean, 'UNK') AS pos,
       (age IS NULL AND mean_age IS NOT NULL) AS age_filled, pos_clean IS NULL AS pos_filled
FROM p
"""


def trade_stint_reconciliation(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """Marker rows checked against the sums of the same player-season's stints."""
    return players.trade_stint_reconciliation(silver_player_rows(spark, raw_dir, month))


TRADE_STINT_RECONCILIATION_SQL = SILVER_WITH + """
, m AS (
  SELECT season, player_id, max(CAST(substr(team, 1, 1) AS INTEGER)) AS n,
         arg_max(g, CAST(substr(team, 1, 1) AS INTEGER)) AS g, arg_max(pts, CAST(substr(team, 1, 1) AS INTEGER)) AS pts
  FROM silver_players WHERE regexp_matches(team, '^[2-9]TM$') GROUP BY season, player_id
), s AS (
  SELECT season, player_id, count(*) AS n_stints, sum(g) AS g, sum(pts) AS pts
  FROM silver_players WHERE NOT regexp_matches(team, '^[2-9]TM$') GROUP BY season, player_id
)
SELECT m.season, m.player_id, m.n AS n_declared, CAST(coalesce(s.n_stints, 0) AS INTEGER) AS n_stints,
       CAST(m.g AS BIGINT) AS g_marker, CAST(s.g AS BIGINT) AS g_stints, m.pts AS pts_marker, s.pts AS pts_stints,
       coalesce(m.n = coalesce(s.n_stints, 0) AND m.g = s.g AND m.pts = s.pts, false) AS consistent
FROM m LEFT JOIN s USING (season, player_id)
"""


def stints_per_player_season(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """Distribution of player-seasons by number of team stints."""
    return players.stints_per_player_season(silver_player_rows(spark, raw_dir, month))


STINTS_PER_PLAYER_SEASON_SQL = SILVER_WITH + """
, per AS (
  SELECT season, player_id, CAST(count(*) AS INTEGER) AS n_stints FROM silver_players
  WHERE NOT regexp_matches(team, '^[0-9]TM$') GROUP BY season, player_id
)
SELECT season, n_stints, count(*) AS players FROM per GROUP BY season, n_stints
"""


def dedupe_player_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The winning source row of each stint and how many versions were seen."""
    return cleanse.dedupe_player_rows(read_raw(spark, raw_dir, "player_totals"))


DEDUPE_PLAYER_ROWS_SQL = """
WITH v AS (
  SELECT DISTINCT season, player_id, team, ingest_date, seas_id FROM player_totals
  WHERE season IS NOT NULL AND player_id IS NOT NULL AND team IS NOT NULL
)
SELECT CAST(season AS INTEGER) AS season, player_id, team,
       CAST(arg_max(seas_id, (ingest_date, seas_id)) AS BIGINT) AS seas_id,
       arg_max(ingest_date, (ingest_date, seas_id)) AS ingest_date,
       CAST(count(*) AS INTEGER) AS n_versions
FROM v GROUP BY season, player_id, team
"""


def distinct_team_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every team text in the raw rows, with its frequency and validity."""
    return audit.team_code_profile(read_raw(spark, raw_dir, "player_totals"), CURRENT_TEAMS, MARKERS)


DISTINCT_TEAM_CODES_SQL = f"""
SELECT team, count(*) AS n_rows, coalesce(team IN ({TEAMS_IN}), false) AS is_valid,
       coalesce(team IN ({MARKERS_IN}), false) AS is_marker
FROM player_totals GROUP BY team
"""


def scan_ingest_snapshot(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """The player rows of one monthly load exactly as landed (the newest by default)."""
    return audit.load_snapshot(read_raw(spark, raw_dir, "player_totals"), month)


SCAN_INGEST_SNAPSHOT_SQL = """
SELECT * FROM player_totals WHERE ingest_date = (SELECT max(ingest_date) FROM player_totals)
"""


def schema_check_report(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """Data-quality report of one monthly load against the silver contract."""
    load = audit.load_snapshot(read_raw(spark, raw_dir, "player_totals"), month)
    return checks.schema_check_report(load, SILVER_PLAYER)


def _schema_check_sql() -> str:
    parts = []
    for name, dtype in SILVER_PLAYER:
        if name in ("seas_id", "season"):
            nullish = f"{name} IS NULL"
            bad = "false"
        else:
            t = f"trim({name})"
            nullish = f"({name} IS NULL OR {t} = '' OR {t} = 'NA')"
            if dtype == "string":
                bad = "false"
            elif dtype == "double":
                bad = f"(NOT {nullish} AND TRY_CAST({t} AS DOUBLE) IS NULL)"
            else:
                bad = f"(NOT {nullish} AND TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) IS NULL)"
        parts.append(
            f"SELECT '{name}' AS column_name, '{dtype}' AS expected_type, true AS present, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {nullish}) AS n_null, count(*) FILTER (WHERE {bad}) AS n_uncastable FROM load"
        )
    return (
        "WITH load AS (SELECT * FROM player_totals WHERE ingest_date = (SELECT max(ingest_date) FROM player_totals))\n"
        + "\nUNION ALL ".join(parts)
    )


SCHEMA_CHECK_REPORT_SQL = _schema_check_sql()


def snapshot_changes(spark: SparkSession, raw_dir: str, before: str | None = None, after: str | None = None) -> DataFrame:
    """Stints added, removed or changed between two monthly silver states.

    Without months, the two newest loads are compared; they are looked up with
    one small aggregation over the load column.
    """
    raw = read_raw(spark, raw_dir, "player_totals")
    if before is None or after is None:
        months = [r[0] for r in raw.select("ingest_date").distinct().orderBy(F.desc("ingest_date")).limit(2).collect()]
        after = after or months[0]
        before = before or (months[1] if len(months) > 1 else months[0])
    if before > after:
        before, after = after, before
    return audit.load_changes(raw, before, after)


def _snapshot_changes_sql() -> str:
    cols = [c for c, _ in SILVER_PLAYER if c not in ("ingest_date", "seas_id", "season", "player_id", "team")]
    differs = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in cols)
    a_cte = silver_players_cte("__A__").replace("silver_newest", "a_newest").replace("silver_players", "state_a")
    b_cte = silver_players_cte("__B__").replace("silver_newest", "b_newest").replace("silver_players", "state_b")
    months = "(SELECT DISTINCT ingest_date FROM player_totals ORDER BY ingest_date DESC LIMIT 2)"
    a_cte = a_cte.replace("'__A__'", f"(SELECT min(ingest_date) FROM {months})")
    b_cte = b_cte.replace("'__B__'", f"(SELECT max(ingest_date) FROM {months})")
    return f"""WITH {a_cte},
{b_cte}
SELECT coalesce(b.season, a.season) AS season, coalesce(b.player_id, a.player_id) AS player_id,
       coalesce(b.team, a.team) AS team,
       CASE WHEN a.player_id IS NULL THEN 'added' WHEN b.player_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       a.pts AS pts_before, b.pts AS pts_after
FROM state_a a FULL OUTER JOIN state_b b ON a.season = b.season AND a.player_id = b.player_id AND a.team = b.team
WHERE a.player_id IS NULL OR b.player_id IS NULL OR {differs}
"""


SNAPSHOT_CHANGES_SQL = _snapshot_changes_sql()


def late_corrections_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Re-sent rows of finished seasons and the columns that changed."""
    return audit.late_corrections(read_raw(spark, raw_dir, "player_totals"))


def _late_corrections_sql() -> str:
    cols = sorted(c for c in SILVER_PLAYER_RAW_COLUMNS if c != "ingest_date")
    flags = ", ".join(
        f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in cols
    )
    return f"""
WITH v AS (SELECT DISTINCT * FROM player_totals),
l AS (
  SELECT seas_id, ingest_date, season, player_id, team, lag(ingest_date) OVER w AS prev_ingest_date,
         list_filter([{flags}], lambda x: x IS NOT NULL) AS changed
  FROM v WINDOW w AS (PARTITION BY seas_id ORDER BY ingest_date)
)
SELECT CAST(seas_id AS BIGINT) AS seas_id, ingest_date, CAST(season AS INTEGER) AS season, player_id, team,
       prev_ingest_date, array_to_string(list_sort(changed), ',') AS changed_columns
FROM l
WHERE prev_ingest_date IS NOT NULL AND season < (SELECT max(season) FROM player_totals)
"""


LATE_CORRECTIONS_AUDIT_SQL = _late_corrections_sql()


def approx_distinct_players_by_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated number of distinct players per season, from the raw rows."""
    return players.approx_distinct_players(read_raw(spark, raw_dir, "player_totals"))
