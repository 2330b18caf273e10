"""Archives to bronze to silver, bronze readers, casts and serving SQL."""

from __future__ import annotations

import csv
import io
import json
import zipfile
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from courtside.contracts import PLAYER_CASTS
from courtside.operators.cleanse import cast_in_place, cast_player, impute, silver_players, silver_teams
from courtside.plans import player_reports, publish, refresh, serving, team_reports
from courtside.operators.roster import gold_players
from courtside.sources import archives, lake
from courtside.sources.raw import read_raw
from tests.rows import RAW_PLAYER_COLUMNS


def _csv_rows(raw_dir):
    files = pd.read_parquet(f"{raw_dir}/source_archives.parquet")
    out = []
    for path, content in zip(files.path, files.content):
        if not path.endswith(".zip"):
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            data = zf.read("csv/Player Totals.csv")
        except (zipfile.BadZipFile, KeyError):
            continue
        month = path.split("ingest_month=")[1][:7]
        lines = data.decode("utf-8").lstrip("﻿").replace("\r\n", "\n").split("\n")
        header = next(csv.reader([lines[0]]))
        for line in lines[1:]:
            fields = next(csv.reader([line])) if line else []
            if line and len(fields) == len(header):
                out.append({**dict(zip(header, fields)), "ingest_date": month})
    return pd.DataFrame(out)


def test_silver_from_archives_matches_a_pandas_rebuild(spark, tiny):
    rows = _csv_rows(tiny)
    rows["seas_id_n"] = pd.to_numeric(rows.seas_id.str.strip(), errors="coerce")
    rows["season_n"] = pd.to_numeric(rows.season.str.strip(), errors="coerce")
    rows = rows.dropna(subset=["season_n", "player_id", "team"])
    newest = rows.sort_values(["ingest_date", "seas_id_n"]).groupby(["season_n", "player_id", "team"]).tail(1)
    expect = {(int(r.season_n), r.player_id, r.team): r.pts for r in newest.itertuples()}
    got = publish.silver_players_from_archives(spark, tiny).collect()
    got_keys = {(r.season, r.player_id, r.team): r.pts for r in got}
    assert got_keys.keys() == expect.keys()
    for k, pts in expect.items():
        try:
            want = float(pts.strip())
        except ValueError:
            want = None
        assert got_keys[k] == want


def test_bronze_json_lines_read_as_text(spark, tmp_path):
    # Made-up rows for the test.
    lines = [json.dumps({"season": 2025, "team": "BOS", "w": "50"}), "", json.dumps({"season": "2024", "team": "MIA"})]
    landed = spark.createDataFrame(
        [("2026-01", "a.zip", "json/teams.json", "teams.json", 0, 1, lines[0], "\n".join(lines), 10)],
        "ingest_date string, archive string, member string, dataset string, slice int, first_line bigint, header string, content string, n_bytes bigint",
    )
    root = str(tmp_path / "bronze")
    archives.land_bronze(landed, root)
    rows, quarantine = archives.read_bronze_table(spark, root, "teams.json", ["season", "team", "w"], "2026-01", fmt="json")
    assert quarantine is None
    got = sorted((r.line_number, r.season, r.team, r.w) for r in rows.collect())
    assert got == [(1, "2025", "BOS", "50"), (3, "2024", "MIA", None)]


def test_casts_keep_order_and_pass_unlisted_columns(spark):
    cols = ["extra"] + [c for c, _ in PLAYER_CASTS]
    df = spark.createDataFrame([tuple(["x"] + ["12.0"] * len(PLAYER_CASTS))], ", ".join(f"{c} string" for c in cols))
    out = cast_player(df)
    assert out.columns == cols
    row = out.first()
    assert row.extra == "x" and row.g == 12 and row.pts == 12.0 and row.player_id == "12.0"
    dated = cast_in_place(spark.createDataFrame([("2025-11-03",), ("nope",)], "d string"), [("d", "date")])
    assert [str(r.d) if r.d else None for r in dated.collect()] == ["2025-11-03", None]


def test_impute_by_group_and_constant(spark):
    df = spark.createDataFrame(
        [(2025, 20.0, None), (2025, None, "PG"), (2025, 30.0, None), (2024, None, None)],
        "season int, age double, pos string",
    )
    out = impute(df, constants={"pos": "UNK"}, means=["age"], by=["season"])
    got = sorted((r.season, r.age, r.pos) for r in out.collect())
    assert got == [(2024, None, "UNK"), (2025, 20.0, "UNK"), (2025, 25.0, "PG"), (2025, 30.0, "UNK")]


def test_snapshot_scan_reads_the_newest_month(spark, tiny, tmp_path):
    raw = read_raw(spark, tiny, "player_totals")
    root = str(tmp_path / "silver")
    publish.publish_silver_players(raw, root, "2025-12")
    publish.publish_silver_players(raw, root, "2026-01")
    assert lake.snapshot_months(spark, root) == ["2025-12", "2026-01"]
    newest = lake.scan_snapshot(spark, root)
    assert newest.agg(F.max("ingest_date")).first()[0] <= "2026-01"
    assert newest.count() == lake.read_silver_players(spark, root, "2026-01").count()


def test_query_gold_over_published_tables(spark, tiny, tmp_path):
    players = silver_players(read_raw(spark, tiny, "player_totals"))
    teams = silver_teams(read_raw(spark, tiny, "team_summaries"), read_raw(spark, tiny, "team_per_game"))
    proot, troot = str(tmp_path / "p"), str(tmp_path / "t")
    publish.backfill_gold(players, teams, proot, troot, 2024, 2025)
    df = serving.query_gold(
        spark, proot, troot,
        "SELECT p.season, count(*) AS n FROM gold_players p JOIN gold_teams t "
        "ON p.season = t.season AND p.team = t.abbreviation WHERE p.season = :s GROUP BY p.season",
        {"s": 2025},
    )
    assert [r.season for r in df.collect()] == [2025]


def test_dashboard_functions_answer_like_the_reports(spark, tiny, tmp_path):
    players = silver_players(read_raw(spark, tiny, "player_totals"))
    teams = silver_teams(read_raw(spark, tiny, "team_summaries"), read_raw(spark, tiny, "team_per_game"))
    roots = str(tmp_path / "p"), str(tmp_path / "t")
    publish.publish_all_gold(players, teams, *roots)
    serving.open_gold(spark, *roots)
    for sql, report in (
        ("SELECT * FROM top_scorers()", player_reports.top_scorers_since_2016),
        ("SELECT * FROM three_point_leaders(10)", player_reports.top_three_point_percentage),
        ("SELECT * FROM team_points_trend(10)", team_reports.team_points_trend_last_ten),
    ):
        got, want = (sorted(map(tuple, df.collect()), key=repr) for df in (spark.sql(sql), report(spark, tiny)))
        assert got == want and want
    plan = spark.sql("SELECT * FROM top_scorers(2020, 5)")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(season" in plan and ">= 2020" in plan
    assert publish.publish_all_gold(players, teams, *roots) == 0


def test_team_silver_from_bronze_reports_absent_measures(spark, tiny, tmp_path):
    files = spark.read.parquet(f"{tiny}/source_archives.parquet")
    landed, _ = archives.bronze_members(files)
    bronze = str(tmp_path / "bronze")
    archives.land_bronze(landed, bronze)
    month = max(r[0] for r in landed.select("ingest_date").distinct().collect())
    path, missing = publish.bronze_to_silver_teams(spark, bronze, str(tmp_path / "silver"), month)
    teams = lake.read_silver_teams(spark, str(tmp_path / "silver"), month)
    summaries, _ = archives.read_bronze_table(spark, bronze, "Team Summaries.csv", ["season", "abbreviation"], month, upto=True)
    keys = summaries.select(F.trim("season").try_cast("int").alias("season"), F.upper(F.trim("abbreviation")).alias("a"))
    assert teams.count() == keys.distinct().count() > 0
    assert teams.select("season", "abbreviation").distinct().count() == teams.count()
    assert "summaries.ts_percent" in missing and "summaries.w" not in missing


def test_silver_continues_from_the_last_snapshot(spark, tiny, tmp_path):
    landed, _ = archives.bronze_members(read_raw(spark, tiny, "source_archives"))
    bronze, silver = str(tmp_path / "bronze"), str(tmp_path / "silver")
    archives.land_bronze(landed, bronze)
    months = sorted(r[0] for r in archives.read_slices(spark, bronze).select("ingest_date").distinct().collect())
    publish.bronze_to_silver_players(spark, bronze, silver, months[-2])
    publish.bronze_to_silver_players(spark, bronze, str(tmp_path / "full"), months[-1])
    # What the earlier loads held no longer matters: they are landed again without a line.
    emptied = landed.filter(F.col("ingest_date") <= months[-2]).withColumn("content", F.lit("")).withColumn("header", F.lit(""))
    archives.land_bronze(emptied, bronze)
    publish.bronze_to_silver_players(spark, bronze, silver, months[-1])
    got, want = (sorted(map(tuple, lake.read_silver_players(spark, root, months[-1]).collect()), key=repr) for root in (silver, str(tmp_path / "full")))
    assert got == want and len(want) > 0


def test_backfill_continues_where_it_stopped(spark, tiny, tmp_path):
    players = silver_players(read_raw(spark, tiny, "player_totals"))
    teams = silver_teams(read_raw(spark, tiny, "team_summaries"), read_raw(spark, tiny, "team_per_game"))
    roots = str(tmp_path / "p"), str(tmp_path / "t")
    first = publish.backfill_gold(players, teams, *roots, 2023, 2024, seasons_per_write=1)
    files = lambda: {p: p.stat().st_mtime_ns for root in roots for p in Path(root).rglob("*.parquet")}
    before = files()
    rest = publish.backfill_gold(players, teams, *roots, 2023, 2025, seasons_per_write=1)
    assert before.items() <= files().items() and rest == len({p.parent for p in files()} - {p.parent for p in before}) > 0
    assert first == len({p.parent for p in before}) and publish.backfill_gold(players, teams, *roots, 2023, 2025) == 0
    # A player whose only season in a team is taken back leaves the table, with the partition if it was the last one.
    gone = lake.read_gold_players(spark, roots[0]).filter("season = 2025").first().team
    publish.backfill_gold(players.filter(~((F.col("season") == 2025) & (F.col("team") == gone))), teams, *roots, 2025, 2025)
    left = lake.read_gold_players(spark, roots[0]).filter("season = 2025")
    assert left.filter(F.col("team") == gone).count() == 0 and left.count() > 0


def test_monthly_refresh_changes_nothing_when_repeated(spark, tiny, tmp_path):
    files, where = read_raw(spark, tiny, "source_archives"), refresh.Lake(str(tmp_path / "lake"))
    month = refresh.refresh_month(spark, files, where)
    ask = lambda: sorted(map(tuple, serving.query_gold(spark, where.gold_players, where.gold_teams, refresh.TEAM_SEASONS).collect()), key=repr)
    first, gold = ask(), {p: p.stat().st_mtime_ns for p in Path(where.root, "gold").rglob("*.parquet")}
    assert refresh.refresh_month(spark, files, where) == month
    assert ask() == first and first and gold == {p: p.stat().st_mtime_ns for p in Path(where.root, "gold").rglob("*.parquet")}
    # The same answer straight from the parsed lines, without any stored table.
    landed, _ = archives.bronze_members(files)
    lines, _ = archives.parse_csv_members(landed.filter("member = 'csv/Player Totals.csv'"), ["seas_id", "season", *[c for c in RAW_PLAYER_COLUMNS if c not in ("seas_id", "season", "ingest_date")]], carry=["ingest_date"])
    rows = gold_players(silver_players(lines.withColumn("season", F.col("season").cast("int")).withColumn("seas_id", F.col("seas_id").cast("long")).replace("", None))).collect()
    points = {}
    for r in rows:
        points.setdefault((r.season, r.team), []).append((r.player_id, r.pts))
    for season, team, players, pts, top, *_ in first:
        own = points.get((season, team), [])
        known = [(-p, i) for i, p in own if p is not None]
        assert players == len(own) and top == (min(known)[1] if known else None) and (pts or 0) == -sum(p for p, _ in known)
