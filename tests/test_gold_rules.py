"""Trade handling, casts, checks and partition overwrite on hand-built rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from courtside.functions.casts import text_to_bool, text_to_double, text_to_int
from courtside.operators.cleanse import silver_players
from courtside.operators.games import streaks
from courtside.operators.players import shooting_percentages
from courtside.operators.roster import gold_players
from courtside.plans.publish import publish_gold_players
from courtside.sources import lake
from tests.rows import player_row, raw_players


def _gold(spark, rows, seasons=None):
    return gold_players(silver_players(raw_players(spark, rows)), seasons)


def test_trade_flags_follow_markers_per_season(spark):
    rows = [
        player_row(2025, "a", "BOS", seas_id=1),
        player_row(2025, "b", "2TM", seas_id=2),
        player_row(2025, "b", "2TM", seas_id=2),  # exact repeat of a marker
        player_row(2025, "b", "MIA", seas_id=3),
        player_row(2025, "b", "GSW", seas_id=4),
        player_row(2024, "b", "MIA", seas_id=5),
        player_row(2025, "c", "2TM", seas_id=6),
        player_row(2025, "c", "XXX", seas_id=7),
        player_row(2025, "c", "DAL", seas_id=8),
        player_row(2025, "d", "5TM", seas_id=9),
        player_row(2025, "d", "LAL", seas_id=10),
        player_row(2025, "e", None, seas_id=11),
        player_row(2025, None, "3TM", seas_id=12),
        player_row(2025, None, "NYK", seas_id=13),
        player_row(2025, "f", "MULTI", seas_id=14),
    ]
    got = {(r.season, r.player_id, r.team): (r.changed_team, r.team_count) for r in _gold(spark, rows).collect()}
    assert got == {
        (2025, "a", "BOS"): (0, 1),
        (2025, "b", "MIA"): (1, 1),
        (2025, "b", "GSW"): (1, 1),
        (2024, "b", "MIA"): (0, 1),
        (2025, "c", "DAL"): (1, 1),
        (2025, "d", "LAL"): (0, 1),
    }


def test_newest_load_then_largest_row_id_wins(spark):
    rows = [
        player_row(2026, "p", "BOS", ingest_date="2026-01", seas_id=5, pts="10"),
        player_row(2026, "p", "BOS", ingest_date="2026-02", seas_id=4, pts="20"),
        player_row(2026, "p", "BOS", ingest_date="2026-02", seas_id=6, pts="30"),
        player_row(2026, "p", "BOS", ingest_date="2026-03", seas_id=1, pts="40"),
    ]
    raw = raw_players(spark, rows)
    assert [r.pts for r in silver_players(raw).collect()] == [40.0]
    assert [r.pts for r in silver_players(raw, "2026-02").collect()] == [30.0]


def test_lenient_casts(spark):
    values = ["82", " 82 ", "82.0", "82.7", "1e2", "NA", "", "3000000000", ".456", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(text_to_int("v").alias("i"), text_to_double("v").alias("d")).collect()
    assert [r.i for r in got] == [82, 82, 82, 82, 100, None, None, None, 0, None]
    assert [r.d for r in got][:4] == [82.0, 82.0, 82.0, 82.7]
    assert got[5].d is None and got[6].d is None and got[8].d == 0.456
    flags = spark.createDataFrame([("TRUE",), ("FALSE",), ("NA",), (" TRUE ",), (None,)], "v string")
    assert [r[0] for r in flags.select(text_to_bool("v")).collect()] == [True, False, None, True, None]


def test_empty_season_raises_and_writes_nothing(spark, tmp_path):
    silver = silver_players(raw_players(spark, [player_row(2025, "a", "BOS")]))
    target = str(tmp_path / "gold")
    with pytest.raises(ValueError):
        publish_gold_players(silver, target, [2025, 2030])
    assert not os.path.exists(target)


def test_dynamic_overwrite_replaces_only_written_partitions(spark, tmp_path):
    target = str(tmp_path / "gold")
    first = [player_row(2024, "a", "BOS", pts="1"), player_row(2025, "b", "BOS", pts="2"), player_row(2025, "c", "MIA", pts="3")]
    lake.write_gold_player(_gold(spark, first), target)
    lake.write_gold_player(_gold(spark, [player_row(2025, "z", "BOS", pts="9")]), target)
    got = sorted((r.season, r.team, r.player_id, r.pts) for r in lake.read_gold_players(spark, target).collect())
    assert got == [(2024, "BOS", "a", 1.0), (2025, "BOS", "z", 9.0), (2025, "MIA", "c", 3.0)]


def test_partition_scan_prunes_and_keeps_columns(spark, tmp_path):
    target = str(tmp_path / "gold")
    lake.write_gold_player(_gold(spark, [player_row(2024, "a", "BOS"), player_row(2025, "b", "MIA")]), target)
    part = lake.scan_partition(spark, target, season=2025, team="MIA")
    assert [(r.season, r.team, r.player_id) for r in part.collect()] == [(2025, "MIA", "b")]
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "season" in plan and "team" in plan
    assert lake.scan_partition(spark, target, season=1999, team="BOS").count() == 0


def test_latest_file_ignores_newer_notes(spark):
    import datetime as dt

    listing = spark.createDataFrame(
        [
            ("s/ingest_date=2026-01/playerdata/part-0.parquet", "playerdata", "2026-01", dt.datetime(2026, 1, 1, 10)),
            ("s/ingest_date=2026-01/playerdata/part-1.parquet", "playerdata", "2026-01", dt.datetime(2026, 1, 2, 10)),
            ("s/ingest_date=2026-01/playerdata/notes.txt", "playerdata", "2026-01", dt.datetime(2026, 1, 9, 10)),
            ("s/ingest_date=2026-01/teamdata/_SUCCESS", "teamdata", "2026-01", dt.datetime(2026, 1, 9, 10)),
        ],
        "path string, dataset string, ingest_date string, modification_time timestamp",
    )
    got = [(r.dataset, r.path) for r in lake.latest_files(listing).collect()]
    assert got == [("playerdata", "s/ingest_date=2026-01/playerdata/part-1.parquet")]


def test_scan_latest_file_raises_without_parquet(spark, tmp_path):
    (tmp_path / "only.txt").write_text("made up note for the test")
    with pytest.raises(ValueError):
        lake.scan_latest_file(spark, str(tmp_path))


def test_streaks_example(spark):
    import datetime as dt

    outcomes = "WWLWWWLL"
    rows = [
        (i, dt.date(2025, 11, 1 + i), 2026, "BOS", "NYK", True, 100 if o == "W" else 90, 95, 0, 100, dt.datetime(2025, 11, 1))
        for i, o in enumerate(outcomes)
    ]
    sides = spark.createDataFrame(
        rows,
        "game_id bigint, game_date date, season int, abbreviation string, opp_abbreviation string, is_home boolean, "
        "pts int, opp_pts int, overtimes int, poss int, loaded_at timestamp",
    )
    got = [(r.outcome, r.length) for r in streaks(sides).orderBy("streak_no").collect()]
    assert got == [("W", 2), ("L", 1), ("W", 3), ("L", 2)]


def test_shooting_is_a_ratio_of_sums(spark):
    gold = spark.createDataFrame(
        [("a", 2025, 1.0, 1.0), ("a", 2025, 1.0, 9.0), ("b", 2025, 0.0, 0.0)],
        "player_id string, season int, fg double, fga double",
    )
    for c in ["x2p", "x2pa", "x3p", "x3pa", "ft", "fta"]:
        gold = gold.withColumn(c, F.lit(0.0))
    got = {r.player_id: r.fg_pct for r in shooting_percentages(gold).collect()}
    assert got == {"a": 0.2, "b": None}


def test_scan_latest_file_reads_the_newest_parquet(spark, tmp_path):
    old_dir, new_dir = str(tmp_path / "a"), str(tmp_path / "b")
    spark.createDataFrame([(1,)], "v int").coalesce(1).write.parquet(old_dir)
    spark.createDataFrame([(2,)], "v int").coalesce(1).write.parquet(new_dir)
    for folder, stamp in ((old_dir, 1_700_000_000), (new_dir, 1_700_000_500)):
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (stamp, stamp))
    note = tmp_path / "b" / "notes.txt"
    note.write_text("made up note for the test, newer than every data file")
    os.utime(note, (1_800_000_000, 1_800_000_000))
    assert [r.v for r in lake.scan_latest_file(spark, str(tmp_path)).collect()] == [2]


def test_schema_check_blocks_missing_columns_and_reports_them(spark):
    from courtside.contracts import SILVER_PLAYER
    from courtside.operators.checks import assert_schema, schema_check_report
    from tests.rows import player_row, raw_players

    raw = raw_players(spark, [player_row(2025, "a", "BOS", g="12.0", pts="x1")]).drop("pf")
    with pytest.raises(ValueError, match="pf"):
        assert_schema(raw, SILVER_PLAYER)
    report = {r.column_name: r for r in schema_check_report(raw, SILVER_PLAYER).collect()}
    assert report["pf"].present is False
    assert report["g"].n_uncastable == 0 and report["pts"].n_uncastable == 1
    assert report["ast"].n_null == 1


def test_silver_publish_writes_its_quality_report(spark, tiny, tmp_path):
    from courtside.plans.publish import publish_silver_players
    from courtside.sources.raw import read_raw

    result = publish_silver_players(read_raw(spark, tiny, "player_totals"), str(tmp_path / "silver"))
    quality = {r.column_name: r.n_rows for r in result.quality.collect()}
    assert len(quality) == 36 and len(set(quality.values())) == 1
    assert os.path.isdir(str(tmp_path / "silver" / f"ingest_date={result.month}" / "_quality" / "playerdata"))
