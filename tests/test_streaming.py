"""Streaming merges: restarts, replays and late rows give the batch answer."""

from __future__ import annotations

from datetime import date, datetime

from courtside.operators import games
from courtside.operators.cleanse import silver_players
from courtside.plans.publish import upsert_silver_month
from courtside.sources.raw import read_raw
from courtside.streaming import games as game_streams
from courtside.streaming import merge
from courtside.streaming import players as player_streams


def _land(df, folder, n):
    df.coalesce(1).write.parquet(f"{folder}/delivery={n:04d}")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_game_upsert_survives_restart_and_replay(spark, odd, tmp_path):
    raw = read_raw(spark, odd, "team_games")
    months = sorted(r[0] for r in raw.select("ingest_date").distinct().collect())
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    current, checkpoint = f"{work}/current", f"{work}/checkpoint"
    # Deliver the newest month first: late rows and corrections arrive out of order.
    order = [months[-1], *months[:-1]]
    _land(raw.filter(raw.ingest_date.isin(order[:2])), landing, 0)
    game_streams.start_game_upsert(spark, landing, current, checkpoint).awaitTermination()
    for i, m in enumerate(order[2:], start=1):
        _land(raw.filter(raw.ingest_date == m), landing, i)
    game_streams.start_game_upsert(spark, landing, current, checkpoint).awaitTermination()
    _land(raw.filter(raw.ingest_date == order[0]), landing, 99)
    game_streams.start_game_upsert(spark, landing, current, checkpoint).awaitTermination()
    assert _rows(game_streams.read_current_games(spark, current)) == _rows(games.current_sides(raw))


def test_standings_stream_equals_batch(spark, tiny, tmp_path):
    raw = read_raw(spark, tiny, "team_games")
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for i, m in enumerate(sorted(r[0] for r in raw.select("ingest_date").distinct().collect())):
        _land(raw.filter(raw.ingest_date == m), landing, i)
    game_streams.start_team_standings(spark, landing, f"{work}/current", f"{work}/standings", f"{work}/ck").awaitTermination()
    got = game_streams.read_result(spark, f"{work}/standings", game_streams.STANDINGS_COLUMNS)
    assert _rows(got) == _rows(games.standings_from_games(games.game_sides(raw)))


def test_player_landing_equals_silver(spark, tiny, tmp_path):
    raw = read_raw(spark, tiny, "player_totals")
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    months = sorted(r[0] for r in raw.select("ingest_date").distinct().collect())
    for i, m in enumerate(months + months[:1]):
        _land(raw.filter(raw.ingest_date == m), landing, i)
    player_streams.start_player_landing(spark, landing, f"{work}/silver", f"{work}/ck").awaitTermination()
    assert _rows(player_streams.read_silver(spark, f"{work}/silver")) == _rows(silver_players(raw))


def test_game_moved_to_another_month_leaves_no_old_row(spark, tmp_path):
    side = lambda day, hour: (1, date(*day), 2024, "BOS", "NYK", True, 100, 90, 0, 95, datetime(2024, 3, 1, hour), "2024-03")
    landing, current, result = (str(tmp_path / name) for name in ("landing", "current", "daily"))
    for n, day in enumerate([(2024, 1, 31), (2024, 2, 1)]):
        _land(spark.createDataFrame([side(day, n)], game_streams.GAME_ROW_SCHEMA), landing, n)
        game_streams.start_daily_points(spark, landing, current, result, str(tmp_path / "checkpoint")).awaitTermination()
    assert [r.game_date for r in game_streams.read_current_games(spark, current).collect()] == [date(2024, 2, 1)]
    assert [r.game_date for r in game_streams.read_result(spark, result, game_streams.DAILY_COLUMNS).collect()] == [date(2024, 2, 1)]


def test_games_without_a_date_or_season_stay(spark, tmp_path):
    def side(game, day, season):
        return (game, day, season, "BOS", "NYK", True, 100, 90, 0, 95, datetime(2024, 3, 1), "2024-03")

    rows = [side(1, None, 2024), side(2, None, 2024), side(3, None, None), side(4, date(2024, 3, 1), None), side(1, None, 2024)]
    landing, current, result = (str(tmp_path / name) for name in ("landing", "current", "daily"))
    for n, row in enumerate(rows):  # the last delivery repeats the first
        _land(spark.createDataFrame([row], game_streams.GAME_ROW_SCHEMA), landing, n)
    game_streams.start_daily_points(spark, landing, current, result, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(r.game_id for r in game_streams.read_current_games(spark, current).collect()) == [1, 2, 3, 4]
    daily = game_streams.read_result(spark, result, game_streams.DAILY_COLUMNS).collect()
    assert {(r.game_date, r.games) for r in daily} == {(None, 3), (date(2024, 3, 1), 1)}


def _files(folder):
    return {str(f) for f in folder.rglob("*.parquet")}


def test_many_files_are_one_batch_and_a_replay_writes_nothing(spark, tmp_path):
    # Games made up for the test.
    side = lambda game: (game, date(2024, 1, game), 2024, "BOS", "NYK", True, 100, 90, 0, 95, datetime(2024, 3, 1), "2024-03")
    landing, current, checkpoint = (str(tmp_path / name) for name in ("landing", "current", "checkpoint"))
    for n in (1, 2, 3):
        _land(spark.createDataFrame([side(n)], game_streams.GAME_ROW_SCHEMA), landing, n)
    game_streams.start_game_upsert(spark, landing, current, checkpoint).awaitTermination()
    assert [f.name for f in (tmp_path / "checkpoint/commits").iterdir() if f.name.isdigit()] == ["0"]
    before = _files(tmp_path / "current")
    _land(spark.createDataFrame([side(1)], game_streams.GAME_ROW_SCHEMA), landing, 4)
    game_streams.start_game_upsert(spark, landing, current, checkpoint).awaitTermination()
    assert before and _files(tmp_path / "current") == before


def test_merging_a_month_again_writes_nothing(spark, tmp_path):
    # A stint made up for the test; its measures are unknown.
    row = {"seas_id": 1, "season": 2024, "player_id": "p", "team": "BOS", "ingest_date": "2024-03"}
    raw = spark.createDataFrame([tuple(row.get(c) for c in player_streams.PLAYER_ROW_SCHEMA.names)], player_streams.PLAYER_ROW_SCHEMA)
    upsert_silver_month(spark, raw, str(tmp_path / "silver"), "2024-03")
    before = _files(tmp_path / "silver")
    assert upsert_silver_month(spark, raw, str(tmp_path / "silver"), "2024-03").count() == 1
    assert before and _files(tmp_path / "silver") == before


def test_a_merge_compares_few_columns(spark, tmp_path, monkeypatch):
    # A game made up for the test.
    side = (1, date(2024, 1, 1), 2024, "BOS", "NYK", True, 100, 90, 0, 95, datetime(2024, 3, 1), "2024-03")
    batch = spark.createDataFrame([side], game_streams.GAME_ROW_SCHEMA)
    compared, staged = [], merge.staged
    monkeypatch.setattr(merge, "staged", lambda df, *rest: compared.append(set(df.columns)) or staged(df, *rest))
    for _ in range(2):
        game_streams.upsert_game_batch(batch, str(tmp_path / "current"))
    assert len(compared) == 1 and not compared[0] & {"pts", "opp_pts", "poss", "abbreviation"}
    assert game_streams.read_current_games(spark, str(tmp_path / "current")).count() == 1


def test_a_new_result_gets_every_group(spark, tmp_path):
    source = spark.createDataFrame([(2023, "BOS"), (2024, "BOS"), (2024, "BOS")], "season int, team string")
    count = lambda rows: rows.groupBy("season", "team").count()
    merge.replace_groups(source, source.filter("season = 2024").select("season").distinct(), count, str(tmp_path / "result"), ["season"])
    assert _rows(spark.read.parquet(str(tmp_path / "result")).select("season", "count")) == [(2023, 1), (2024, 2)]


def test_daily_totals_take_few_folders_and_lose_emptied_ones(spark, tmp_path):
    # Games made up for the test: one a year, of which the only one of the 1990s moves to another decade.
    side = lambda game, year, hour: (game, date(year, 1, 1), 2024, "BOS", "NYK", True, 100, 90, 0, 95, datetime(2024, 3, 1, hour), "2024-03")
    landing, current, result = (str(tmp_path / name) for name in ("landing", "current", "daily"))
    for n, rows in enumerate([[side(1, 1999, 0), *[side(y, y, 0) for y in range(2000, 2020)]], [side(1, 2020, 1)]]):
        _land(spark.createDataFrame(rows, game_streams.GAME_ROW_SCHEMA), landing, n)
        game_streams.start_daily_points(spark, landing, current, result, str(tmp_path / "checkpoint")).awaitTermination()
    days = [r.game_date.year for r in game_streams.read_result(spark, result, game_streams.DAILY_COLUMNS).collect()]
    assert sorted(days) == list(range(2000, 2021))
    assert len([f for f in (tmp_path / "daily").iterdir() if f.is_dir()]) == 4


def test_a_refresh_skips_files_outside_the_range_of_its_groups(spark, tmp_path):
    spark.range(10).selectExpr("id as day", "0 as part").write.parquet(str(tmp_path / "source"))
    source, plans = spark.read.parquet(str(tmp_path / "source")), []

    def compute(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows.groupBy("day", "part").count()

    for days in ("day < 9", "day in (3, 5)"):
        merge.replace_groups(source, source.filter(days), compute, str(tmp_path / "result"), ["part"])
    assert "GreaterThanOrEqual(day,3)" in plans[1] and "LessThanOrEqual(day,5)" in plans[1]
    assert _rows(spark.read.parquet(str(tmp_path / "result")).select("day", "count")) == [(n, 1) for n in range(10)]
