"""Laws the tables and reports must obey on the dirty copy of the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtside.functions.codes import MARKERS
from courtside.operators import games
from courtside.operators.cleanse import silver_players, silver_teams
from courtside.operators.roster import gold_players
from courtside.plans import game_reports, player_reports, publish
from courtside.plans.layers import gold_player_rows, scored_game_sides
from courtside.session import new_work_folder
from courtside.sources import lake
from courtside.sources.raw import read_raw


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_gold_has_no_markers_and_team_count_one(spark, odd):
    gold = gold_player_rows(spark, odd)
    assert gold.filter(F.col("team").isin(list(MARKERS)) | (F.col("team_count") != 1)).count() == 0


def test_silver_has_one_row_per_stint(spark, odd):
    silver = silver_players(read_raw(spark, odd, "player_totals"))
    assert silver.count() == silver.select("season", "player_id", "team").distinct().count()


def test_backfill_equals_union_of_single_seasons(spark, tiny):
    raw = read_raw(spark, tiny, "player_totals")
    players = silver_players(raw)
    teams = silver_teams(read_raw(spark, tiny, "team_summaries"), read_raw(spark, tiny, "team_per_game"))
    work = new_work_folder(spark, "law-backfill")
    publish.backfill_gold(players, teams, f"{work}/all/p", f"{work}/all/t", 2023, 2025)
    for s in (2023, 2024, 2025):
        publish.publish_gold_players(players, f"{work}/one/p", [s])
    once = lake.read_gold_players(spark, f"{work}/all/p")
    each = lake.read_gold_players(spark, f"{work}/one/p")
    assert _rows(once) == _rows(each)
    assert _rows(once) == _rows(gold_players(players, [2023, 2024, 2025]))


def test_backfill_leaves_other_seasons_untouched(spark, tiny):
    raw = read_raw(spark, tiny, "player_totals")
    players = silver_players(raw)
    teams = silver_teams(read_raw(spark, tiny, "team_summaries"), read_raw(spark, tiny, "team_per_game"))
    work = new_work_folder(spark, "law-untouched")
    publish.backfill_gold(players, teams, f"{work}/p", f"{work}/t", 2020, 2021)
    before = _rows(lake.read_gold_players(spark, f"{work}/p").filter(F.col("season") == 2020))
    publish.backfill_gold(players, teams, f"{work}/p", f"{work}/t", 2021, 2022)
    after = _rows(lake.read_gold_players(spark, f"{work}/p").filter(F.col("season") == 2020))
    assert before == after


def test_streak_lengths_sum_to_games(spark, odd):
    sides = scored_game_sides(spark, odd)
    per_team = sides.groupBy("abbreviation", "season").agg(F.count(F.lit(1)).alias("n"))
    total = games.streaks(sides).groupBy("abbreviation", "season").agg(F.sum("length").alias("n"))
    assert _rows(per_team) == _rows(total)


def test_results_survive_repartitioning(spark, odd):
    before = _rows(player_reports.season_stat_leaders(spark, odd))
    streaks_before = _rows(game_reports.win_loss_streaks(spark, odd))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _rows(player_reports.season_stat_leaders(spark, odd)) == before
        assert _rows(game_reports.win_loss_streaks(spark, odd)) == streaks_before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_marker_rows_sum_their_stints_when_untouched(spark, tiny):
    from courtside.plans import silver_reports

    rec = silver_reports.trade_stint_reconciliation(spark, tiny)
    assert rec.count() > 0
    assert rec.filter(F.col("consistent")).count() > rec.count() // 2
