"""Reads that keep partition columns and open no more folders than they need."""

from __future__ import annotations

from courtside.operators.cleanse import silver_players
from courtside.operators.roster import gold_players
from courtside.plans import player_reports
from courtside.sources import lake
from courtside.sources.raw import read_raw
from tests.compare import rows_of_spark


def _table(spark, path):
    rows = [(s, t, s * 10) for s in range(2000, 2010) for t in ("BOS", "LAL", None)]
    spark.createDataFrame(rows, "season int, team string, n int").write.partitionBy("season", "team").parquet(path)
    return spark.read.option("basePath", path).parquet(path)


def test_only_touched_partitions_are_read(spark, tmp_path):
    table = _table(spark, str(tmp_path / "t"))
    touched = spark.createDataFrame([(2003, "BOS"), (2004, "BOS")], "season int, team string")
    got = lake.in_partitions(table, touched, ["season", "team"])
    assert {(r.season, r.team) for r in got.collect()} == {(2003, "BOS"), (2004, "BOS")}
    filters = next(line for line in got._jdf.queryExecution().toString().splitlines() if "PartitionFilters: [" in line)
    assert "season" in filters.split("PartitionFilters:")[1] and "2003" in filters.split("PartitionFilters:")[1]


def test_newest_file_keeps_partition_columns(spark, tmp_path):
    _table(spark, str(tmp_path / "t"))
    got = lake.scan_latest_file(spark, str(tmp_path / "t"))
    assert {"season", "team", "n"} <= set(got.columns)


def test_comparison_takes_players_seasons_and_teams(spark, tiny):
    every = player_reports.compare_top_scorers(spark, tiny).collect()
    one = every[0]
    got = player_reports.compare_top_scorers(spark, tiny, ids=[one.player_id], seasons=[one.season]).collect()
    assert got == [one]
    assert player_reports.compare_top_scorers(spark, tiny, ids=[one.player_id], teams=["none"]).count() == 0


def test_gold_from_whole_seasons_of_players_takes_one_shuffle(spark, tiny):
    raw = read_raw(spark, tiny, "player_totals")
    gold = gold_players(silver_players(raw, by_player=True))
    assert gold._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert rows_of_spark(gold) == rows_of_spark(gold_players(silver_players(raw)))


def test_rows_of_partitions_are_found_without_a_shuffle(spark, tmp_path):
    spark.range(100).selectExpr("cast(id % 5 as int) as season", "id").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    found = lake.match_rows(rows, spark.createDataFrame([(1,), (None,)], "season int"), ["season"], few=True)
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 20
