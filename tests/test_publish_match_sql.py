"""Publishing jobs write, read back, and equal their reference SQL."""

from __future__ import annotations

import pytest

from courtside.plans import publish as pb
from tests.compare import assert_same, duck

CASES = [
    (pb.silver_players_from_bronze, pb.SILVER_PLAYERS_FROM_BRONZE_SQL),
    (pb.silver_teams_from_bronze, pb.SILVER_TEAMS_FROM_BRONZE_SQL),
    (pb.gold_players_for_season, pb.GOLD_PLAYERS_FOR_SEASON_SQL),
    (pb.gold_teams_for_season, pb.GOLD_TEAMS_FOR_SEASON_SQL),
    (pb.backfill_gold_seasons, pb.BACKFILL_GOLD_SEASONS_SQL),
    (pb.silver_upsert_new_month, pb.SILVER_UPSERT_NEW_MONTH_SQL),
    (pb.scan_season_team_partition, pb.SCAN_SEASON_TEAM_PARTITION_SQL),
    (pb.latest_silver_file, pb.LATEST_SILVER_FILE_SQL),
]


@pytest.mark.parametrize("which", ["tiny", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_publish_matches_sql(spark, request, which, job, sql):
    raw_dir = request.getfixturevalue(which)
    assert_same(job(spark, raw_dir), duck(raw_dir), sql, job.__name__)


def test_upsert_twice_changes_nothing(spark, tiny):
    from courtside.plans.publish import upsert_silver_month
    from courtside.session import new_work_folder
    from courtside.sources import lake
    from courtside.contracts import SILVER_PLAYER
    from courtside.sources.raw import read_raw

    raw = read_raw(spark, tiny, "player_totals")
    table = new_work_folder(spark, "upsert-twice")
    months = [r[0] for r in raw.select("ingest_date").distinct().orderBy("ingest_date").collect()]
    for m in months:
        upsert_silver_month(spark, raw, table, m)
    once = sorted(map(tuple, lake.read_table(spark, table, SILVER_PLAYER).collect()), key=repr)
    upsert_silver_month(spark, raw, table, months[-1])
    upsert_silver_month(spark, raw, table, months[0])
    twice = sorted(map(tuple, lake.read_table(spark, table, SILVER_PLAYER).collect()), key=repr)
    assert once == twice


def test_ad_hoc_sql_runs_over_gold_views(spark, tiny):
    df = pb.ad_hoc_gold_sql(spark, tiny, "SELECT season, count(*) AS n FROM gold_players WHERE season >= :s GROUP BY season", {"s": 2020})
    assert all(r.season >= 2020 and r.n > 0 for r in df.collect())
