"""The physical plans: pruning, pushdown and where Python runs."""

from __future__ import annotations

from courtside.plans import game_reports, player_reports, silver_reports, team_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, tiny):
    plan = _plan(player_reports.top_scorers_since_2016(spark, tiny))
    assert "ReadSchema" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "fg_percent" not in read_schema and "pts" in read_schema


def test_month_filter_reaches_the_scan(spark, tiny):
    plan = _plan(silver_reports.marker_team_counts(spark, tiny, month="2026-01"))
    assert "PushedFilters" in plan and "LessThanOrEqual(ingest_date,2026-01)" in plan


def test_reports_stay_in_the_jvm(spark, tiny):
    for df in [
        player_reports.season_stat_leaders(spark, tiny),
        team_reports.team_ratings_by_season(spark, tiny),
        game_reports.win_loss_streaks(spark, tiny),
        silver_reports.trade_stint_reconciliation(spark, tiny),
    ]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_stat_leaders_limit_rows_before_the_shuffle(spark, tiny):
    plan = _plan(player_reports.season_stat_leaders(spark, tiny))
    assert "WindowGroupLimit" in plan
