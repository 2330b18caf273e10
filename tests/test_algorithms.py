"""Iterative and sequential operators checked against plain-Python versions."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from courtside.operators import games, network
from courtside.plans import game_reports, player_reports, silver_reports
from courtside.plans.layers import current_game_sides, gold_player_rows, scored_game_sides


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_srs_is_the_least_squares_solution(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    sides = scored_game_sides(spark, raw_dir).toPandas()
    got = {(r.season, r.abbreviation): r.rating for r in game_reports.team_srs_ratings(spark, raw_dir).collect()}
    want = {}
    for season, part in sides.groupby("season"):
        own = sorted(set(part.abbreviation))
        teams = own + sorted(set(part.opp_abbreviation) - set(own))  # some teams are only seen as opponents
        equations = np.array([[float(t == u) - (part.opp_abbreviation[part.abbreviation == t] == u).mean() for u in teams] for t in own])
        margins = [(part.pts - part.opp_pts)[part.abbreviation == t].mean() for t in own]
        ratings = np.linalg.pinv(equations, rcond=1e-10) @ margins
        want |= {(season, t): r for t, r in zip(own, ratings)}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], abs_tol=1e-6) for k in want)


def test_elo_matches_a_sequential_walk(spark, odd):
    cur = current_game_sides(spark, odd).toPandas()
    home = cur[cur.is_home & cur.pts.notna() & cur.opp_pts.notna()].sort_values(["season", "game_date", "game_id"])
    expect = {}
    for season, part in home.groupby("season"):
        r, peak, n = defaultdict(lambda: 1500.0), {}, defaultdict(int)
        for g in part.itertuples():
            e = 1 / (1 + 10 ** ((r[g.opp_abbreviation] - r[g.abbreviation] - 100) / 400))
            d = 20 * ((1.0 if g.pts > g.opp_pts else 0.0) - e)
            r[g.abbreviation] += d
            r[g.opp_abbreviation] -= d
            for t in (g.abbreviation, g.opp_abbreviation):
                peak[t] = max(peak.get(t, r[t]), r[t])
                n[t] += 1
        for t in r:
            expect[(season, t)] = (n[t], r[t], peak[t])
    got = {(x.season, x.abbreviation): (x.games, x.rating, x.peak) for x in game_reports.elo_team_ratings(spark, odd).collect()}
    assert got.keys() == expect.keys()
    for k, (n, r, p) in expect.items():
        assert got[k][0] == n and math.isclose(got[k][1], r, abs_tol=1e-9) and math.isclose(got[k][2], p, abs_tol=1e-9)


def test_teammate_components_match_union_find(spark, tiny):
    gold = gold_player_rows(spark, tiny).select("player_id", "season", "team").toPandas()
    parent = {p: p for p in gold.player_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, roster in gold.groupby(["season", "team"]):
        ids = list(roster.player_id)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expect = {p: (min(m), len(m)) for m in members.values() for p in m}
    got = {r.player_id: (r.component, r.size) for r in network.teammate_components(gold_player_rows(spark, tiny)).collect()}
    assert got == expect


def test_approximate_counts_and_quantiles_stay_within_bounds(spark, tiny):
    import pandas as pd

    raw = pd.read_parquet(f"{tiny}/player_totals.parquet")
    exact = raw.dropna(subset=["player_id"]).groupby("season").player_id.nunique()
    for r in silver_reports.approx_distinct_players_by_season(spark, tiny).collect():
        assert abs(r.n_players_approx - exact.get(r.season, 0)) <= 0.05 * exact.get(r.season, 0)
    sides = scored_game_sides(spark, tiny).toPandas()
    for r in game_reports.approx_team_score_quantiles(spark, tiny).collect():
        vals = sorted(sides[sides.season == r.season].pts)
        n = len(vals)
        slack = max(1, 0.01 * n)
        for q, v in [(0.5, r.p50), (0.9, r.p90)]:
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - math.ceil(q * n)) <= slack for k in ranks)
    ps = player_reports.approx_points_quantiles_by_season(spark, tiny).collect()
    assert ps and all(r.p10 <= r.p50 <= r.p90 for r in ps)


def test_late_corrections_match_pandas(spark, odd):
    import pandas as pd

    raw = pd.read_parquet(f"{odd}/player_totals.parquet").drop_duplicates()
    latest = raw.season.max()
    cols = sorted(c for c in raw.columns if c != "ingest_date")
    expect = {}
    for sid, part in raw.sort_values("ingest_date").groupby("seas_id"):
        rows = part.to_dict("records")
        for prev, cur in zip(rows, rows[1:]):
            if cur["season"] < latest:
                changed = [c for c in cols if not (pd.isna(prev[c]) and pd.isna(cur[c])) and prev[c] != cur[c]]
                expect[(sid, cur["ingest_date"])] = (prev["ingest_date"], ",".join(changed))
    got = {
        (r.seas_id, r.ingest_date): (r.prev_ingest_date, r.changed_columns)
        for r in silver_reports.late_corrections_audit(spark, odd).collect()
    }
    assert got == expect


def test_split_game_log_separates_problem_games(spark, odd):
    cur = current_game_sides(spark, odd)
    clean, quarantined = games.split_game_log(cur)
    problems = games.game_pair_problems(cur)
    assert clean.count() + quarantined.count() == cur.count()
    assert clean.join(problems, "game_id").count() == 0


def test_published_game_log_splits_clean_and_quarantine(spark, odd, tmp_path):
    paths = game_reports.publish_game_log(spark, odd, str(tmp_path / "games"))
    clean = spark.read.parquet(paths["clean"])
    quarantine = spark.read.parquet(paths["quarantine"])
    total = current_game_sides(spark, odd).count()
    assert clean.count() + quarantine.count() == total
    assert quarantine.select("problem").distinct().count() >= 2
