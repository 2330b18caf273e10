"""Day-split streaks, rolling margins and back-to-back flags equal a plain ordered walk."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from courtside.operators import games

# A made-up schedule: (day offset, points scored, points allowed) per game; ids follow list order.
GAME = st.tuples(st.integers(0, 12), st.integers(80, 120), st.integers(80, 120)).filter(lambda g: g[1] != g[2])
SCHEDULE = st.lists(GAME, min_size=1, max_size=40)


def _sides(spark, teams):
    rows, gid = [], 0
    for team, schedule in teams.items():
        for day, pts, opp in schedule:
            gid += 1
            rows.append((gid, dt.date(2025, 11, 1) + dt.timedelta(days=day), 2026, team, "OPP", True, pts, opp, 0, 100,
                         dt.datetime(2025, 11, 1)))
    return spark.createDataFrame(
        rows,
        "game_id bigint, game_date date, season int, abbreviation string, opp_abbreviation string, is_home boolean, "
        "pts int, opp_pts int, overtimes int, poss int, loaded_at timestamp",
    )


def _ordered(sides):
    by_team = {}
    for r in sorted(sides.collect(), key=lambda r: (r.abbreviation, r.game_date, r.game_id)):
        by_team.setdefault(r.abbreviation, []).append(r)
    return by_team


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from(["AAA", "BBB"]), SCHEDULE, min_size=1))
def test_day_split_orderings_match_a_walk(spark, teams):
    sides = _sides(spark, teams)
    expect_runs, expect_roll, expect_b2b = [], {}, {}
    for team, rows in _ordered(sides).items():
        n = 0
        for i, r in enumerate(rows):
            outcome = "W" if r.pts > r.opp_pts else "L"
            if i == 0 or outcome != expect_runs[-1][2]:
                n += 1
                expect_runs.append([team, n, outcome, r.game_date, r.game_date, 0])
            expect_runs[-1][4] = r.game_date
            expect_runs[-1][5] += 1
            window = rows[max(0, i - 9): i + 1]
            expect_roll[r.game_id] = (i + 1, sum(x.pts - x.opp_pts for x in window) / len(window))
        b2b = [i > 0 and (r.game_date - rows[i - 1].game_date).days == 1 for i, r in enumerate(rows)]
        won = [r.pts > r.opp_pts for r in rows]
        expect_b2b[team] = (sum(b2b), sum(w for w, b in zip(won, b2b) if b), len(rows) - sum(b2b))
    got_runs = sorted(
        [r.abbreviation, r.streak_no, r.outcome, r.start_date, r.end_date, r.length] for r in games.streaks(sides).collect()
    )
    assert got_runs == sorted(expect_runs)
    for r in games.rolling_margin(sides).collect():
        no, mean = expect_roll[r.game_id]
        assert r.game_no == no and math.isclose(r.rolling_margin, mean, abs_tol=1e-12)
    for r in games.back_to_back(sides).collect():
        assert (r.b2b_games, r.b2b_wins, r.other_games) == expect_b2b[r.abbreviation]
