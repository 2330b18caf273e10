"""The one-pass change report equals the comparison of two silver states."""

from __future__ import annotations

from courtside.operators import audit
from courtside.operators.cleanse import silver_players
from courtside.sources.raw import read_raw


def test_load_changes_equals_state_comparison(spark, odd):
    raw = read_raw(spark, odd, "player_totals")
    months = sorted(r[0] for r in raw.select("ingest_date").distinct().collect())
    for before, after in [(months[0], months[-1]), (months[-3], months[-2])]:
        fast = sorted(map(tuple, audit.load_changes(raw, before, after).collect()), key=repr)
        slow = audit.snapshot_changes(silver_players(raw, before), silver_players(raw, after))
        assert fast == sorted(map(tuple, slow.collect()), key=repr)
