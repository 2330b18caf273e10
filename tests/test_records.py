"""Restored measures, lineage and column history against plain Python over the same inputs."""

from __future__ import annotations

import io
import re
import zipfile

import pytest
from courtside.functions.codes import CURRENT_TEAMS
from courtside.operators import identity
from courtside.plans import lineage
from courtside.plans.ingest import read_bronze_player_csv
from tests.rows import player_row, raw_players

SUMS = [("fg", {"x2p": 1, "x3p": 1}), ("fga", {"x2pa": 1, "x3pa": 1}), ("trb", {"orb": 1, "drb": 1}), ("pts", {"fg": 2, "x3p": 1, "ft": 1})]


def _restore(row: dict) -> tuple[dict, str, bool]:
    """The rule as stated: always use the first sum that can fill a gap, until none can."""
    row, filled = dict(row), set()

    def known(total):
        early = total == "pts" and row["season"] < 1980
        return lambda n: 0 if early and n == "x3p" and row[n] is None else row[n]

    def step():
        for total, parts in SUMS:
            get = known(total)
            gaps = [n for n in (total, *parts) if get(n) is None]
            if len(gaps) == 1:
                gap = gaps[0]
                rest = sum(get(n) * f for n, f in parts.items() if n != gap)
                value = rest if gap == total else (get(total) - rest) / parts[gap]
                if value >= 0 and value == int(value):
                    row[gap] = value
                    filled.add(gap)
                    return True
        return False

    while step():
        pass
    consistent = True
    for total, parts in SUMS:
        get = known(total)
        if all(get(n) is not None for n in (total, *parts)):
            consistent &= get(total) == sum(get(n) * f for n, f in parts.items())
    return row, ",".join(sorted(filled)), consistent


def test_ids_of_namesakes_are_not_guessed(spark):
    """Made-up players: two namesakes born in different years, and rows without an id."""
    rows = [
        player_row(2020, "a1", "BOS", seas_id=1, player="Ann Lee", birth_year="1990"),
        player_row(2021, "a2", "BOS", seas_id=2, player="ann lee ", birth_year="1995.0"),
        player_row(2022, None, "BOS", seas_id=3, player=" ANN LEE", birth_year="1995"),
        player_row(2022, None, "BOS", seas_id=3, player=" ANN LEE", birth_year="1995"),
        player_row(2022, None, "NYK", seas_id=4, player="Ann Lee", birth_year="NA"),
        player_row(2022, None, "NYK", seas_id=5, player=" ", birth_year="1990"),
        player_row(2022, None, "NYK", seas_id=6, player="Ann  Lee", birth_year="1990"),
        player_row(2022, None, None, seas_id=7, player=None, birth_year=None),
    ]
    found = {r.seas_id: (r.candidates, r.resolved_id) for r in identity.resolve_missing_ids(raw_players(spark, rows)).collect()}
    assert found == {3: (1, "a2"), 4: (2, None), 5: (0, None), 6: (0, None), 7: (0, None)}


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_lineage_names_the_winning_line(spark, request, which):
    raw_dir = request.getfixturevalue(which)
    want = {}
    for r in read_bronze_player_csv(spark, raw_dir).filter("member = 'csv/Player Totals.csv'").collect():
        if r.player_id and r.team in CURRENT_TEAMS and r.season:
            month = re.search(r"ingest_month=(\d{4}-\d\d)", r.archive)[1]
            want.setdefault((int(r.season), r.player_id, r.team), []).append((month, int(r.seas_id), r.archive, r.line_number))
    found = lineage.gold_player_lineage(spark, raw_dir).collect()
    got = {(r.season, r.player_id, r.team): (r.ingest_date, r.archive, r.line_number, r.n_lines) for r in found}
    best = {key: max(lines) for key, lines in want.items()}
    assert len(found) == len(got) and want
    assert got == {key: (best[key][0], best[key][2], best[key][3], len(lines)) for key, lines in want.items()}


def _archive(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buffer.getvalue()


def test_column_history_of_changed_exports(spark, tmp_path):
    """Made-up exports: a renamed column, reordered and repeated ones, a month without an archive, a table that ends."""
    path = lambda month: f"/landing/ingest_month={month}/export.zip"
    files = [
        (path("2026-01"), _archive({"csv/a.csv": '﻿"id",pts,,pts\r\n1,2,3,4\r\n', "csv/b.csv": "x"})),
        (path("2026-02"), b"not an archive"),
        (path("2026-03"), _archive({"csv/a.csv": "Pts,id\n", "notes.txt": "id", "csv/Team Abbrev.csv": "id"})),
    ]
    spark.createDataFrame(files, "path string, content binary").write.parquet(f"{tmp_path}/source_archives.parquet")
    found = {tuple(r) for r in lineage.source_column_history(spark, str(tmp_path)).collect()}
    assert found == {
        ("csv/a.csv", "id", "2026-01", "2026-03", 2, True),
        ("csv/a.csv", "pts", "2026-01", "2026-01", 1, False),
        ("csv/a.csv", "Pts", "2026-03", "2026-03", 1, True),
        ("csv/b.csv", "x", "2026-01", "2026-01", 1, True),
    }
