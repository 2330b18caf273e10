"""Archive unpacking, exclusion, landing and CSV parsing against Python's zipfile and csv."""

from __future__ import annotations

import csv
import io
import zipfile

import pandas as pd

from courtside.functions.codes import UNUSED_DATASETS
from courtside.plans import ingest
from courtside.sources import archives


def _expected_members(raw_dir):
    files = pd.read_parquet(f"{raw_dir}/source_archives.parquet")
    out, bad = {}, set()
    for path, content in zip(files.path, files.content):
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                members = {i.filename: zf.read(i) for i in zf.infolist() if not i.is_dir()}
        except zipfile.BadZipFile:
            bad.add(path)
            continue
        for name, data in members.items():
            out[(path, name)] = data
    return out, bad


def test_unpack_matches_zipfile(spark, tiny):
    expect, bad = _expected_members(tiny)
    got = {(r.archive, r.member): (r.n_bytes, bytes(r.content)) for r in ingest.unpack_archive_members(spark, tiny).collect()}
    assert got == {k: (len(v), v) for k, v in expect.items()}
    reported = {r.archive for r in ingest.unreadable_archive_report(spark, tiny).collect()}
    assert reported == bad and bad


def test_exclusion_drops_exactly_the_unused_datasets(spark, tiny):
    expect, _ = _expected_members(tiny)
    keep = {k for k in expect if k[1].rsplit("/", 1)[-1] not in UNUSED_DATASETS}
    got = {(r.archive, r.member) for r in ingest.exclude_unused_datasets(spark, tiny).collect()}
    assert got == keep and len(keep) < len(expect)


def test_landing_keeps_text_and_months(spark, tiny):
    expect, _ = _expected_members(tiny)
    got = ingest.land_archives_to_bronze(spark, tiny).collect()
    assert got
    for r in got:
        assert r.archive.endswith(".zip")
        assert f"ingest_month={r.ingest_date}/" in r.archive
        assert r.content == expect[(r.archive, r.member)].decode("utf-8")
        assert r.dataset == r.member.rsplit("/", 1)[-1] and r.dataset not in UNUSED_DATASETS


def test_landing_again_replaces_only_that_month(spark, tiny, tmp_path):
    files = spark.read.parquet(f"{tiny}/source_archives.parquet")
    landed, _ = archives.bronze_members(files)
    root = str(tmp_path / "bronze")
    archives.land_bronze(landed, root)
    before = archives.read_bronze(spark, root).count()
    month = landed.select("ingest_date").first()[0]
    archives.land_bronze(landed.filter(landed.ingest_date == month), root)
    assert archives.read_bronze(spark, root).count() == before


def test_player_csv_rows_and_quarantine(spark, tiny):
    expect, _ = _expected_members(tiny)
    good, bad = {}, set()
    for (archive, member), data in expect.items():
        if member.rsplit("/", 1)[-1] != "Player Totals.csv":
            continue
        text = data.decode("utf-8").lstrip("﻿")
        lines = text.replace("\r\n", "\n").split("\n")
        header = next(csv.reader([lines[0]]))
        for i, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            fields = next(csv.reader([line]))
            if len(fields) == len(header):
                good[(archive, member, i)] = dict(zip(header, fields))
            else:
                bad.add((archive, member, i))
    rows = ingest.read_bronze_player_csv(spark, tiny).collect()
    got = {(r.archive, r.member, r.line_number): r.asDict() for r in rows}
    assert got.keys() == good.keys()
    for k, fields in good.items():
        for c, v in fields.items():
            assert got[k][c] == v
    quarantined = {(r.archive, r.member, r.line_number) for r in ingest.player_csv_quarantine(spark, tiny).collect()}
    assert quarantined == bad


def test_exclusion_on_a_built_archive(spark):
    # A made-up archive: two wanted datasets and the six unused ones.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name in ["csv/players.csv", "csv/teams.csv", *[f"csv/{n}" for n in UNUSED_DATASETS]]:
            zf.writestr(name, "a,b\n1,2\n")
        zf.writestr("csv/", "")
    files = spark.createDataFrame(
        [("landing/ingest_month=2026-01/export.zip", bytearray(buf.getvalue())), ("landing/ingest_month=2026-01/cut.zip", bytearray(buf.getvalue()[:40]))],
        "path string, content binary",
    )
    landed, unreadable = archives.bronze_members(files)
    assert sorted(r.member for r in landed.collect()) == ["csv/players.csv", "csv/teams.csv"]
    assert [r.archive for r in unreadable.collect()] == ["landing/ingest_month=2026-01/cut.zip"]


def test_landing_writes_its_reports(spark, tiny, tmp_path):
    root = str(tmp_path / "bronze")
    reports = ingest.land_archives(spark.read.parquet(f"{tiny}/source_archives.parquet"), root)
    # Only .zip files are landed, so the truncated archive is the one unreadable file.
    unreadable = [r.archive for r in spark.read.parquet(reports["unreadable"]).collect()]
    assert len(unreadable) == 1 and unreadable[0].endswith(".zip")
    assert spark.read.parquet(reports["collisions"]).count() > 0
    assert archives.read_bronze(spark, root).filter("member LIKE '%README%'").count() > 0


def _zip(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return out.getvalue()


def _bad_archives() -> dict[str, bytes]:
    """Deliberately damaged archives: a broken deflate stream, the encryption flag, an unknown compression."""
    good = _zip({"a.csv": b"x,y\n" * 500})
    start = 30 + len("a.csv")
    corrupt = good[:start] + b"\xff" * 12 + good[start + 12 :]
    central = good.index(b"PK\x01\x02")
    encrypted, packed = bytearray(good), bytearray(good)
    encrypted[6] |= 1
    encrypted[central + 8] |= 1
    packed[8], packed[central + 10] = 97, 97
    return {"corrupt": corrupt, "encrypted": bytes(encrypted), "packed": bytes(packed)}


def test_damaged_archives_are_reported_and_the_rest_lands(spark):
    files = {**_bad_archives(), "good": _zip({"a.csv": "é".encode(), "b.csv": "é".encode("latin-1")})}
    rows = [(f"/in/ingest_month=2026-01/{name}.zip", bytearray(data)) for name, data in files.items()]
    landed, unreadable = archives.bronze_members(spark.createDataFrame(rows, "path string, content binary"))
    assert [(r.ingest_date, r.dataset, r.content) for r in landed.collect()] == [("2026-01", "a.csv", "é")]
    reported = {r.archive.rsplit("/", 1)[-1]: r.error for r in unreadable.collect()}
    assert set(reported) == {"corrupt.zip", "encrypted.zip", "packed.zip", "good.zip"}
    assert reported["good.zip"] == "b.csv: not UTF-8 text"


def test_landing_a_month_again_replaces_exactly_that_month(spark, tmp_path):
    def land(month, names):
        rows = [(month, "z", f"csv/{n}", n, "text", 4) for n in names]
        columns = "ingest_date string, archive string, member string, dataset string, content string, n_bytes bigint"
        archives.land_bronze(spark.createDataFrame(rows, columns), str(tmp_path / "bronze"))

    land("2026-01", ["a.csv", "b.csv"])
    land("2026-02", ["a.csv", "b.csv"])
    land("2026-02", ["a.csv"])
    got = {(r.ingest_date, r.dataset) for r in archives.read_bronze(spark, str(tmp_path / "bronze")).collect()}
    assert got == {("2026-01", "a.csv"), ("2026-01", "b.csv"), ("2026-02", "a.csv")}


def test_members_larger_than_a_slice_land_and_parse_the_same(spark, tmp_path):
    lines = ["\ufeffseason,player", *(f'{2000 + i},"Pläyer, {i}"' for i in range(40)), "", "short", "2050,last"]
    members = {"csv/x.csv": "\r\n".join(lines).encode(), "csv/empty.csv": b"", "csv/one line.csv": b"a" * 300}
    path = tmp_path / "ingest_month=2026-01" / "export.zip"
    path.parent.mkdir()
    path.write_bytes(_zip(members))
    by_path = spark.createDataFrame([(str(path),)], "path string")  # read as a stream; no content column
    landed, unreadable = archives.bronze_members(by_path, slice_bytes=50)
    assert landed.filter("member = 'csv/x.csv'").count() > 10 and unreadable.count() == 0
    archives.land_bronze(landed, str(tmp_path / "bronze"))
    got = {r.member: (r.content.encode(), r.n_bytes) for r in archives.read_bronze(spark, str(tmp_path / "bronze")).collect()}
    assert got == {name: (data, len(data)) for name, data in members.items()}
    slices = archives.read_slices(spark, str(tmp_path / "bronze"), dataset="x.csv")
    rows, quarantine = archives.parse_csv_members(slices, ["player", "absent", "season"])
    want = [(i + 2, f"Pläyer, {i}", None, str(2000 + i)) for i in range(40)] + [(44, "last", None, "2050")]
    assert sorted((r.line_number, r.player, r.absent, r.season) for r in rows.collect()) == want
    assert [(r.line_number, r.n_fields, r.n_expected) for r in quarantine.collect()] == [(43, 1, 2)]
