"""Web archives: exact round trips, repeated payloads, and archives that are damaged on purpose."""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest

from courtside.llm import warc

# Made-up pages: equal, empty, null and long payloads, control characters, ids and urls that URIs cannot hold.
_PAGES = [
    ("a", "http://x.example/ü?q=1#f", b"<p>one</p>"), ("b", None, b"<p>one</p>"), ("c>\r\nd", "no url\r\nWARC-Type: request", b"\r\n\r\nWARC/1.1\r\n\r\n"),
    ("e", "", b""), ("f", "http://x.example", None), ("g", "http://x.example", bytes(range(256)) * 20_000), ("a", "http://x.example", b"<p>one</p>"),
]
_SCHEMA = "id string, url string, payload binary, size int"


def _table(spark, rows=_PAGES):
    return spark.createDataFrame([(*r, 1) for r in rows], _SCHEMA)


@pytest.mark.parametrize("least_revisit", [0, 11])
def test_records_read_back(spark, tmp_path, least_revisit):
    files = warc.write_warc(_table(spark), str(tmp_path / "out"), least_revisit)
    got = warc.read_warc(files).collect()
    last = {}
    for i, _, payload in _PAGES:
        last[payload or b""] = max(i, last.get(payload or b"", i))
    want = []
    for i, _, payload in _PAGES:
        payload = payload or b""
        response = len(payload) < least_revisit or last[payload] == i
        digest = b32encode(sha1(payload).digest()).decode()
        want.append((i, "response" if response else "revisit", None if response else last[payload], len(payload), digest, payload if response else None, None))
    read = [(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload), r.error) for r in got]
    assert sorted(read, key=repr) == sorted(want, key=repr)
    assert all(r.payload is None for r in warc.read_warc(files, payloads=False).collect())


def test_every_record_is_a_gzip_member(spark, tmp_path):
    files = warc.write_warc(_table(spark).coalesce(1), str(tmp_path)).collect()
    assert [f.records for f in files] == [len(_PAGES)]
    data, sizes = Path(files[0].file).read_bytes(), []
    while data:
        member = zlib.decompressobj(wbits=31)
        sizes.append(member.decompress(data).count(b"WARC-Record-ID: "))
        data = member.unused_data
    assert sizes == [1] * len(_PAGES)


def test_damage_is_reported(spark, tmp_path):
    good = [warc._member(str(i), None, b"made up %d" % i, None, "2026-01-01T00:00:00Z") for i in range(3)]
    lying = gzip.compress(gzip.decompress(good[1]).replace(b"made up 1", b"made up 7"))
    long = gzip.compress(gzip.decompress(good[1]).replace(b"made up 1", b"made up 11"))
    archives = {"cut": good[0] + good[1][:-40], "lying": good[0] + lying + good[2], "long": long, "text": b"no archive", "empty": b"", "one member": gzip.compress(b"".join(map(gzip.decompress, good)))}
    for name, data in archives.items():
        (tmp_path / name).write_bytes(data)
    files = spark.createDataFrame([(str(tmp_path / n),) for n in [*archives, "missing"]], "file string")
    got = {}
    for r in warc.read_warc(files).collect():
        got.setdefault(Path(r.file).name, []).append((r.record_id, r.error is None))
    assert got == {
        "cut": [("0", True), (None, False)], "lying": [("0", True), ("1", False), ("2", True)], "long": [(None, False)],
        "text": [(None, False)], "one member": [("0", True), ("1", True), ("2", True)], "missing": [(None, False)],
    }


def test_no_records_give_no_archives(spark, tmp_path):
    files = warc.write_warc(_table(spark, []), str(tmp_path / "none"))
    assert files.count() == 0 and warc.read_warc(files).count() == 0
