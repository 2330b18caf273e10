"""Vector codes and hard negatives against brute force in plain integers."""

from __future__ import annotations

from itertools import groupby
from math import floor

import numpy as np
import pytest

from pyspark.sql import functions as F

from courtside.llm import group_values, hard_negatives
from courtside.llm.group_values import join_group_values
from courtside.llm.vector_codes import encode_vectors

_SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _vectors(n: int, size: int, seed: int = 3):
    """Made-up vectors in clusters, with equal ones, and rows that cannot be used."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(7, size)) * 0.2
    rows = [(i, (centres[i % 7] + r.normal(size=size) * 0.1).astype(np.float32).tolist(), None if i % 31 == 5 else i % 4, "x") for i in range(n)]
    rows += [(n + i, rows[i % 3][1], 1, "copy") for i in range(40)]
    bad = [None, [], [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [0.0] * (size + 1)]
    return rows, [(1000 + n + i, v, 0, None) for i, v in enumerate(bad)]


def _brute_codes(rows, parts, entries, rounds):
    size = len(rows[0][1])
    width = size // parts
    cut = {i: [[floor(256 * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for i, v, *_ in rows}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    assign = lambda: {i: [min(range(len(books[p])), key=lambda e: (distance(c[p], books[p][e]), e)) for p in range(parts)] for i, c in cut.items()}
    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            members = sorted((codes[i][p], i) for i in cut)
            for e, group in groupby(members, key=lambda m: m[0]):
                vectors = [cut[i][p] for _, i in group]
                books[p][e] = [sum(xs) // len(vectors) for xs in zip(*vectors, strict=True)]
    codes = assign()
    return {i: (bytes(codes[i]), sum(distance(cut[i][p], books[p][codes[i][p]]) for p in range(parts))) for i in cut}, books


@pytest.mark.parametrize(("parts", "size", "entries", "rounds"), [(4, 8, 16, 5), (3, 12, 3, 2), (2, 4, 64, 1), (2, 4, 1, 2)])
def test_codes_match_full_searches(spark, parts, size, entries, rounds):
    rows, bad = _vectors(300, size)
    want, books = _brute_codes(rows, parts, entries, rounds)
    found = encode_vectors(spark.createDataFrame(rows + bad, _SCHEMA).repartition(3), parts, entries, rounds)
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.rows.collect()} == want
    assert found.codebooks.tolist() == books


def test_codes_of_few_and_of_no_vectors(spark):
    rows = [(5, [0.5, -0.25, 1.0], 1, "x")] * 2
    found = encode_vectors(spark.createDataFrame(rows, _SCHEMA), parts=2)
    assert [(bytes(r.code), r.error) for r in found.rows.collect()] == [(b"\0\0", 0)] * 2
    assert found.codebooks.tolist() == [[[128, -64]] * 2, [[256, 0]] * 2]
    assert encode_vectors(spark.createDataFrame([], _SCHEMA)).rows.count() == 0


@pytest.mark.parametrize("most_broadcast", [0, group_values.MOST_BROADCAST_GROUPS])
def test_group_values_reach_every_row(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(group_values, "MOST_BROADCAST_GROUPS", most_broadcast)
    monkeypatch.setattr(group_values, "LARGE_GROUP", 50)
    rows = spark.createDataFrame([(i, None if i % 3 else i % 5) for i in range(200)], "id int, k int")
    groups = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("last")).where("k IS NULL OR k > 0")
    last = {r.k: r["last"] for r in groups.collect()}
    for how in ("inner", "left"):
        got = join_group_values(rows, groups, "k", "n", "id", how).collect()
        want = [(i, k, last.get(k)) for i, k in map(tuple, rows.collect()) if how == "left" or k in last]
        assert sorted(map(tuple, got)) == sorted(want)


def _brute_negatives(rows, anchor, positives, negatives, low, high):
    ints = {i: ([floor(256 * x) for x in v], label) for i, v, label, *_ in rows if label is not None}
    product = lambda a, b: sum(x * y for x, y in zip(ints[a][0], ints[b][0], strict=True))
    out = set()
    for a in filter(anchor, ints):
        scores = sorted((-product(a, b), b) for b in ints if b != a)
        best = [(-s, b) for s, b in scores if ints[b][1] == ints[a][1]][:positives]
        for p, positive in best:
            fitting = [(-s, b) for s, b in scores if ints[b][1] != ints[a][1] and low * p <= 100 * -s <= high * p]
            out |= {(a, positive, rank, b, p, s) for rank, (s, b) in enumerate(fitting[:negatives], 1)}
    return out


@pytest.mark.parametrize("block_rows", [50, 4096])
def test_hard_negatives_match_all_scores(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rows, bad = _vectors(260, 20)
    table = spark.createDataFrame(rows + rows[:30] + bad, _SCHEMA).repartition(3)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0, positives=4, negatives=2, low=30, high=90).collect()
    want = _brute_negatives(rows, lambda i: i % 5 == 0, 4, 2, 30, 90)
    assert len(got) == len(want) and {tuple(r) for r in got} == want and len(want) > 100


def test_hard_negatives_of_nothing(spark):
    one = spark.createDataFrame([(50, [1.0], 1, "x")], _SCHEMA)
    assert hard_negatives.mined_negatives(one).count() == hard_negatives.mined_negatives(one.limit(0)).count() == 0


def test_summaries_bound_every_product():
    r = np.random.default_rng(4)
    x = np.vstack([r.integers(-300, 300, (50, 37)), np.zeros((1, 37), int), np.full((1, 37), 1 << 22)])
    s, scores, start = hard_negatives.summaries(x), x @ x.T, 0
    for n in hard_negatives.LEVELS:
        middle = s[:, start : start + n] @ s[:, start : start + n].T
        spread = s[:, start + n : start + 2 * n + 1] @ s[:, start + n : start + 2 * n + 1].T
        assert (middle - spread <= scores).all() and (scores <= middle + spread).all()
        start += 2 * n + 1
