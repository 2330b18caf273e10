"""Exact and near duplicates against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from courtside.llm.exact_duplicates import chunks, exact_duplicates
from courtside.llm import near_duplicates as operator
from courtside.llm.near_duplicates import _links_of_left_out, near_duplicates
from courtside.llm.scratch import scratch_tables


def _docs():
    """Made-up texts: a large group of edited copies, small groups, copies, empty and very long texts."""
    r = random.Random(5)
    word = lambda: f"w{r.randrange(5000)}"
    base = [word() for _ in range(120)]
    texts = [" ".join(base)]
    for _ in range(90):
        copy = list(base)
        for _ in range(r.randrange(5)):
            copy[r.randrange(120)] = word()
        texts.append(" ".join(copy))
    for _ in range(15):
        words = [word() for _ in range(r.randrange(3, 200))]
        texts += [" ".join(words), " ".join(words).upper(), " ".join(words[:-1])]
    texts += [None, "", " \t\n", "two words", "Two  words", "one", " ".join(word() for _ in range(30_000))]
    return list(enumerate(texts))


def _shingles(text, width):
    w = (text or "").lower().split()
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


@pytest.mark.parametrize("direct", [-1, operator.DIRECT])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, direct):
    monkeypatch.setattr(operator, "DIRECT", direct)
    docs = _docs()
    sets = {i: _shingles(t, 3) for i, t in docs}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    frame = spark.createDataFrame([(i, t, i % 7, None) for i, t in docs], "doc_id long, text string, n int, mark string")
    got = near_duplicates(frame, width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_documents_left_out_of_a_group_are_compared_with_all_members(spark):
    sets = {1: range(0, 100), 2: range(8, 108), 3: range(16, 116), 4: range(500, 600)}
    sets = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "id long, shingles array<long>")
    members = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (1, 4)], "hub long, id long")
    components = spark.createDataFrame([(1, 1), (2, 1)], "id long, component_id long")
    with scratch_tables(spark) as keep:
        found = {frozenset(r) for r in _links_of_left_out(members, components, sets, 85, keep).collect()}
    assert found == {frozenset((1, 3))}  # 3 is close to 2, which is in the component of 1, but not to 1


def test_a_shared_passage_makes_no_comparisons(spark, monkeypatch):
    # Made-up documents that share three quarters of their words; two of them are edited copies.
    r = random.Random(8)
    passage = [f"p{i}" for i in range(150)]
    texts = [" ".join(passage + [f"w{r.randrange(10**9)}" for _ in range(45)]) for _ in range(400)]
    texts.append(texts[7].replace("p3 ", "x "))
    seen, may_meet = [], operator._may_meet

    def counted(placed, *rest):
        pairs, crowded = may_meet(placed, *rest)
        seen.append((placed.select("id").distinct().count(), pairs.count(), crowded.count()))
        return pairs, crowded

    monkeypatch.setattr(operator, "_may_meet", counted)
    monkeypatch.setattr(operator, "DIRECT", 10_000)
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 7 if i == 400 else i for i in range(401)}
    # Hundreds of documents lie in the passage's group, and none of them is compared with the others.
    assert len(seen) == 1 and seen[0][0] > 300 and seen[0][1:] == (0, 0)


def test_exact_duplicates_keep_the_largest_id(spark):
    docs = _docs() + [(1000 + i, t) for i, t in _docs()[::3]]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, recipe string")
    same = {}
    for i, t in docs:
        same.setdefault(t or "", []).append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(frame).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in same.values() for i in g}


def test_chunks_join_to_the_text_and_follow_its_content():
    text = bytes(random.Random(1).choices(range(97, 123), k=60_000))
    assert b"".join(chunks(text)) == text and chunks(b"") == []
    assert len(set(chunks(text)) & set(chunks(b"inserted " + text))) > len(chunks(text)) / 2


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == exact_duplicates(empty).count() == 0
