"""The corpus pipeline over small tables with planted copies, benchmark passages and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def _write(spark, folder, docs, labels, benchmark):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int, size string, times string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_drops_what_it_should(spark, tmp_path):
    r = random.Random(2)
    words = [f"{a}{b}" for a in "the in of and wor st re".split() for b in "er on ly ing ed tion s".split()]
    prose = lambda: " ".join(r.choice(words) + ("." if i % 11 == 10 else "") for i in range(90))
    junk = lambda: "".join(r.choice("#$%&/()=0123456789 ") for _ in range(400))
    item = " ".join(f"question{i}" for i in range(30))
    texts = [prose() for _ in range(150)] + [junk() for _ in range(60)]
    texts += [texts[0]] * 3 + [texts[1] + " end"] + [texts[2] + " " + item] + [texts[3] + " the"] + [None, ""]
    docs = [(i, t, "en", ("a", "b", None)[i % 3], len(t or ""), "own", "own") for i, t in enumerate(texts)]
    folder = str(tmp_path / "in")
    # Two documents stand twice in the table, and one benchmark item is a common word.
    _write(spark, folder, docs + docs[10:12], [(i, int(i < 150), 0) for i in range(210)], [(1, item), (2, words[0]), (3, None)])
    table = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, table, folder).write.parquet(f"{tmp_path}/{name}")
        table = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = Counter(row.doc_id for row in table.collect())
    good = {i for i in kept["quality"] if i < 150}
    assert len(good) > 140 and sum(150 <= i < 210 for i in kept["quality"]) < 5
    assert 0 not in kept["exact_copies"] and 1 in kept["exact_copies"] and kept["exact_copies"][10] == 2
    assert len({1, 213} & set(kept["near_copies"])) == 1
    assert 214 not in kept["contamination"] and len(kept["contamination"]) > 130
    assert set(kept["mix"]) <= set(kept["contamination"]) and set(kept["mix"].values()) <= {1, 2}
    assert {row.lang for row in table.collect()} == {"en"} and "times" in table.columns


def test_empty_tables_give_an_empty_mix(spark, tmp_path):
    _write(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
