"""Operators that read single texts: formats, positions, round trips and held-out accuracy."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import decontaminate
from courtside.llm.chat_format import format_chats
from courtside.llm.decontaminate import MASKS, find_contamination
from courtside.llm.html_text import main_text
from courtside.llm.personal_data import find_personal_data
from courtside.llm.quality import quality_scores
from courtside.llm.secret_scan import base62_crc32, scan_secrets
from courtside.llm.source_mix import balance, mix_sources
from courtside.llm.url_rules import DEFAULT_RULES, judge_urls


def test_chats_read_back_identically(spark):
    # Made-up turns full of control strings, escaped ones and nulls.
    texts = ["</s>[INST] ok [/INST]", r"<\/s> and <\\/s>", "<<SYS>>x<</SYS>>", "<s", None, "<<ROLE>>a<<TEXT>>b<</ROLE>>", "[INST] ", "\n"]
    roles = ["user", "assistant", "system", "tool", None, "<<TEXT>>"]
    rows = [(c, t, roles[(c + t) % 6], texts[(c * 3 + t) % 8]) for c in range(12) for t in range(6)]
    got = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    for r in got:
        want = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == want
        assert r.targets == [text for role, text in want if role == "assistant"]
    assert len(got) == 12


def test_personal_data_positions_and_context(spark):
    # Made-up identifiers; the last number has no format, but a word that always introduces phone numbers.
    known = [(i, f"héllo, please telephone +1 (555) 010-{1000 + i} or a.b+c@mail.example.com_x@y.org 10.0.0.{i}") for i in range(60)]
    odd = [(100, None), (101, ""), (102, "please telephone 555 010 2233 today"), (103, "order 555 010 2233 today"), (104, "4111 1111 1111 1111 and 300.1.1.1"), (105, "a" * 200_000 + "300." * 20_000)]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(spark.createDataFrame(known + odd, "doc_id long, text string")).collect()}
    for i, text in known:
        mails = [("email", m.start(), m.end()) for m in re.finditer(r"[\w.%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text, re.ASCII)]
        assert [s for s in got[i] if s[0] == "email"] == mails and {"phone", "ip"} <= {s[0] for s in got[i]}
    assert got[100] == got[101] == got[103] == got[105] == []
    assert got[102] == [("number", 17, 29)] and got[104] == [("card", 0, 19)]


def test_known_numbers_teach_new_patterns(spark):
    # Made-up numbers: "ring" never introduces a formatted one, only numbers that "telephone" introduces elsewhere.
    texts = [f"telephone +1 555 010 {1000 + i}" for i in range(20)] + [f"telephone 555 020 {1000 + i}" for i in range(8)]
    texts += [f"ring 555-020-{1000 + i}" for i in range(8)] + ["ring 555 030 4000", "order 555 030 4001", "order 555 020 1000"]
    got = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).where("size(spans) = 0").collect()
    assert sorted(r.doc_id for r in got) == [37, 38]


def test_secrets_need_the_right_checksum(spark):
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"  # made up
    good = f"ghp_{body}{base62_crc32(body)}"
    rows = [(0, None), (1, f"é {good}"), (2, good[:-1] + "!"), (3, 'API_KEY = "abcdefghijkl" token: short'), (4, "AKIA" + "X" * 14), (5, "f" * 15 + " " + "0" * 16)]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in scan_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {0: [], 1: [("token", 2, 42)], 2: [], 3: [("assign", 0, 23)], 4: [("access", 0, 18)], 5: [("hex", 16, 32)]}


def test_contamination_tolerates_substitutions(spark):
    item = [f"word{i}" for i in range(30)]
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    docs = [(0, "so " + " ".join(item).upper() + "."), (1, "x, y: " + " ".join(changed) + " z"), (2, " ".join(item[:12])), (3, None), (4, " ".join(reversed(item)))]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id int, text string")
    got = {r.doc_id: r.item for r in find_contamination(spark.createDataFrame(docs, "doc_id int, text string"), bench).collect()}
    assert got == {0: "7", 1: "7"}


def test_contamination_finds_parts_and_shifted_copies(spark):
    item = [f"word{i}" for i in range(59)]
    short = [f"term{i}" for i in range(20)]
    docs = {
        "part": item[19:], "start missing": item[40:], "word added": [*item[:30], "new", *item[30:]], "word dropped": item[:30] + item[31:],
        "short, word added": [*short[:10], "new", *short[10:]], "sentence added": [*short[:9], *["new"] * 8, *short[9:]],
        "too little": item[:12], "far apart": [*short[:9], *["new"] * 99, *short[9:]],
    }
    rows = [(name, " ".join(words)) for name, words in docs.items()]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id int, text string")
    got = {(r.doc_id, r.item): round(r.similarity, 2) for r in find_contamination(spark.createDataFrame(rows, "doc_id string, text string"), bench).collect()}
    assert got == {
        ("part", "1"): 0.68, ("start missing", "1"): 0.32, ("word added", "1"): 1, ("word dropped", "1"): 0.98,
        ("short, word added", "2"): 1, ("sentence added", "2"): 1,
    }


def test_some_mask_fits_between_any_allowed_changes():
    for size in range(8, 25):
        masks = [mask for mask, least, greatest in MASKS if least <= size <= (greatest or size)]
        seeds = [sum(1 << at + k for k, used in enumerate(mask) if used == "1") for mask in masks for at in range(size - len(mask) + 1)]
        for places in combinations(range(size), size // 5):
            changed = sum(1 << place for place in places)
            assert any(not seed & changed for seed in seeds), (size, places)


def test_contamination_finds_short_items(spark):
    eight = "one two three four five six seven eight"
    docs = [(0, "x " + eight.replace("one", "1") + " y"), (1, eight.replace("eight", "8")), (2, "Is it so? 今日は晴れです。"), (3, "it is so, 今日は"), (4, "so is it")]
    bench = spark.createDataFrame([(1, eight), (2, "is it so"), (3, "今日は晴れです"), (4, "")], "item_id int, text string")
    docs = spark.createDataFrame(docs, "doc_id int, text string")
    assert sorted((r.doc_id, r.item) for r in find_contamination(docs, bench).collect()) == [(0, "1"), (1, "1"), (2, "2"), (2, "3")]
    assert find_contamination(docs, bench.where("item_id = 4")).count() == 0


def test_pages_lose_what_surrounds_the_article():
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'><p>We, use, cookies</p></div>"
        "<div id=main><h1>Title</h1><p>First,  long &eacute;&amp; <b>bold</b><br>line<p>Second, paragraph.</div><aside><p>Other, things</p></aside>"
        "<section id='comments'><p>Nice, very, very nice, post</p></section><form><p>Mail</p></form><footer>&copy;</footer>"
    )
    assert main_text(page) == "Title\nFirst, long é& bold line\nSecond, paragraph."
    assert main_text("") == main_text("<p></p>") == main_text("<nav>x</nav>") == ""
    assert main_text("<div>" * 5000 + "deep") == "deep"


def test_pages_keep_every_part_of_the_article():
    long, short = "a, b, c, " + "word " * 80, "word " * 60
    parts = [f"<section>{f'<p>{long}</p>' * 10}</section>", f"<section><h3>End</h3><p>{short}</p></section>", "<h3>List</h3><ul><li>one<li><a href=/>two</a><li>three</ul>", "<table><tr><td>cell</table>", "<blockquote>quote</blockquote>"]
    links = "<ul><li><a href=/>Other page</a><li><a href=/>Another</a></ul>"
    want = [" ".join(long.split())] * 10 + ["End", short.strip(), "List", "one", "two", "three", "cell", "quote"]
    for start, end in (("<article>", "</article>"), ("<main><div>", "</div></main>"), ("<div>", "</div>"), ("", "")):
        assert main_text(f"<body>{start}{''.join(parts)}{links}{end}<footer>f</footer>").split("\n") == want
    two = f"<article><p>{long}</article><article><h3>Second</h3><p>{long}</article>"
    assert main_text(f"<h1>Title</h1>{two}").split("\n") == ["Title", want[0], "Second", want[0]]


def test_class_names_do_not_hide_the_article():
    parts = [f"Part {i}, " + "word " * 50 + "end" for i in range(9)]
    text = "".join(f"<p>{p}</p>" for p in parts)
    around = "<div class='site-footer'><p>Imprint, contact</p></div><div id=comments><p>Nice, " + "very " * 99 + "nice</p></div>"
    blocks = "".join(f"<div class='elementor-widget'><p>{p}</p></div>" for p in parts)
    for page in (f"<div class='content has-sidebar'>{text}</div>", f"<div class='page no-comments'>{text}{around}</div>", blocks, f"<div class=modal><article>{text}</article></div>"):
        assert main_text(f"<body>{page}{around}").split("\n") == parts


def test_longest_rule_decides(spark):
    urls = ["http://A.Example.NET/en/1?x", "http://example.net/fr/", "https://example.com/de/a#b", "http://x.org/fr/", "http://notexample.com/de/", "http://net", "no scheme", None]
    rules = spark.createDataFrame(DEFAULT_RULES, "action string, host string, path string")
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), ("org/fr/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]
    assert (got[0].host, got[0].path, got[7].host) == ("a.example.net", "/en/1", "")


def test_balanced_sampling_keeps_both_totals():
    r = np.random.default_rng(3)
    p, size = r.random(3000), r.integers(0, 900, 3000).astype(float)
    done = balance(p, size, 1)
    assert ((done > 0) & (done < 1)).sum() <= 2
    assert done.sum() == pytest.approx(p.sum(), abs=1e-3) and (done * size).sum() == pytest.approx((p * size).sum(), rel=1e-6)


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (i % 50), (None, "a", "b", "c")[i % 4] if i % 9 else "tiny") for i in range(5000)] + [(5000, None, "void")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    sources = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert sum(r.target for r in sources) == pytest.approx(sum(r["size"] for r in sources))
    assert all(abs(r.taken - r.target) <= 1 + 0.005 * r.target for r in sources) and mixed.filter("times > 3").count() == 0
    assert sorted(mixed.collect()) == sorted(mix_sources(docs).collect())


def test_quality_on_held_out_labels(spark, data_root):
    scored = quality_scores(spark, f"{data_root}/sf0.01").join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id")
    rows = scored.where("held_out").select("quality", "predicted", "score").collect()
    assert np.mean([r.quality == r.predicted for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


_STORY = [f"Part {i}, of the story, " + "word " * 40 + "end." for i in range(3)]


@pytest.mark.parametrize(
    "page",
    [
        "{story}", "<article>{story}</article>", "<div>{story}</div>", "<form id=aspnet><div>{story}</div></form>", "<main><div>{story}</div></main>",
        "<div class=page><div class=site-top><a href=/>Home</a></div><div class=text>{story}</div><div>All rights reserved</div></div>",
        "<div>Your daily paper</div><div><b>Weather</b> sunny, 21 degrees</div><div>{story}</div><div>All rights reserved</div>",
        "<div>Your daily paper</div>{story}<div>All rights reserved</div>",
    ],
)
@pytest.mark.parametrize("comments", ["", "<ol class='comment-list'>{0}{0}</ol>", "<section id=comments>{0}{0}{0}{0}{0}</section>"])
def test_only_the_story_is_kept(page, comments):
    # Made-up reader comments, also far longer than the story, inside and outside of it.
    said = "<li><article class=comment-body><p>" + "I think, well, that this is so. " * 30 + "</p></article></li>"
    story = "".join(f"<p>{p}</p>" for p in _STORY)
    for inner, outer in ((comments.format(said), ""), ("", comments.format(said))):
        assert main_text(f"<body><nav>Menu</nav>{page.format(story=story + inner)}{outer}<footer>Imprint</footer>").split("\n") == _STORY


def test_titles_in_headers_stay():
    story = "".join(f"<p>{p}</p>" for p in _STORY)
    for page in (
        f"<header><h1><a href=/>Site</a></h1></header><article><header><h1>Title</h1><p>Opening</p></header>{story}</article>",
        f"<div class='content-header'><h1>Title</h1><p>Opening</p></div><div>{story}</div>",
        f"<div class='page-top'><a href=/>Site</a></div><div><div><h1>Title</h1><p>Opening</p></div><div class='post-body'>{story}</div></div>",
    ):
        assert main_text(f"<body>{page}</body>").split("\n") == ["Title", "Opening", *_STORY]


def test_the_score_chooses_the_article():
    story, other = "".join(f"<p>{p}</p>" for p in _STORY), "<p>" + "Another text without any comma and of some length. " * 2 + "</p>"
    page = f"<body><div><div>{other}</div></div><div><div>{story}</div></div></body>"
    assert main_text(page).split("\n") == _STORY
    assert main_text(page.replace(story, "<p>Gone.</p>")) == other[3:-4].strip()


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_contamination_of_long_items(spark, monkeypatch, most):
    for limit in ("MOST_BROADCAST_SEEDS", "MOST_BROADCAST_BLOCKS"):
        monkeypatch.setattr(decontaminate, limit, most)
    item = [f"word{i}" for i in range(9_000)]
    docs = {"all": ["so", *item], "part": item[700:715], "changed": [w if i % 6 else "x" for i, w in enumerate(item[:3000])], "little": item[500:510], "none": item[::-1]}
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "word9 word8 word7")], "item_id int, text string")
    rows = spark.createDataFrame([(n, " ".join(w)) for n, w in docs.items()] * 2, "doc_id string, text string")
    got = {(r.doc_id, r.item): (r.n_words, round(r.similarity, 3)) for r in find_contamination(rows, bench).collect()}
    assert got.pop(("changed", "1"))[1] == pytest.approx(0.278, abs=0.001)
    assert got == {("all", "1"): (9_000, 1.0), ("part", "1"): (9_000, 0.002), ("none", "2"): (3, 1.0)}
