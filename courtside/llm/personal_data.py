"""Personal data in texts: fixed formats, and identifiers found through their context.

E-mail addresses, IP addresses, payment cards and phone numbers have formats of
their own. They are the seeds of a bootstrap: the words before them become
lexical patterns, a pattern's score for a kind is the confidence of the
instances it introduces, and an instance's score is that of its patterns. A
number that scores well is known from then on, wherever it stands, and teaches
further patterns, until nothing new is found. Numbers that no format covers
count as personal data where only reliable patterns introduce them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import ensure_checkpoint_dir

_LOCAL = r"[A-Za-z0-9._%+-]"
#: Leftmost matches by kind. Possessive parts and look-behinds only keep long runs linear.
FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*FORMATS, "number")
#: What may be an identifier without a format of its own: seven digits or more.
_NUMBER = r"(?<![A-Za-z0-9+])[A-Z]{0,3}+[0-9](?:[-./\x20]?[0-9]){6,}+"
#: A character that every match holds; texts without it are not searched.
_NEEDED = {"email": "@", "phone": "+"}

#: So often scores pass between patterns and instances before well-scored numbers become known.
ROUNDS = 3
#: A pattern counts once it has introduced so many known instances.
LEAST_SUPPORT = 5
#: Least score at which a number counts as personal data.
CONFIDENCE = 0.9


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Array of (start, kind, end, value, before) for every match; positions in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    empty = F.expr("named_struct('at', 0, 'spans', cast(array() AS array<struct<start:int,kind:string,end:int,value:string,before:string>>))")

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"), F.right(x["gap"], F.lit(40)).alias("before"))
        return F.when(x["value"].isNull(), acc).otherwise(F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans")))

    spans = F.aggregate(pairs, empty, step, lambda acc: acc["spans"])
    none = F.expr("cast(array() AS array<struct<start:int,kind:string,end:int,value:string,before:string>>)")
    return F.when(F.contains(text, F.lit(_NEEDED.get(kind, ""))) & F.rlike(text, F.lit(pattern)), spans).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1))
    return F.aggregate(F.transform(digits, doubled), F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: (F.length(F.regexp_replace(part, "^0+", "")) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return (n <= 19) & _passes_luhn(value)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _known(text: Column, kind: str) -> Column:
    return F.filter(_matches(text, FORMATS[kind], kind), lambda s: _valid(kind, s["value"]))


def _learn_patterns(places: DataFrame) -> DataFrame:
    """``(pattern, kind, score)`` of all patterns with enough support, from ``(kind, value, patterns)`` of every match."""
    # One row per value and context, however often it occurs.
    contexts = places.groupBy("kind", "value", "patterns").agg(F.count("*").cast("double").alias("n")).checkpoint()
    edges = contexts.withColumn("pattern", F.explode("patterns"))
    totals = edges.groupBy("pattern").agg(F.sum("n").alias("all"))
    seeds = edges.where("kind <> 'number'").groupBy("pattern", "kind").agg(F.sum("n").alias("weight"))
    numbers = edges.where("kind = 'number'").drop("kind")
    known = contexts.where("kind IN ('phone', 'card')").groupBy("value").agg(F.min("kind").alias("kind"))
    known = known.join(contexts.where("kind = 'number'"), "value", "left_semi").checkpoint()
    n_known = known.count()
    while True:
        taught = numbers.join(known, "value").groupBy("pattern", "kind").agg(F.sum("n").alias("weight"))
        sure = seeds.unionByName(taught).groupBy("pattern", "kind").agg(F.sum("weight").alias("weight"))
        support = sure.groupBy("pattern").agg(F.sum("weight").alias("known")).where(F.col("known") >= LEAST_SUPPORT)
        support = support.join(totals, "pattern").select("pattern", "all").checkpoint()
        sure = sure.join(support, "pattern").checkpoint()
        unsure = numbers.join(support, "pattern").join(known, "value", "left_anti").checkpoint()
        learned = sure
        for _ in range(ROUNDS):
            patterns = learned.groupBy("pattern", "all", "kind").agg((F.sum("weight") / F.col("all")).alias("score")).checkpoint()
            # An instance is as reliable as the weakest pattern that introduces it.
            scores = unsure.join(patterns.drop("all"), "pattern").groupBy("value", "patterns", "kind").agg(F.min("score").alias("score"))
            gained = unsure.join(scores, ["value", "patterns"]).groupBy("pattern", "all", "kind").agg(F.sum(F.col("n") * F.col("score")).alias("weight"))
            learned = sure.unionByName(gained)
        new = scores.where(F.col("score") >= CONFIDENCE).groupBy("value").agg(F.max_by("kind", "score").alias("kind"))
        known, before = known.unionByName(new).checkpoint(), n_known
        n_known = known.count()
        if n_known == before:
            return patterns.select("pattern", "kind", "score")


def _by_context(found: DataFrame) -> DataFrame:
    """``(doc_id, start)`` of the numbers that reliable patterns introduce."""
    spans = found.select("doc_id", F.explode(F.concat("known", "numbers")).alias("s")).select("doc_id", "s.start", "s.kind", "s.value", "s.before")
    words = F.filter(F.split(F.lower("before"), r"[^\p{L}]+"), lambda w: w != "")
    phrases = F.array_compact(F.array(*(F.when(F.size(words) >= n, F.array_join(F.slice(words, -n, n), " ")) for n in (1, 2))))
    value = F.when(F.col("kind").isin("email", "ip"), F.lower("value")).otherwise(F.regexp_replace("value", "[^A-Z0-9]", ""))
    places = spans.select("doc_id", "start", "kind", value.alias("value"), phrases.alias("patterns"))
    learned = _learn_patterns(places.drop("doc_id", "start"))
    numbers = places.where("kind = 'number'").select("doc_id", "start", F.explode("patterns").alias("pattern"))
    scores = numbers.join(learned, "pattern").groupBy("doc_id", "start", "kind").agg(F.min("score").alias("score"))
    return scores.where(F.col("score") >= CONFIDENCE).select("doc_id", "start").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (start, kind, end) by start and kind.

    ``docs`` needs ``doc_id`` (unique, never null) and ``text``; other columns
    are ignored. Positions count code points, ends are exclusive. Null and
    empty texts have no spans. Formats come first; a number that overlaps one
    is not reported again.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*(_known(text, kind) for kind in FORMATS))
    found = docs.select("doc_id", known.alias("known"), _matches(text, _NUMBER, "number").alias("numbers"))
    apart = F.filter("numbers", lambda n: ~F.exists("known", lambda s: (s.start < n.end) & (n.start < s.end)))
    found = found.withColumn("numbers", apart).checkpoint()

    hits = _by_context(found).groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    more = F.filter("numbers", lambda n: F.coalesce(F.array_contains("starts", n.start), F.lit(False)))
    order = lambda s: F.struct(s.start.alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s.kind).alias("rank"), s.kind.alias("kind"), s.end.alias("end"))
    spans = F.array_sort(F.transform(F.concat("known", more), order))
    return found.join(hits, "doc_id", "left").select("doc_id", F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"))).alias("spans"))


def personal_data_spans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every document with its counts of personal data and where they stand."""
    found = find_personal_data(spark.read.parquet(f"{raw_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("spans", lambda s: s.kind != "number")
    return found.select("doc_id", *map(count, FORMATS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), count("number"))
