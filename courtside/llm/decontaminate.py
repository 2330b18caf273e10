"""Documents that contain benchmark passages, found with spaced-seed hashes.

A seed covers a few words in a row, but its mask ignores some of them, so a
changed word spoils only the seeds that look at it. Seeds of documents and of
benchmark items meet in an equi-join of seeds and places alone; every hit then fetches the words around it
and is extended in both directions for as long as the item and the document mostly agree, also past
words that only one of them has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Items of fewer words than this are only found whole and unchanged.
SPAN = 8
#: Which words of a window count, and the least and greatest number of words of the items that need the mask.
#: Wherever a fifth of an item's words is changed, one of its masks fits between the changes.
MASKS = (
    *(("1" * n, n, n) for n in range(1, SPAN)),
    *((mask, SPAN, None) for mask in ("11101011", "11011101", "10110111", "11111")),
    ("1111001", 10, 10),
)
#: Share of an item's words that a document must repeat, and of the words that agree within a passage.
SIMILARITY = 0.8
#: A passage with so many words of an item counts even if the rest of the item is missing.
LEAST_PASSAGE = 13
#: So many words in a row may be added or missing inside a passage.
MOST_SHIFT = 2
#: Words around a hit are compared up to this distance at least; what lies further off has hits of its own.
BLOCK = 128
#: Up to this many benchmark seeds are broadcast (about 50 MB); beyond it both sides are shuffled.
MOST_BROADCAST_SEEDS = 1_000_000
#: Up to this many blocks of benchmark words are broadcast (about 60 MB).
MOST_BROADCAST_BLOCKS = 20_000


def _words(text: str) -> Column:
    """Hashes of the lower-cased runs of letters and digits."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _needed(size: Column, least: int, greatest: int | None) -> Column:
    return size >= least if greatest is None else size.between(least, greatest)


def _seeds(texts: DataFrame, masks: dict[int, Column]) -> DataFrame:
    """One row for every word and mask that fits there: its place ``at`` and its hash ``seed``.

    ``masks`` has the numbers of the masks and which texts each is for. The
    windows are exploded first and hashed then, all in one generated loop; it
    holds the word array by reference and copies it for no window.
    """

    def seed(n: int, texts_for: Column) -> Column:
        mask = MASKS[n][0]
        words = (F.get("words", F.col("at") + k) for k, used in enumerate(mask) if used == "1")
        return F.when(texts_for & (F.col("at") + len(mask) <= F.size("words")), F.xxhash64(*words, F.lit(n)))

    windows = texts.select("*", F.posexplode("words").alias("at", "word"))
    hashed = windows.select(*texts.columns, "at", F.explode(F.array(*(seed(n, texts_for) for n, texts_for in masks.items()))).alias("seed"))
    return hashed.where(F.col("seed").isNotNull())


def _blocks(texts: DataFrame) -> DataFrame:
    """Items in blocks of ``BLOCK`` words, each with the block before and after it; ``start`` is the place of its first word."""
    block = F.explode(F.sequence(F.lit(0), F.floor((F.size("words") - 1) / BLOCK).cast("int"))).alias("block")
    start = F.greatest(F.lit(0), (F.col("block") - 1) * BLOCK)
    found = texts.where(F.size("words") > 0).select("item", "words", block).withColumn("start", start)
    return found.select("item", "block", "start", F.slice("words", F.col("start") + 1, F.lit(3 * BLOCK)).alias("item_words"))


def _around_hits(docs: DataFrame, items: DataFrame, masks: dict[int, Column], broadcast: bool) -> DataFrame:
    """Where seeds of documents and items meet, with the document's words there.

    ``first`` is where the item would begin in the document, and ``near`` the document's words from its place ``near_start`` on.
    Without ``broadcast`` only places and seeds are shuffled, and the words are fetched for the hits.
    """
    start = F.greatest(F.lit(0), F.col("first") + F.greatest(F.lit(0), (F.col("block") - 1) * BLOCK) - MOST_SHIFT - 1)
    words = F.slice("words", F.col("near_start") + 1, F.lit(3 * BLOCK + 2 * MOST_SHIFT + 2)).alias("near")
    seeds = _seeds(docs, masks)
    if broadcast:
        hits = seeds.join(F.broadcast(items), "seed")
    else:
        hits = seeds.select("doc_id", "at", "seed").join(items, "seed").drop("seed").distinct().join(docs, "doc_id")
    hits = hits.withColumn("first", F.col("at") - F.col("item_at")).withColumn("block", F.floor(F.col("item_at") / BLOCK).cast("int"))
    return hits.withColumn("near_start", start).select("doc_id", "item", "size", "item_at", "first", "block", "near_start", words)


def _agreeing() -> Column:
    """Places in the block of the item whose word stands in the document where a hit puts it.

    Two neighbouring words may also stand up to ``MOST_SHIFT`` words earlier or later.
    """

    def agrees(i: Column, shift: int) -> Column:
        return F.coalesce(F.get("near", F.col("first") + F.col("start") - F.col("near_start") + i + shift) == F.get("item_words", i), F.lit(False))

    def found(i: Column) -> Column:
        here = agrees(i, 0)
        for shift in (s * way for s in range(1, MOST_SHIFT + 1) for way in (1, -1)):
            here = here | agrees(i, shift) & (agrees(i - 1, shift) | agrees(i + 1, shift))
        return here

    return F.transform(F.filter(F.sequence(F.lit(0), F.size("item_words") - 1), found), lambda i: i + F.col("start"))


def _passages(similarity: float) -> Column:
    """The agreeing places around each of the ``hits``; all of them if they make up enough of the item."""

    def around(hit: Column) -> Column:
        """A word belongs to the passage if enough of the words between it and the hit agree."""
        at = F.array_position("places", hit)
        return F.filter("places", lambda place, i: F.abs(i + 1 - at) + 1 >= similarity * (F.abs(place - hit) + 1))

    # Of hits in a row, the first one reaches furthest ahead and the last one furthest back.
    is_end = lambda hit, i: (F.coalesce(F.get("hits", i - 1), F.lit(-2)) != hit - 1) | (F.coalesce(F.get("hits", i + 1), F.lit(-2)) != hit + 1)
    return F.when(F.size("places") >= similarity * F.col("size"), F.array("places")).otherwise(F.transform(F.filter("hits", is_end), around))


def find_contamination(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, item, n_words, similarity)`` for each document that repeats a benchmark item or a passage of one.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. ``n_words`` is the item's length, and ``similarity`` the share of its
    words that stand close together in the document, in passages of
    which about that share agrees. A pair is reported from the given share on,
    or with a passage of ``LEAST_PASSAGE`` agreeing words, whatever its share.
    Case and punctuation do not count. Items of fewer than ``SPAN`` words must
    stand in the document as they are; a single word may stand in many documents by chance, so look at ``n_words``
    before dropping any. Null and empty texts match nothing. Repeated rows give one result.
    """
    texts = benchmark.select(F.col("item_id").cast("string").alias("item"), _words("text").alias("words"))
    needed = {n: _needed(F.size("words"), *sizes) for n, (_, *sizes) in enumerate(MASKS)}
    used = texts.agg(*(F.coalesce(F.bool_or(texts_for), F.lit(False)) for texts_for in needed.values())).first()
    needed = {n: texts_for for n, texts_for in needed.items() if used[n]} or {0: F.lit(False)}
    items = _seeds(texts, needed).select("item", F.size("words").alias("size"), F.col("at").alias("item_at"), "seed")
    blocks = _blocks(texts)
    if blocks.count() <= MOST_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)

    words = docs.select("doc_id", _words("text").alias("words"))
    hits = _around_hits(words, items, dict.fromkeys(needed, F.lit(True)), items.count() <= MOST_BROADCAST_SEEDS)
    # Hits that put the same block of an item at the same place of a document are compared together.
    hits = hits.groupBy("doc_id", "item", "size", "first", "block").agg(
        F.sort_array(F.collect_set("item_at")).alias("hits"), F.any_value("near_start").alias("near_start"), F.any_value("near").alias("near")
    )
    hits = hits.join(blocks, ["item", "block"]).withColumn("places", _agreeing()).withColumn("passages", _passages(similarity))
    # Passages up to an item's length apart share one of two overlapping stretches of the document.
    stretch = lambda shift: F.floor((F.col("first") + shift) / (2 * F.col("size")))
    stretches = F.explode(F.array(2 * stretch(F.lit(0)), 2 * stretch(F.col("size")) + 1))
    joined = hits.select(
        "doc_id", "item", "size", F.array_distinct(F.flatten("passages")).alias("passage"),
        F.array_max(F.transform("passages", F.size)).alias("longest"), stretches.alias("stretch"),
    ).groupBy("doc_id", "item", "size", "stretch").agg(
        F.max("longest").alias("longest"), F.array_distinct(F.flatten(F.collect_set("passage"))).alias("passage")
    )
    found = joined.select("doc_id", "item", "size", "longest", (F.size("passage") / F.col("size")).alias("similarity"))
    found = found.where((F.col("similarity") >= similarity) | (F.col("longest") >= LEAST_PASSAGE))
    return found.groupBy("doc_id", "item", F.col("size").alias("n_words")).agg(F.max("similarity").alias("similarity"))


def contaminated_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every document that repeats an item of the benchmark, with that item."""
    docs, benchmark = (spark.read.parquet(f"{raw_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_contamination(docs, benchmark)
