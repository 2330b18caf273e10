"""Mix sources to target weights by balanced sampling with the cube method.

A source's target share turns into a rate: every document is taken the whole
part of the rate, and once more with the fractional part as its probability.
Rather than drawing each document on its own, the cube method moves the
probabilities to 0 or 1 along directions that keep the source's expected words
and documents unchanged, so the mix meets its targets almost exactly. It runs
in blocks of documents on all executors; each block leaves at most two
documents undecided, which meet again in the next round, until one small
landing per source is left.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.session import ensure_checkpoint_dir

#: Weights of the sources in code-point order, repeating; null comes last.
SOURCE_WEIGHTS = (5, 2, 1)
#: No source is taken more often than this on average.
MOST_REPEATS = 3
BLOCK = 2000  # documents decided together

_ALMOST = 1e-9


def balance(p: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Move the probabilities to 0 or 1, but for two at most, keeping sum(p) and sum(p * size).

    Three open documents at a time move along the direction that changes
    neither sum, until one of them is decided.
    """
    rng = np.random.default_rng(seed).random
    p = p.tolist()
    size = size.tolist()
    window: list[int] = []
    for i in range(len(p)):
        if _ALMOST < p[i] < 1 - _ALMOST:
            window.append(i)
        if len(window) < 3:
            continue
        a, b, c = (size[k] for k in window)
        step = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        up = min((1 - p[k] if s > 0 else p[k]) / abs(s) for k, s in zip(window, step, strict=True) if s)
        down = min((p[k] if s > 0 else 1 - p[k]) / abs(s) for k, s in zip(window, step, strict=True) if s)
        move = up if rng() * (up + down) < down else -down
        for k, s in zip(window, step, strict=True):
            p[k] += move * s
            if not _ALMOST < p[k] < 1 - _ALMOST:
                p[k] = float(round(p[k]))
        window = [k for k in window if 0 < p[k] < 1]
    return np.array(p)


def land(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last open documents, then close the gap in words that this leaves.

    The gap is at most about one long document; a few shorter ones change sides
    to make up for it, the longest that fits first.
    """
    landed = np.round(p)
    gap = float(((p - landed) * size).sum())
    while True:
        fits = (landed == (gap < 0)) & (size > 0) & (size <= abs(gap))
        if not fits.any():
            return landed
        k = int(np.argmax(np.where(fits, size, -1)))
        landed[k] = 1 - landed[k]
        gap -= size[k] if landed[k] else -size[k]


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """``target`` words for each row of ``sizes(source, source_size, ...)``, one row per source.

    Targets follow the weights and add up to all words, but stop at ``most``
    times the source's size; the excess goes to the others by weight. That is
    the water level at which the capped targets add up to the total.
    """
    by_name, by_cap = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("cap", F.col("source").asc_nulls_last())
    position = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int")).cast("double")
    rows = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size") / F.col("weight"))
    full = most * F.coalesce(F.sum("source_size").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("source_size").over(Window.partitionBy())
    rows = rows.withColumn("level", (total - full) / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
    level = F.min(F.when(F.col("level") <= F.col("cap"), F.struct("cap", "level"))).over(Window.partitionBy())["level"]
    target = F.least(most * F.col("source_size").cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return rows.select(*sizes.columns, target.alias("target"))


def _decide(block: pd.DataFrame) -> pd.DataFrame:
    # Long documents first, so that the open ones at the end are short.
    block = block.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    seed = int(pd.util.hash_array(block["doc_id"].astype(str).to_numpy()).sum(dtype=np.uint64))
    p = balance(block["p"].to_numpy(), block["size"].to_numpy(float), seed)
    if block["blocks"].iloc[0] == 1:
        p = land(p, block["size"].to_numpy(float))
    return block.assign(p=p)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """How often each document enters a mix as large as the input.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``size`` (words; null
    text has 0), ``source_size``, ``target`` (of its source), ``times`` and
    ``taken`` (words taken, repeats counted). Null is a source of its own.
    Documents without words are taken as often as others of their source. The
    same input gives the same mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", words.alias("size")).checkpoint()
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")), weights, most)
    sources = sources.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)).checkpoint()
    rated = sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    rows = rated.select("doc_id", "source", "size", "source_size", "target", F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("p"), "rows")

    open_rows = sources.agg(F.max("rows")).first()[0] or 0
    blocks, done = F.ceil(F.col("rows") / BLOCK), None
    while True:
        rows = rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), F.col("blocks")))
        rows = rows.groupBy("source", "block").applyInPandas(_decide, rows.schema).checkpoint()
        decided = rows.where("p IN (0, 1)")
        done = decided if done is None else done.union(decided)
        if open_rows <= BLOCK:
            break
        # Two open documents a block at most go on.
        open_rows = 2 * ceil(open_rows / BLOCK)
        rows, blocks = rows.where("p NOT IN (0, 1)"), F.ceil(2 * F.col("blocks") / BLOCK)
    times = (F.col("whole") + F.col("p")).cast("long")
    return done.select("doc_id", "size", "source_size", "target", times.alias("times"), (F.col("size") * times).alias("taken"), "source")


def source_mixture(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every document with the words that the mix takes of it."""
    mixed = mix_sources(spark.read.parquet(f"{raw_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "times", "source")
