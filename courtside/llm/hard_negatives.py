"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Every vector is stored with a summary: the mean and the deviation of each of its
segments. The product of two vectors lies within the product of their means, plus
or minus the product of their deviations, summed over the segments. Anchors meet
all rows in blocks; these bounds leave out most rows with a few coarse segments, then more
with finer ones, and only the rest are scored in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.int_vectors import int_vectors, matrix, slices
from courtside.llm.scratch import scratch_tables
from courtside.session import ensure_checkpoint_dir

POSITIVES = 5
NEGATIVES = 3
#: A negative's score is at least and at most so many percent of the positive's.
LOW, HIGH = 50, 95
#: Into how many segments a vector is cut, coarse to fine.
LEVELS = (4, 16)
#: Anchors and rows of one block; a task holds one block of each.
BLOCK_ROWS = 4096
#: Blocks are spread over at most so many tasks.
MOST_TASKS = 20_000
#: Share of the product of two lengths by which 32-bit summaries may be wrong.
_ROUNDING = 1e-5


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Per vector and level: segment means, segment deviations, and what covers rounding; all scaled to the vector's length."""
    size = vectors.shape[1]
    x = np.pad(vectors.astype(np.float64), ((0, 0), (0, -size % LEVELS[-1])))
    length = np.sqrt((x**2).sum(axis=1, keepdims=True) * _ROUNDING)
    out = []
    for n in LEVELS:
        segments = x.reshape(len(x), n, -1)
        scale = np.sqrt(segments.shape[2])
        out += [segments.mean(axis=2) * scale, segments.std(axis=2) * scale, length]
    return np.hstack(out).astype(np.float32)


def _with_summaries(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (piece for batch in batches for piece in slices(batch, size)):
            found = summaries(matrix(piece["vector"]))
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(list(found), pa.list_(pa.float32()))], [*piece.schema.names, "summary"])

    return run


class _Block:
    """Ids, labels, vectors and summaries of one block of rows."""

    def __init__(self, rows: pa.Table) -> None:
        column = lambda name: rows[name].combine_chunks()
        self.ids = column("vec_id").to_numpy(zero_copy_only=False)
        self.labels = column("label").to_numpy(zero_copy_only=False)
        self.vectors = matrix(column("vector"))
        self.summaries = column("summary").flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)

    def bounds(self, summary: np.ndarray, among: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Level by level, the least and the greatest score that the rows in ``left`` can have.

        ``left`` starts as ``among``; the caller narrows it after each level.
        """
        start = 0
        self.left = among
        for n in LEVELS:
            rows = self.summaries[self.left, start : start + 2 * n + 1]
            middle = rows[:, :n] @ summary[start : start + n]
            spread = rows[:, n:] @ summary[start + n : start + 2 * n + 1]
            yield middle - spread, middle + spread
            start += 2 * n + 1

    def best(self, vector: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact scores of these rows, highest first (ties by id), and the rows in that order."""
        scores = self.vectors[among] @ vector
        order = np.lexsort((self.ids[among], -scores))
        return scores[order], among[order]


def _positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best rows of an anchor's own label within a block."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if len(anchors) and len(rows):
            a, r = _Block(anchors), _Block(rows)
            for label in np.unique(a.labels):
                same = np.flatnonzero(r.labels == label)
                for i in np.flatnonzero(a.labels == label):
                    others = same[r.ids[same] != a.ids[i]]
                    for least, most in r.bounds(a.summaries[i], others):
                        if len(least) > count:  # so many rows surely reach this score
                            r.left = r.left[most >= np.partition(least, -count)[-count]]
                    scores, best = r.best(a.vectors[i], r.left)
                    out[0].extend([a.ids[i]] * len(best[:count]))
                    out[1].extend(r.ids[best[:count]])
                    out[2].extend(scores[:count])
        id_type = rows.schema.field("vec_id").type
        return pa.table([pa.array(out[0], id_type), pa.array(out[1], id_type), pa.array(out[2], pa.int64())], ["anchor_id", "positive_id", "positive_score"])

    return run


def _negatives(count: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best rows of other labels within a block whose scores suit each of an anchor's positives."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[list] = [[], [], [], [], []]
        if len(anchors) and len(rows):
            a, r = _Block(anchors), _Block(rows)
            for i, positives in enumerate(anchors["positives"].to_pylist()):
                ranges = [(p, -(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in positives]
                ranges = [(p, least, most) for p, least, most in ranges if least <= most]
                if not ranges:
                    continue
                lowest, highest = min(x[1] for x in ranges), max(x[2] for x in ranges)
                for least, most in r.bounds(a.summaries[i], np.flatnonzero(r.labels != a.labels[i])):
                    r.left = r.left[(most >= lowest) & (least <= highest)]
                scores, best = r.best(a.vectors[i], r.left)
                for p, floor, ceiling in ranges:
                    start = np.searchsorted(-scores, -ceiling)
                    for score, j in zip(scores[start : start + count], best[start : start + count], strict=True):
                        if score >= floor:
                            for values, value in zip(out, (a.ids[i], p["positive_id"], r.ids[j], p["positive_score"], score), strict=True):
                                values.append(value)
        id_type = rows.schema.field("vec_id").type
        types = [id_type] * 3 + [pa.int64()] * 2
        return pa.table([pa.array(*x) for x in zip(out, types, strict=True)], ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return run


def _in_blocks(anchors: DataFrame, rows: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` on every block of anchors with every block of rows."""
    anchor_blocks, row_blocks = (-(-max(1, side.count()) // BLOCK_ROWS) for side in (anchors, rows))
    tasks = min(anchor_blocks * row_blocks, MOST_TASKS)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("anchor_block", own(anchor_blocks)).withColumn("row_block", every(row_blocks))
    right = rows.withColumn("row_block", own(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    left, right = (side.repartition(tasks, "anchor_block", "row_block").groupBy("anchor_block", "row_block") for side in (left, right))
    return left.cogroup(right).applyInArrow(work, schema)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels with a score in between.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks the anchors by these
    columns. A score is the product of two vectors in integers of 1/256; higher comes first, ties by smaller ``vec_id``.
    The positives of an anchor are the best other rows of its label. A negative scores
    ``low`` to ``high`` percent of the positive, so a positive that scores below 0 has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without a label or a usable vector (see ``int_vectors``), or with a vector of another
    length than that of the first, take no part. Rows that repeat a ``vec_id`` count once: the one with the least label
    and vector. Other columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    usable = int_vectors(vectors.select("vec_id", "label", F.col("embedding").alias("vector")), "vector").where("label IS NOT NULL")
    size = usable.agg(F.min_by(F.size("vector"), F.struct("vec_id", "label", "vector"))).first()[0] or 1
    single = usable.where(F.size("vector") == size).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    kinds = {f.name: f.dataType.simpleString() for f in single.schema.fields}
    highest = lambda keys, score, other: Window.partitionBy(*keys).orderBy(F.desc(score), other)
    with scratch_tables(spark) as keep:
        rows = keep(single.mapInArrow(_with_summaries(size), f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector array<int>, summary array<float>"), "rows")
        anchors = rows.where(is_anchor)
        found = _in_blocks(anchors, rows, _positives(positives), f"anchor_id {kinds['vec_id']}, positive_id {kinds['vec_id']}, positive_score long")
        found = found.withColumn("rank", F.row_number().over(highest(["anchor_id"], "positive_score", "positive_id"))).where(F.col("rank") <= positives)
        found = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
        anchors = keep(anchors.join(found, "vec_id"), "anchors")
        schema = f"anchor_id {kinds['vec_id']}, positive_id {kinds['vec_id']}, negative_id {kinds['vec_id']}, positive_score long, negative_score long"
        found = _in_blocks(anchors, rows, _negatives(negatives, low, high), schema)
        ranked = found.withColumn("rank", F.row_number().over(highest(["anchor_id", "positive_id"], "negative_score", "negative_id")))
        return (
            ranked.where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
            .checkpoint()
        )


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth vector."""
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0)
