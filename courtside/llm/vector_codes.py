"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

The codebooks are improved in rounds. A vector keeps, for each of its parts, the
closest entries in order, each with a lower bound on its distance, and one outer
bound for all other entries. When the entries have moved, the bounds shrink by
as much. Only where a bound no longer exceeds the distance to the part's own entry are
distances computed again, in integers: to the closest entries as far as needed, and to all
entries if even the outer bound is reached. How many entries are kept adapts to
how many were needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.group_values import join_group_values
from courtside.llm.int_vectors import int_vectors, matrix, slices
from courtside.llm.scratch import scratch_tables
from courtside.session import ensure_checkpoint_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: The kept entries settle at least this share of the parts that need any of them.
SETTLED = 0.95
#: Bounds are stored in 16 bits, rounded down by more than what that can lose.
_ROUND_DOWN, _MOST_BOUND = 1 - 2**-10, 60000.0
#: A distance and an entry's number in one integer: the least one is the nearest entry, ties to the lower number.
_NUMBER_BITS = 8


@dataclass
class VectorCodes:
    """``rows`` of ``vec_id, label, code, error``, and the codebooks by part, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray


def _keys(part: np.ndarray, entries: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Squared distances of each part (row) to its entries, with their numbers; the arrays broadcast."""
    total = np.zeros(np.broadcast_shapes((len(part), 1), numbers.shape), np.int64)
    for j in range(part.shape[1]):
        total += (part[:, j, None] - entries[..., j]) ** 2
    return (total << _NUMBER_BITS) | numbers


def _distance(keys: np.ndarray) -> np.ndarray:
    return np.sqrt((keys >> _NUMBER_BITS).astype(np.float64))


def _ordered(bounds: np.ndarray) -> np.ndarray:
    """Lower the bounds so that each holds for its entry and for all that follow."""
    return np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1].copy()


def search_all(part: np.ndarray, book: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each part: the key of the nearest entry, the ``keep`` closest entries, and their distances with the next one's."""
    keys = _keys(part, book[None], np.arange(len(book))[None])
    if keep < len(book):
        closest = np.sort(np.partition(keys, keep, axis=1)[:, : keep + 1], axis=1)
        bounds = _distance(closest)
    else:
        closest = np.sort(keys, axis=1)
        bounds = np.hstack([_distance(closest), np.full((len(part), 1), np.inf)])
    return closest[:, 0], closest[:, :keep] & ((1 << _NUMBER_BITS) - 1), bounds


def search_near(
    part: np.ndarray, book: np.ndarray, moves: np.ndarray, near: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The same after the entries moved, from the closest entries and bounds kept before.

    Also returns how many further entries had to be looked at; one more than were kept means all.
    """
    keep = near.shape[1]
    bounds = bounds - np.hstack([moves[near], np.full((len(near), 1), moves.max())])
    bounds = _ordered(bounds)
    best = _keys(part, book[near[:, :1]], near[:, :1])[:, 0]
    reach = (bounds[:, 1:] <= _distance(best)[:, None]).sum(axis=1)

    some = np.flatnonzero((reach > 0) & (reach < keep))
    if len(some):
        keys = _keys(part[some], book[near[some]], near[some])
        looked_at = np.arange(keep) <= reach[some, None]
        best[some] = np.where(looked_at, keys, np.iinfo(np.int64).max).min(axis=1)
        known = np.where(looked_at, _distance(keys), bounds[some, :-1])
        # The nearest entry comes first; where distances are equal, the lower number is nearest.
        order = np.argsort(np.where(keys == best[some, None], -1.0, known), axis=1)
        near[some] = np.take_along_axis(near[some], order, axis=1)
        bounds[some, :-1] = np.take_along_axis(known, order, axis=1)
    every = np.flatnonzero(reach == keep)
    if len(every):
        best[every], near[every], bounds[every] = search_all(part[every], book, keep)
    return best, near, _ordered(bounds), reach


def _needed(reach: np.ndarray, keep: int) -> int:
    """How many entries to keep: as many as nearly all parts needed that did not need every entry."""
    settled = reach[(reach > 0) & (reach < keep)]
    return keep if not len(settled) else max(2, min(keep, 1 + int(np.quantile(settled, SETTLED, method="higher"))))


def _assigned(
    rows: pa.RecordBatch, size: int, books: np.ndarray, moves: np.ndarray | None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]]:
    """Rows in pieces, with their parts, the keys of their nearest entries, and the state to keep."""
    parts, entries, width = books.shape
    groups = [rows]
    if moves is not None:  # earlier pieces kept different numbers of entries
        sizes = pc.binary_length(rows["near"]).to_numpy()
        groups = [rows.take(pa.array(np.flatnonzero(sizes == n))) for n in np.unique(sizes)]
    for piece in (piece for group in groups for piece in slices(group, size)):
        values = matrix(piece["vector"])
        values = np.pad(values, ((0, 0), (0, parts * width - size))).reshape(len(piece), parts, width)
        best = np.empty((len(piece), parts), np.int64)
        if moves is None:
            keep = max(1, entries // 4)
            found = [search_all(values[:, p], books[p], keep) for p in range(parts)]
            nears, bounds = [f[1] for f in found], [f[2] for f in found]
        else:
            near = np.frombuffer(b"".join(piece["near"].to_pylist()), np.uint8).reshape(len(piece), parts, -1).astype(np.int64)
            bound = np.frombuffer(b"".join(piece["bounds"].to_pylist()), np.float16).reshape(len(piece), parts, -1).astype(np.float64)
            found = [search_near(values[:, p], books[p], moves[p], near[:, p].copy(), bound[:, p]) for p in range(parts)]
            keep = _needed(np.concatenate([f[3] for f in found]), near.shape[2])
            nears, bounds = [f[1][:, :keep] for f in found], [f[2][:, : keep + 1] for f in found]
        for p in range(parts):
            best[:, p] = found[p][0]
        yield piece, values, best, nears, bounds


def _assign_round(size: int, books: np.ndarray, moves: np.ndarray | None):
    """One round over a partition: the rows with their new state, then one row with the sums of all parts by entry."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        schema = None
        for batch in batches:
            schema = schema or pa.schema([*(batch.schema.field(c) for c in ("vec_id", "label", "vector")), ("near", pa.binary()), ("bounds", pa.binary()), ("sums", pa.list_(pa.int64()))])
            for piece, values, best, nears, bounds in _assigned(batch, size, books, moves):
                numbers = best & ((1 << _NUMBER_BITS) - 1)
                for p in range(parts):
                    columns = [np.bincount(numbers[:, p], values[:, p, j], entries) for j in range(width)]
                    sums[p] += np.stack([*columns, np.bincount(numbers[:, p], minlength=entries)], axis=1).astype(np.int64)
                near = np.stack(nears, axis=1).astype(np.uint8).reshape(len(piece), -1)
                bound = (np.clip(np.stack(bounds, axis=1), 0, _MOST_BOUND) * _ROUND_DOWN).astype(np.float16).reshape(len(piece), -1)
                state = [pa.array([row.tobytes() for row in a], pa.binary()) for a in (near, bound)]
                kept = [piece[c] for c in ("vec_id", "label", "vector")]
                yield pa.RecordBatch.from_arrays([*kept, *state, pa.nulls(len(piece), pa.list_(pa.int64()))], schema=schema)
        if schema is not None:
            nothing = [pa.nulls(1, field.type) for field in list(schema)[:-1]]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array([sums.ravel()], pa.list_(pa.int64()))], schema=schema)

    return run


def _final_codes(size: int, books: np.ndarray, moves: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, _, best, _, _ in _assigned(batch, size, books, moves):
                codes = (best & ((1 << _NUMBER_BITS) - 1)).astype(np.uint8)
                error = (best >> _NUMBER_BITS).sum(axis=1)
                columns = [piece["vec_id"], piece["label"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return run


def _moved(books: np.ndarray, sums: DataFrame) -> np.ndarray:
    """Every entry as the rounded-down mean of its parts; entries without parts stay."""
    totals = sums.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    parts, entries, width = books.shape
    flat = [0] * (parts * entries * (width + 1))
    for at, total in totals.collect():  # as many numbers as the codebooks hold
        flat[at] = int(total)
    new = books.copy()
    for i in range(parts * entries):
        *total, count = flat[i * (width + 1) : (i + 1) * (width + 1)]
        if count:
            new[i // entries, i % entries] = [t // count for t in total]
    return new


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> VectorCodes:
    """Learn codebooks from all ``vectors(vec_id, embedding, label)`` and give every vector its code.

    A vector is cut into ``parts`` equal parts (filled up with zeros if its length is no multiple).
    The codebooks start as the parts of the ``entries`` (at most 256) vectors with the smallest ``vec_id``.
    ``code`` has one byte per part; ``error`` is the squared distance to the chosen entries, in integers of 1/256.

    Vectors that are null, empty or of another length than the first, and those with
    null, infinite or very large components (see ``int_vectors``), have no code and no
    row. Repeated rows count each time. Other columns are ignored. Of an empty table nothing is returned.
    """
    if not 1 <= entries <= 1 << _NUMBER_BITS:
        raise ValueError(f"a codebook has 1 to 256 entries, not {entries}")
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    table = int_vectors(vectors.select("vec_id", "label", F.col("embedding").alias("vector")), "vector")
    first = table.orderBy("vec_id", "vector").limit(1).collect()
    size = len(first[0]["vector"]) if first else parts
    table = table.where(F.size("vector") == size)
    width = -(-size // parts)
    start = [r["vector"] for r in table.orderBy("vec_id", "vector").limit(entries).collect()]
    books = np.pad(np.array(start, np.int64).reshape(len(start), size), ((0, 0), (0, parts * width - size)))
    books = np.ascontiguousarray(books.reshape(len(start), parts, width).transpose(1, 0, 2))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema.fields)
    ids = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema.fields if f.name != "vector")
    moves = None
    with scratch_tables(spark) as keep:
        for n in range(rounds if start else 0):
            state = keep(table.mapInArrow(_assign_round(size, books, moves), f"{kept}, near binary, bounds binary, sums array<bigint>"), f"round{n}")
            new = _moved(books, state.where("sums IS NOT NULL"))
            moves, books = np.sqrt(((new - books) ** 2).sum(axis=2).astype(np.float64)), new
            table = state.where("sums IS NULL").drop("sums")
        codes = table.mapInArrow(_final_codes(size, books, moves), f"{ids}, code binary, error bigint").checkpoint()
    return VectorCodes(codes, books)


def vector_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The code of every vector, with its error and that of all vectors of its label."""
    found = encode_vectors(spark.read.parquet(f"{raw_dir}/embeddings.parquet"))
    labels = found.rows.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")).checkpoint()
    digest = sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    rows = join_group_values(found.rows, labels, "label", size="n", spread_by="vec_id")
    return rows.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
