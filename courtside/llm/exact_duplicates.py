"""Exact duplicates found through content-defined chunks.

Texts are cut where a rolling hash of the last 16 bytes hits a pattern, so equal
passages give equal chunks wherever they stand. A chunk's identifier is its
SHA-256, verified against the bytes of every chunk that carries it; each distinct
chunk moves once. A document's recipe, the ordered list of its identifiers, then
stands for its text: only recipes are grouped, and long texts never move whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import text_blocks
from courtside.session import ensure_checkpoint_dir

LEAST_CHUNK = 1024
MOST_CHUNK = 65536
CUT_MASK = np.uint32(0x7FF)  # one position in 2048

_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def _cut_points(data: np.ndarray) -> np.ndarray:
    """Positions after which the hash of the last 16 bytes asks for a cut."""
    h = _GEAR[data]
    for width, factor in ((1, 3), (2, 5), (4, 17), (8, 257)):
        h[width:] = h[width:] + h[:-width] * np.uint32(factor)
    return np.flatnonzero((h >> np.uint32(9)) & CUT_MASK == 0) + 1


def chunks(text: bytes) -> list[bytes]:
    """The text in chunks of ``LEAST_CHUNK`` to ``MOST_CHUNK`` bytes (the last may be shorter)."""
    if len(text) <= LEAST_CHUNK:
        return [text] if text else []
    cuts = _cut_points(np.frombuffer(text, np.uint8))
    out, start = [], 0
    while len(text) - start > LEAST_CHUNK:
        i = np.searchsorted(cuts, start + LEAST_CHUNK)
        end = min(int(cuts[i]) if i < len(cuts) else len(text), start + MOST_CHUNK, len(text))
        out.append(text[start:end])
        start = end
    return out + [text[start:]] if start < len(text) else out


def _texts(column: pa.Array) -> Iterator[list[list[bytes]]]:
    """Chunks of every text, in lists of about one block."""
    for _, data, offsets in text_blocks(column):
        yield [chunks(data[lo:hi].tobytes()) for lo, hi in zip(offsets[:-1], offsets[1:], strict=True)]


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        recipes = [b"".join(sha256(c).digest() for c in text) for block in _texts(batch.column(1)) for text in block]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(recipes, pa.binary()), batch.column(2)], ["doc_id", "recipe", "text_sha256"])


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _texts(batch.column(0)):
            rows = {sha256(c).digest(): c for text in block for c in text}
            yield pa.RecordBatch.from_arrays([pa.array(rows.keys(), pa.binary()), pa.array(rows.values(), pa.binary())], ["chunk_id", "chunk"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with identical texts; the largest ``doc_id`` of a group stays.

    ``docs`` needs ``doc_id`` (never null) and ``text``; null text counts as
    empty, and other columns are ignored. Returns one row per input row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (hex).
    A row that repeats with its ``doc_id`` counts each time and is marked alike.
    Should two different chunks ever share an identifier, the job stops instead
    of merging their documents.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("text").mapInArrow(_chunk_rows, "chunk_id binary, chunk binary")
    clashes = found.groupBy("chunk_id").agg(F.min("chunk").alias("least"), F.max("chunk").alias("most")).where("least <> most").count()
    if clashes:
        raise ValueError(f"{clashes} chunk identifiers stand for different bytes")

    id_type = texts.schema["doc_id"].dataType.simpleString()
    recipes = texts.withColumn("text_sha256", F.sha2("text", 256)).mapInArrow(_recipes, f"doc_id {id_type}, recipe binary, text_sha256 string").checkpoint()
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


#: The same groups by comparing whole texts.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicate_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every document with the copy that stays."""
    return exact_duplicates(spark.read.parquet(f"{raw_dir}/documents.parquet"))
