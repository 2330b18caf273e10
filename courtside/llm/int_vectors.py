"""Vectors as integers, so that distances and products are exact on every machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A component x becomes floor(SCALE * x).
SCALE = 256
#: Larger components could overflow 64-bit sums of squares; they count as not finite.
MOST_COMPONENT = 1 << 15
#: So many components are worked on at once.
BLOCK_VALUES = 1 << 20


def usable(vector: str) -> Column:
    """Whether the vector and all of its components are there and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < MOST_COMPONENT))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


def int_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows with a usable ``vector``, whose components become integers."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return rows.where(usable(vector)).withColumn(vector, scaled)


def matrix(vectors: pa.Array) -> np.ndarray:
    """An Arrow list column of vectors of one length as a matrix of 64-bit integers."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``BLOCK_VALUES`` components, for vectors of ``size`` components."""
    step = max(1, BLOCK_VALUES // size)
    for start in range(0, len(batch), step):
        yield batch.slice(start, step)
