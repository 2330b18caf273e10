"""Document quality by regularised quadratic discriminant analysis.

Each class of labelled documents is a normal density over transformed text
statistics. Its covariance is shrunk towards the pooled one and towards a
sphere, which keeps it invertible for rare classes. Spark sums the moments over
all labelled rows; the Cholesky factors of two small matrices are then kept in
the model, and a text's score is the posterior from the two Mahalanobis
distances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import text_blocks, word_hashes

FEATURES = ("words", "word_bytes", "vocabulary", "upper", "digits", "marks", "symbols", "repeats", "lines")
#: Shares of the pooled covariance and of the sphere in a class covariance.
POOLED, SPHERE = 0.1, 0.02

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_MARK = np.isin(_BYTES, list(b".,;:!?'\"()-"))
_SYMBOL = ~(_LETTER | _DIGIT | _SPACE | _MARK) | (_BYTES == ord("!"))


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text; all finite, for empty texts too."""
    rows = []
    for _, data, offsets in text_blocks(column):
        hashes, bounds = word_hashes(data, offsets)
        counts = {
            name: np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets])
            for name, kind in (("upper", _UPPER), ("letter", _LETTER), ("digit", _DIGIT), ("space", _SPACE), ("mark", _MARK), ("symbol", _SYMBOL), ("line", _BYTES == 10))
        }
        words, size = np.diff(bounds), np.diff(offsets)
        inked = np.maximum(size - counts["space"], 1)
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
        again = np.concatenate([[0], np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]]))]) if len(hashes) else np.zeros(1)
        rows.append(np.column_stack([
            np.log1p(words),
            np.log(inked / np.maximum(words, 1)),
            np.log1p(distinct) / np.log1p(np.maximum(words, 1)),
            np.sqrt(counts["upper"] / np.maximum(counts["letter"], 1)),
            np.sqrt(counts["digit"] / inked),
            np.sqrt(counts["mark"] / inked),
            np.sqrt(counts["symbol"] / inked),
            np.sqrt(np.diff(again[bounds]) / np.maximum(words, 1)),
            np.log1p(counts["line"] * 100 / np.maximum(words, 1)),
        ]))
    return np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))


@dataclass(frozen=True)
class QualityModel:
    """Log priors, means and inverse Cholesky factors of the classes 0 and 1."""

    log_prior: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def posterior(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = []
        for prior, mean, factor in zip(self.log_prior, self.means, self.factors, strict=True):
            z = (x - mean) @ factor.T
            density.append(prior + np.log(np.diag(factor)).sum() - 0.5 * (z**2).sum(axis=1))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))

    def score(self, text: str | Column) -> Column:
        """The score of a text column, 0 to 1; null counts as empty text."""

        def scored(texts: pa.Array) -> pa.Array:
            return pa.array(self.posterior(text_statistics(texts)))

        return F.arrow_udf(scored, "double")(text)


def _statistics(texts: pa.Array) -> pa.Array:
    x = text_statistics(texts)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to all documents with a label: ``docs(doc_id, text)``, ``labels(doc_id, quality)``.

    Rows without a label of 0 or 1 are ignored. Without any row of one class
    that class takes the pooled moments, so the model still scores.
    """
    d = len(FEATURES)
    x = F.col("x")
    rows = docs.select("doc_id", F.arrow_udf(_statistics, "array<double>")("text").alias("x")).join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
    first = [F.sum(x[i]) for i in range(d)]
    second = [F.sum(x[i] * x[j]) for i in range(d) for j in range(i + 1)]
    sums = {r[0]: np.array(r[1:], float) for r in rows.groupBy("quality").agg(F.count("*"), *first, *second).collect()}

    def moments(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean, square = s[1 : d + 1] / s[0], np.zeros((d, d))
        square[np.tril_indices(d)] = s[d + 1 :] / s[0]
        square = square + np.tril(square, -1).T
        return mean, square - np.outer(mean, mean)

    both = sum(sums.values(), np.zeros(1 + d + d * (d + 1) // 2))
    if not both[0]:
        return QualityModel(np.zeros(2), np.zeros((2, d)), np.stack([np.eye(d)] * 2))
    scale = np.diag(np.maximum(np.diag(moments(both)[1]), 1e-9))
    parts = [moments(sums.get(k, both)) for k in (0, 1)]
    weights = np.array([sums[k][0] if k in sums else 1.0 for k in (0, 1)])
    pooled = sum(w * c for w, (_, c) in zip(weights, parts, strict=True)) / weights.sum()
    factors = [np.linalg.inv(np.linalg.cholesky((1 - SPHERE) * ((1 - POOLED) * c + POOLED * pooled) + SPHERE * scale)) for _, c in parts]
    return QualityModel(np.log(weights / weights.sum()), np.stack([m for m, _ in parts]), np.stack(factors))


def held_out(doc_id: str | Column) -> Column:
    """A fifth of all documents, by their id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every document with the score of a model that never saw the held-out labels."""
    docs, labels = (spark.read.parquet(f"{raw_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
