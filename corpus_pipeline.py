"""From raw documents to a training mix, stage by stage.

Each stage works on all documents that the one before it kept and is written as
a table, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.decontaminate import SPAN, find_contamination
from courtside.llm.exact_duplicates import exact_duplicates
from courtside.llm.id_sets import counted_ids
from courtside.llm.near_duplicates import near_duplicates
from courtside.llm.quality import fit_quality, held_out
from courtside.llm.source_mix import mix_sources
from courtside.session import new_work_folder

#: Documents with a lower quality score go.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out("doc_id"))
    return docs.where(fit_quality(docs, labels).score("text") >= LEAST_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with identical texts."""
    return docs.join(counted_ids(exact_duplicates(docs).where("NOT kept").select("doc_id")), "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, similarity 0.8 or more)."""
    return docs.join(counted_ids(near_duplicates(docs).where("NOT kept").select("doc_id")), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; items of a few words, which stand in clean texts too, do not count."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where(F.col("n_words") >= SPAN)
    return docs.join(counted_ids(found.select("doc_id")), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, each with how many ``times`` it is taken.

    Columns of the mix replace those of the same name. Rows that repeat a document are taken alike.
    """
    mixed = mix_sources(docs).drop("source").where("times > 0")
    found = ["times", *(c for c in mixed.columns if c not in ("doc_id", "times"))]
    taken = mixed.groupBy("doc_id").agg(F.max(F.struct(*found)).alias("taken")).select("doc_id", "taken.*")
    return docs.drop(*found).join(taken, "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the last stage's table."""
    folder = new_work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
