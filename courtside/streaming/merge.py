"""Idempotent merges of micro-batches into partitioned Parquet tables.

Structured Streaming delivers each micro-batch to ``foreachBatch`` at least
once: after a crash the last batch runs again with the same data. Every merge
here is therefore a pure function of (table, batch) that reaches the same
table when repeated:

* :func:`merge_latest` - upsert rows by key, newest version winning;
* :func:`replace_groups` - recompute a derived result for the groups a
  batch touched and replace exactly those groups.

Both rewrite only the partitions in which something changes (dynamic overwrite), also
those that a row leaves. Overwriting keeps a partition for which there are no
rows, so one that lost its last row gets a row of nulls, which is never read
back. Spark moves the new files into place once all are written, so a write may
read the partitions that it replaces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.cleanse import latest_per_key
from courtside.session import ensure_checkpoint_dir
from courtside.sources import lake
from courtside.sources.staging import staged


def landed_rows(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``source_dir``.

    By default a batch takes all files that have landed since the last one: a large delivery consists of many
    files, and a merge for each of them would rewrite the same partitions as many times.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _read_existing(spark: SparkSession, table: str, schema) -> DataFrame | None:
    if not lake.path_exists(spark, table):
        return None
    return spark.read.schema(schema).option("basePath", table).parquet(table)


def drop_placeholders(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """``rows`` without those that only keep the place of an emptied partition."""
    return rows.dropna("all", subset=[c for c in rows.columns if c not in partition_cols])


def merge_latest(
    incoming: DataFrame,
    table: str,
    keys: Sequence[str],
    order: Sequence[str],
    partition_cols: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame | None:
    """Upsert ``incoming`` into ``table``: per key the row greatest in ``order`` wins.

    ``incoming`` must carry the partition columns. Earlier versions are found by key in the whole table, for which
    only a few columns of both are read and compared. Whole rows are read only of the versions that are newer, and of the
    partitions that these change; others are not written. Returns the distinct values of ``groups``,
    if any, among the incoming rows and the versions that they replace.
    """
    spark = incoming.sparkSession
    ensure_checkpoint_dir(spark)
    existing = _read_existing(spark, table, incoming.schema)
    if existing is None:
        lake.write_partitions(latest_per_key(incoming, keys, order), table, partition_cols)
        return incoming.select(*groups).distinct() if groups else None
    known = reduce(or_, (F.col(c).isNotNull() for c in dict.fromkeys([*keys, *order])))
    columns = list(dict.fromkeys([*keys, *order, *partition_cols, *groups]))
    held = existing.filter(known).select(F.lit(True).alias("_held"), *[F.col(c).alias(f"_held_{c}") for c in columns])
    arrived = latest_per_key(incoming.select(*columns), keys, order)
    met = arrived.join(held, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in keys)), "left")
    is_newer = F.col("_held").isNull() | (F.struct(*order) > F.struct(*[F.col(f"_held_{c}") for c in order]))
    # Of the others only the groups are needed: their results may be missing if the last run was stopped.
    met = met.withColumn("_newer", is_newer)
    met = met.select(*[F.col(c) if c in ("_newer", *groups) else F.when(F.col("_newer"), F.col(c)).alias(c) for c in met.columns])
    with staged(met if groups else met.filter("_newer")) as met:
        before = lambda rows, cols: rows.filter("_held").select(*[F.col(f"_held_{c}").alias(c) for c in cols])
        touched = met.select(*groups).unionByName(before(met, groups)).distinct().checkpoint() if groups else None
        newer = met.filter("_newer")
        left = before(newer, partition_cols).withColumn("_left", F.lit(True))
        changed = newer.select(*partition_cols, F.lit(False).alias("_left")).unionByName(left)
        # At most a row for each partition; it tells whether rows only leave that partition.
        found = changed.groupBy(*partition_cols).agg(F.min("_left").alias("_left")).collect()
        if found:
            fresh = latest_per_key(lake.match_rows(incoming, newer, keys), keys, order)
            replaced = lake.in_partitions(existing.select(*incoming.columns), changed, partition_cols, found)
            merged = lake.match_rows(drop_placeholders(replaced, partition_cols), newer, keys, "left_anti").unionByName(fresh)
            if any(r["_left"] for r in found):
                merged = lake.with_placeholders(merged, changed, partition_cols)
            lake.write_partitions(merged, table, partition_cols)
    return touched


def replace_groups(
    source: DataFrame,
    touched: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    table: str,
    partition_cols: Sequence[str],
    source_partition_cols: Sequence[str] = (),
) -> None:
    """Recompute ``compute`` for the groups in ``touched`` and replace them in ``table``.

    ``touched`` holds the group key columns (which include the partition
    columns). ``compute`` runs on the source rows of those groups only; rows
    of untouched groups in the same partitions are kept as they are. If ``touched`` also names
    ``source_partition_cols``, other partitions of the source are not read. A table that does not exist yet gets
    the groups of the whole source.
    """
    spark = source.sparkSession
    keys = touched.columns
    if not lake.path_exists(spark, table):
        lake.write_partitions(compute(source), table, partition_cols)
        return
    if source_partition_cols:
        source = lake.in_partitions(source, touched, source_partition_cols)
    # With the range of the groups, files of the source that hold none of them are skipped.
    ends = [end(k).alias(f"_{end.__name__}_{k}") for k in keys for end in (F.min, F.max)]
    found = touched.groupBy(*partition_cols).agg(*ends).collect()
    for k in keys:
        lows, highs = ([r[f"_{end}_{k}"] for r in found if r[f"_{end}_{k}"] is not None] for end in ("min", "max"))
        if lows:
            source = source.filter(F.col(k).between(min(lows), max(highs)) | F.col(k).isNull())
    fresh = compute(lake.match_rows(source, touched, keys))
    existing = _read_existing(spark, table, fresh.schema).select(*fresh.columns)
    replaced = drop_placeholders(lake.in_partitions(existing, touched, partition_cols, found), partition_cols)
    rows = lake.match_rows(replaced, touched, keys, "left_anti").unionByName(fresh)
    filled = Observation()
    with staged(rows.observe(filled, F.collect_set(F.struct(*partition_cols)).alias("partitions"))) as rows:
        if {tuple(r[c] for c in partition_cols) for r in found} - {tuple(r) for r in filled.get["partitions"]}:
            rows = lake.with_placeholders(rows, replaced, partition_cols)
        lake.write_partitions(rows, table, partition_cols)


def read_current(spark: SparkSession, table: str, schema, columns: Sequence[str], partition_cols: Sequence[str]) -> DataFrame:
    """A merged table read back with a fixed schema and column order."""
    rows = spark.read.schema(schema).option("basePath", table).parquet(table)
    return drop_placeholders(rows, partition_cols).select(*columns)
