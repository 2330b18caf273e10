"""Silver and gold storage: partitioned Parquet, written safely and read back typed.

Layout (every root is a parameter)::

    <silver_root>/ingest_date=<YYYY-MM>/<dataset>/season=<S>/team=<T>/part-*.parquet
    <gold_player_root>/season=<S>/team=<T>/part-*.parquet
    <gold_team_root>/season=<S>/part-*.parquet

Gold writes use dynamic partition overwrite: only the partitions present in
the written frame are replaced, all others stay. Spark stages each partition
in a hidden folder and moves it into place at job commit, so a job stopped
part way leaves every visible partition whole (old or new, never mixed) and
a rerun with the same input converges to the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from courtside.contracts import GOLD_PLAYER, GOLD_TEAM, SILVER_PLAYER, SILVER_TEAM, names, struct_type
from courtside.session import ensure_checkpoint_dir


def _join(*parts: str) -> str:
    return "/".join([parts[0].rstrip("/")] + [p.strip("/") for p in parts[1:]])


def silver_path(root: str, dataset: str, month: str) -> str:
    """The folder of one monthly silver snapshot of ``dataset``."""
    return _join(root, f"ingest_date={month}", dataset)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder with its stored schema."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str, contract) -> DataFrame:
    """A partitioned table read with the types and column order of ``contract``.

    Partition values are taken from folder names; the explicit schema stops
    Spark from guessing their types, and the final select restores the
    contract's column order (partition columns otherwise come last). Rows without a player
    or team code only keep the place of an emptied partition (see :func:`with_placeholders`).
    """
    schema = struct_type(contract)
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    key = "player_id" if "player_id" in names(contract) else "abbreviation"
    return df.filter(F.col(key).isNotNull()).select(*names(contract))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def read_gold_players(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GOLD_PLAYER)


def read_gold_teams(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GOLD_TEAM)


def read_silver_players(spark: SparkSession, root: str, month: str) -> DataFrame:
    return read_table(spark, silver_path(root, "playerdata", month), SILVER_PLAYER)


def read_silver_teams(spark: SparkSession, root: str, month: str) -> DataFrame:
    return read_table(spark, silver_path(root, "teamdata", month), SILVER_TEAM)


def scan_partition(spark: SparkSession, root: str, contract=GOLD_PLAYER, **values: object) -> DataFrame:
    """Rows of one partition, such as one season and team, with the partition columns kept.

    The filter is on partition columns, so Spark lists and reads only the
    matching folders. An absent partition gives an empty frame, not an error.
    """
    df = read_table(spark, root, contract)
    for k, v in values.items():
        df = df.filter(F.col(k) == F.lit(v))
    return df


def snapshot_months(spark: SparkSession, root: str) -> list[str]:
    """The months present under a silver root, oldest first.

    Only the one folder level ``ingest_date=<YYYY-MM>`` is listed, through
    the file system that holds the root; the snapshots' files are not.
    """
    sc = spark.sparkContext
    jvm = sc._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/ingest_date=*")
    fs = pattern.getFileSystem(sc._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    months = []
    for status in statuses:
        name = status.getPath().getName()
        value = name.split("=", 1)[1] if "=" in name else ""
        if status.isDirectory() and len(value) == 7 and value[4] == "-":
            months.append(value)
    return sorted(months)


def scan_snapshot(spark: SparkSession, root: str, dataset: str = "playerdata", month: str | None = None) -> DataFrame:
    """One monthly silver snapshot of ``dataset``; the newest month by default."""
    if month is None:
        months = snapshot_months(spark, root)
        if not months:
            raise ValueError(f"no silver snapshot under {root}")
        month = months[-1]
    contract = SILVER_PLAYER if dataset == "playerdata" else SILVER_TEAM
    return read_table(spark, silver_path(root, dataset, month), contract)


def latest_files(listing: DataFrame, suffix: str = ".parquet") -> DataFrame:
    """Per ``(dataset, ingest_date)`` folder, the newest file ending in ``suffix``.

    Markers and notes (``_SUCCESS``, ``.txt``) are never chosen even when
    newer; ties on modification time go to the smallest path.
    """
    w = Window.partitionBy("dataset", "ingest_date").orderBy(F.desc("modification_time"), F.asc("path"))
    return (
        listing.filter(F.col("path").endswith(suffix))
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("dataset", "ingest_date", "path", "modification_time")
    )


def scan_latest_file(spark: SparkSession, prefix: str, suffix: str = ".parquet") -> DataFrame:
    """Read the most recently modified ``suffix`` file under ``prefix``.

    Raises ``ValueError`` when there is none. Only one file is read, as the
    source jobs did; prefer :func:`scan_snapshot` for multi-file snapshots.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{suffix}")
        .load(prefix)
        .select("path", "modificationTime")
        .orderBy(F.desc("modificationTime"), F.asc("path"))
        .limit(1)
        .collect()
    )
    if not listing:
        raise ValueError(f"no {suffix} file under {prefix}")
    # With the base path, columns that only the folders name are kept.
    return spark.read.option("basePath", prefix).parquet(listing[0]["path"])


def match_rows(table: DataFrame, others: DataFrame, keys: Sequence[str], how: str = "left_semi", few: bool = False) -> DataFrame:
    """Rows of ``table`` whose ``keys`` are among those of ``others`` (or are not, with ``left_anti``); NULL equals NULL.

    With ``few``, which needs a bound on the number of different keys, these are copied to every task and ``table`` is not shuffled.
    """
    wanted = others.select(*[F.col(k).alias(f"_wanted_{k}") for k in keys]).distinct()
    wanted = F.broadcast(wanted) if few else wanted
    return table.join(wanted, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_wanted_{k}")) for k in keys)), how)


def in_partitions(
    table: DataFrame, touched: DataFrame, partition_cols: Sequence[str], values: Sequence[Row] | None = None
) -> DataFrame:
    """Rows of ``table`` in the partitions that ``touched`` names; other folders are not read.

    The partition values (at most seasons times team codes, or months) are
    passed as literals, since only those prune folders before the scan. Whoever has
    collected them already gives them as ``values``.
    """
    if values is None:
        values = touched.select(*partition_cols).distinct().collect()
    for i, name in enumerate(partition_cols):
        known = sorted({r[i] for r in values if r[i] is not None})
        match = F.col(name).isin(known)
        table = table.filter(match | F.col(name).isNull() if any(r[i] is None for r in values) else match)
    # The literals of a single column name its partitions exactly.
    return table if len(partition_cols) == 1 else match_rows(table, touched, partition_cols, few=True)


def _balanced(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Group rows of one output partition into few tasks before a partitioned write.

    ``rebalance`` hashes on the partition columns so each folder gets few
    files, and lets adaptive execution split an oversized folder into several
    tasks instead of one.
    """
    return df.hint("rebalance", *cols)


def with_placeholders(rows: DataFrame, replaced: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """``rows`` and a row of nulls for each partition of ``replaced`` that has none left.

    Overwriting partitions keeps those for which there are no rows; with such a row they are emptied as well.
    """
    emptied = match_rows(replaced.select(*partition_cols).distinct(), rows, partition_cols, "left_anti")
    return rows.unionByName(emptied, allowMissingColumns=True)


def replace_folder(df: DataFrame, path: str, partition_cols: Sequence[str], whole: str | None = None) -> str:
    """Make ``df`` the content of a partitioned folder, or of those values of its partition column ``whole`` that ``df`` has.

    Spark writes the new files beside the old ones and moves them into place at
    the end, so a run that stops while writing leaves the folder as it was. Readers leave out rows of nulls,
    which stand in partitions that lost all their rows.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        text = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*partition_cols).schema.fields)
        replaced = spark.read.schema(text).option("basePath", path).parquet(path).distinct()
        if whole is not None:
            replaced = match_rows(replaced, df, [whole])
        df = with_placeholders(df, replaced, partition_cols)
    return write_partitions(df, path, partition_cols)


def write_silver(df: DataFrame, root: str, dataset: str, month: str, partition_cols: Sequence[str]) -> str:
    """Write one monthly snapshot, replacing that month's folder and nothing else."""
    return replace_folder(df, silver_path(root, dataset, month), partition_cols)


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> str:
    """Replace only the partitions present in ``df`` (dynamic overwrite)."""
    (
        _balanced(df, partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    return path


def changed_partitions(rows: DataFrame, published: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Partition values for which the two tables do not hold the same rows.

    Partitions are compared by their number of rows and the sum of the rows' hashes, which
    are aggregated where the rows lie; no row is shuffled.
    """
    columns = rows.columns

    def digests(table: DataFrame, side: int) -> DataFrame:
        return table.select(*partition_cols, F.xxhash64(*columns).cast("decimal(38,0)").alias("_hash"), F.lit(side).alias("_side"))

    both = digests(rows, 1).unionByName(digests(published, -1)).groupBy(*partition_cols)
    found = both.agg(F.sum("_side").alias("_rows"), F.sum(F.col("_hash") * F.col("_side")).alias("_hash"))
    return found.filter((F.col("_rows") != 0) | (F.col("_hash") != 0)).select(*partition_cols)


def write_changed(df: DataFrame, path: str, contract, partition_cols: Sequence[str], seasons: Sequence[int] | None = None) -> int:
    """Make ``df`` the content of these seasons of a table (of all of it by default); partitions that already hold the same rows are not written.

    A run that was stopped is thus continued by starting it again. Returns the number of partitions written or emptied.
    ``df`` is read several times, so it should be a stored table.
    """
    spark = df.sparkSession
    wanted = F.lit(True) if seasons is None else F.col("season").isin(list(seasons))
    df = df.select(*names(contract)).filter(wanted)
    if not path_exists(spark, path):
        changed = df.select(*partition_cols).distinct()
    else:
        published = read_table(spark, path, contract).filter(wanted)
        changed = changed_partitions(df, published, partition_cols)
    ensure_checkpoint_dir(spark)
    changed = changed.checkpoint()
    count = changed.count()
    if count:
        write_partitions(with_placeholders(match_rows(df, changed, partition_cols, few=True), changed, partition_cols), path, partition_cols)
    return count


def write_gold_player(df: DataFrame, path: str) -> str:
    """Publish gold player rows, replacing only their ``(season, team)`` partitions."""
    return write_partitions(df.select(*names(GOLD_PLAYER)), path, ["season", "team"])


def write_gold_team(df: DataFrame, path: str) -> str:
    """Publish gold team rows, replacing only their seasons."""
    return write_partitions(df.select(*names(GOLD_TEAM)), path, ["season"])
