"""Where published rows come from, and how the monthly exports change.

Each function takes ``(spark, raw_dir)`` and reads the archive listing ``source_archives``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.contracts import STINT_KEY
from courtside.operators.roster import filter_valid_teams
from courtside.plans.publish import typed_ids
from courtside.sources import archives
from courtside.sources.raw import read_raw


def stint_origins(lines: DataFrame) -> DataFrame:
    """For each published stint, the archive, member and line that its values come from, and how many lines it has.

    ``lines`` are parsed lines with their ``ingest_date``. The newest load wins, then the largest row id, as in
    silver; of copies, the last line of the last archive. Only keys and places are shuffled, and maxima are taken before that.
    """
    place = F.struct("ingest_date", "seas_id", "archive", "line_number", "member")
    known = filter_valid_teams(lines).dropna(subset=STINT_KEY)
    found = known.groupBy(*STINT_KEY).agg(F.max(place).alias("_place"), F.count(F.lit(1)).alias("n_lines"))
    return found.select(*STINT_KEY, *[F.col(f"_place.{c}") for c in ("ingest_date", "archive", "member", "line_number")], "n_lines")


def gold_player_lineage(spark: SparkSession, raw_dir: str, month: str | None = None) -> DataFrame:
    """The origin of every gold player row as of ``month`` (the newest landed)."""
    slices = archives.text_slices(read_raw(spark, raw_dir, "source_archives")).filter(F.col("member") == "csv/Player Totals.csv")
    slices = slices.withColumn("ingest_date", archives.ingest_month("archive"))
    if month is not None:
        slices = slices.filter(F.col("ingest_date") <= month)
    lines, _malformed = archives.parse_csv_members(slices, [*STINT_KEY, "seas_id"], carry=["ingest_date"])
    return stint_origins(typed_ids(lines))


def column_history(members: DataFrame) -> DataFrame:
    """For every member and column name, the months that had it, and whether the member's newest month still has it.

    ``members`` has an ``ingest_date`` and a ``header`` for each landed member.
    """
    names = F.array_distinct(archives.header_fields("header"))
    columns = members.select("member", "ingest_date", F.explode_outer(F.filter(names, lambda n: n != "")).alias("column_name"))
    spans = columns.groupBy("member", "column_name").agg(
        F.min("ingest_date").alias("first_month"), F.max("ingest_date").alias("last_month"), F.count_distinct("ingest_date").alias("months")
    )
    newest = spans.groupBy("member").agg(F.max("last_month").alias("_newest"))
    return spans.filter("column_name IS NOT NULL").join(newest, "member").select(
        "member", "column_name", "first_month", "last_month", "months", (F.col("last_month") == F.col("_newest")).alias("current")
    )


def source_column_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which columns the exported CSV members gained or lost over the months."""
    landed, _unreadable = archives.bronze_members(read_raw(spark, raw_dir, "source_archives"), contents=False)
    return column_history(landed.filter(F.col("member").endswith(".csv")))
