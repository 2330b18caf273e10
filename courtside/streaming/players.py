"""Streaming landing of monthly player loads into a current silver table.

Each arriving load (one ``ingest_date``) is cleansed like silver and merged
into the silver table: per stint ``(season, player_id, team)`` the row of the
newest load wins, then the largest source row id. Loads inside one
micro-batch are merged together, which gives the same result as merging them
one by one. A load that arrives again changes nothing, and a restart re-runs
at most the last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtside.contracts import SILVER_PLAYER, STINT_KEY, names, struct_type
from courtside.operators.cleanse import silver_players
from courtside.streaming.merge import landed_rows, merge_latest, read_current

# Arriving player rows: ids and season typed, every measure still text.
PLAYER_ROW_SCHEMA = T.StructType(
    [
        T.StructField(n, T.LongType() if n == "seas_id" else T.IntegerType() if n == "season" else T.StringType())
        for n in names(SILVER_PLAYER)
    ]
)


def player_load_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving player load files under ``source_dir``."""
    return landed_rows(spark, source_dir, PLAYER_ROW_SCHEMA, files_per_batch)


def merge_player_load(batch: DataFrame, silver_table: str) -> None:
    """Cleanse one batch of raw player rows and merge it into the silver table, which is partitioned by season."""
    merge_latest(silver_players(batch), silver_table, STINT_KEY, ["ingest_date", "seas_id"], ["season"])


def start_player_landing(
    spark: SparkSession, source_dir: str, silver_table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Land player loads as they arrive, keeping the silver table current."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_player_load(batch, silver_table)

    return (
        player_load_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_silver(spark: SparkSession, silver_table: str) -> DataFrame:
    """The current silver table in contract order."""
    return read_current(spark, silver_table, struct_type(SILVER_PLAYER), names(SILVER_PLAYER), ["season"])
