"""Raw input tables of the statistics lake.

A raw folder holds one Parquet dataset per table, named ``<table>.parquet``:
``player_totals``, ``team_summaries``, ``team_per_game``, ``team_games``,
``source_archives`` and ``snapshot_files``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "player_totals",
    "team_summaries",
    "team_per_game",
    "team_games",
    "source_archives",
    "snapshot_files",
)


def raw_path(raw_dir: str, table: str) -> str:
    return os.path.join(raw_dir, f"{table}.parquet") if "://" not in raw_dir else f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """One raw table, with the schema stored in its Parquet footers."""
    return spark.read.parquet(raw_path(raw_dir, table))
