"""Streaming jobs over the game log.

Game rows arrive as files (one or more per delivery) in a source folder. A
stream reads them in arrival order and, in each micro-batch:

1. upserts the batch into the *current game table* - one row per
   ``(game_id, is_home)``, newest ``loaded_at`` winning, partitioned by season
   so a batch rewrites only the seasons it changes;
2. optionally refreshes a derived result (streaks, daily totals, standings)
   for just the groups the batch touched, recomputed from the current table.

Late rows and re-sent corrections are never dropped: a re-sent side replaces
its earlier version, and every derived group it touches is recomputed. The
stream's checkpoint records progress; a restart re-runs at most the last
batch, and every step is idempotent, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtside.contracts import GAME_SIDE, names, struct_type
from courtside.operators import games
from courtside.streaming.merge import drop_placeholders, landed_rows, merge_latest, read_current, replace_groups

# Schema of arriving game rows (the raw game log).
GAME_ROW_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("opp_abbreviation", T.StringType()),
        T.StructField("is_home", T.BooleanType()),
        T.StructField("pts", T.IntegerType()),
        T.StructField("opp_pts", T.IntegerType()),
        T.StructField("overtimes", T.IntegerType()),
        T.StructField("poss", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("ingest_date", T.StringType()),
    ]
)


def game_row_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving game rows, read from ``source_dir`` as files land there."""
    return landed_rows(spark, source_dir, GAME_ROW_SCHEMA, files_per_batch)


def upsert_game_batch(batch: DataFrame, current_table: str, groups: Sequence[str] = ()) -> DataFrame | None:
    """Merge one batch of raw game rows into the current game table; returns the ``groups`` of its sides and of the versions they meet."""
    return merge_latest(games.clean_sides(batch), current_table, games.SIDE_KEY, ["loaded_at"], ["season"], groups)


def read_current_games(spark: SparkSession, current_table: str) -> DataFrame:
    """The current game table with the game-side columns."""
    return read_current(spark, current_table, struct_type(GAME_SIDE), names(GAME_SIDE), ["season"])


def _scored(current: DataFrame) -> DataFrame:
    return current.filter(F.col("pts").isNotNull() & F.col("opp_pts").isNotNull())


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_game_upsert(
    spark: SparkSession, source_dir: str, current_table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep the current game table up to date as game rows arrive."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_game_batch(batch, current_table)

    return _run(game_row_stream(spark, source_dir, files_per_batch), handle, checkpoint)


def start_game_streaks(
    spark: SparkSession,
    source_dir: str,
    current_table: str,
    result_table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep every team-season's win and loss streaks current.

    A late game can split or merge runs anywhere in a season, so each touched
    team-season is recomputed in full from the current table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = upsert_game_batch(batch, current_table, ["abbreviation", "season"])
        replace_groups(_scored(read_current_games(spark, current_table)), touched, games.streaks, result_table, ["season"], ["season"])

    return _run(game_row_stream(spark, source_dir, files_per_batch), handle, checkpoint)


def start_daily_points(
    spark: SparkSession,
    source_dir: str,
    current_table: str,
    result_table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep daily league totals (sides, games, points) current; late rows are never dropped.

    The totals have one row a day, so they are partitioned by decade: a folder for each year would hold next to
    nothing, and opening the files would take longer than computing them. Totals stored by year need a new
    ``result_table``, which the first batch fills from the current games.
    """

    def by_decade(rows: DataFrame) -> DataFrame:
        return rows.withColumn("game_decade", (F.floor(F.year("game_date") / 10) * 10).cast("int"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = by_decade(upsert_game_batch(batch, current_table, ["game_date"]))
        current = by_decade(_scored(read_current_games(spark, current_table)))
        replace_groups(current, touched, lambda sides: by_decade(games.daily_points(sides)), result_table, ["game_decade"])

    return _run(game_row_stream(spark, source_dir, files_per_batch), handle, checkpoint)


def start_team_standings(
    spark: SparkSession,
    source_dir: str,
    current_table: str,
    result_table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep season records of every team current; a re-sent row changes, never adds, a result."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = upsert_game_batch(batch, current_table, ["season", "abbreviation"])
        replace_groups(
            _scored(read_current_games(spark, current_table)),
            touched,
            games.standings_from_games,
            result_table,
            ["season"],
            ["season"],
        )

    return _run(game_row_stream(spark, source_dir, files_per_batch), handle, checkpoint)


STREAK_COLUMNS = ["abbreviation", "season", "streak_no", "outcome", "start_date", "end_date", "length"]
DAILY_COLUMNS = ["game_date", "sides", "games", "points"]
STANDINGS_COLUMNS = ["season", "abbreviation", "wins", "losses", "win_pct"]


def read_result(spark: SparkSession, result_table: str, columns: list[str]) -> DataFrame:
    """A derived result table read back with its own column order."""
    rows = spark.read.option("basePath", result_table).parquet(result_table)
    return drop_placeholders(rows, ["season", "game_decade"]).select(*columns)
