"""Who is who: players behind rows without an id, and one current row per player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.casts import text_to_int


def name_key(c: str = "player") -> Column:
    """A player name for comparisons: lower case, without white space around it; NULL for a blank one."""
    name = F.lower(F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return F.when(name != "", name)


def resolve_missing_ids(raw: DataFrame) -> DataFrame:
    """The rows of every load that have no player id, each with the player it must belong to.

    A candidate is a player id that some row gives for the same name and birth year; an unknown year, on either
    side, fits every year. ``resolved_id`` is set only if there is exactly one candidate, so namesakes are never
    guessed at. Candidates are counted once for each distinct name and year, not for each row.
    """
    rows = raw.withColumn("_name", name_key()).withColumn("_born", text_to_int("birth_year"))
    nameless = rows.filter(F.col("player_id").isNull()).dropDuplicates(["ingest_date", "seas_id"])
    asked = nameless.filter("_name IS NOT NULL").select("_name", "_born").distinct()
    known = rows.filter("player_id IS NOT NULL AND _name IS NOT NULL").select("_name", F.col("_born").alias("_known_born"), "player_id").distinct()
    fits = F.col("_born").isNull() | F.col("_known_born").isNull() | (F.col("_born") == F.col("_known_born"))
    found = asked.join(known, "_name").filter(fits).groupBy("_name", "_born").agg(
        F.count_distinct("player_id").alias("candidates"), F.min("player_id").alias("_id")
    )
    found = found.select(F.col("_name").alias("_found_name"), F.col("_born").alias("_found_born"), "candidates", "_id")
    same = (F.col("_name") == F.col("_found_name")) & F.col("_born").eqNullSafe(F.col("_found_born"))
    return nameless.join(found, same, "left").select(
        "ingest_date", "seas_id", "season", "team", "player",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_id")).alias("resolved_id"),
    )


def player_dimension(silver: DataFrame, newest_season: Column) -> DataFrame:
    """One row per player: current name, birth year and position, career span, and whether they play in ``newest_season``.

    Each of the three is taken on its own from the player's latest row that has it, so a gap in the newest row hides nothing.
    """
    age = F.struct("season", "ingest_date", "seas_id")

    def latest(name: str, value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), age)).alias(name)

    def text(name: str) -> Column:
        value = F.trim(name)
        return F.when(~value.isin("", "NA"), value)

    players = silver.groupBy("player_id").agg(
        latest("player", text("player")),
        latest("birth_year", F.col("birth_year")),
        latest("pos", text("pos")),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )
    return players.withColumn("active", F.col("last_season") == newest_season)
