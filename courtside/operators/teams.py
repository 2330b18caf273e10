"""Team analytics over the gold team table (one row per team and season)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.ratios import ratio


def team_ratings(gold_team: DataFrame) -> DataFrame:
    """Win percentage and games-weighted ratings per team, per season and over all seasons.

    One aggregation with grouping sets produces both scopes in a single pass:
    ``scope`` is the season as text, or ``'all'``. Ratings are means of the
    stored season ratings weighted by games (``w + l``), over rows where both
    the rating and the games are known.
    """
    games = F.col("w") + F.col("l")

    def weighted(c: str) -> tuple:
        ok = F.col(c).isNotNull() & games.isNotNull()
        return (
            F.sum(F.when(ok, F.col(c) * games)).alias(f"_{c}_num"),
            F.sum(F.when(ok, games)).alias(f"_{c}_den"),
        )

    agg = gold_team.groupingSets([["abbreviation", "season"], ["abbreviation"]], "abbreviation", "season").agg(
        F.grouping("season").alias("_all"),
        F.sum("w").cast("bigint").alias("w"),
        F.sum("l").cast("bigint").alias("l"),
        *weighted("o_rtg"),
        *weighted("d_rtg"),
    )
    o = ratio("_o_rtg_num", "_o_rtg_den")
    d = ratio("_d_rtg_num", "_d_rtg_den")
    return agg.select(
        "abbreviation",
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("season").cast("string")).alias("scope"),
        "w",
        "l",
        ratio("w", F.col("w") + F.col("l")).alias("win_pct"),
        o.alias("o_rtg"),
        d.alias("d_rtg"),
        (o - d).alias("n_rtg"),
    )


def season_streaks(gold_team: DataFrame) -> DataFrame:
    """Runs of consecutive winning or losing seasons per franchise code.

    A missing season ends a run. Islands are found with the classic
    ``season - row_number()`` key inside each (code, outcome) partition.
    """
    df = gold_team.filter(F.col("w").isNotNull() & F.col("l").isNotNull()).select(
        "abbreviation", "season", F.when(F.col("w") > F.col("l"), "W").otherwise("L").alias("outcome")
    )
    w = Window.partitionBy("abbreviation", "outcome").orderBy("season")
    islands = df.withColumn("_island", F.col("season") - F.row_number().over(w))
    runs = islands.groupBy("abbreviation", "outcome", "_island").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).cast("int").alias("length"),
    )
    order = Window.partitionBy("abbreviation").orderBy("first_season")
    return runs.select(
        "abbreviation",
        F.row_number().over(order).cast("int").alias("streak_no"),
        "outcome",
        "first_season",
        "last_season",
        "length",
    )


def team_standings(gold_team: DataFrame) -> DataFrame:
    """Teams ranked by winning percentage within each season."""
    df = gold_team.filter(F.col("w").isNotNull() & F.col("l").isNotNull()).withColumn(
        "win_pct", ratio("w", F.col("w") + F.col("l"))
    )
    w = Window.partitionBy("season").orderBy(F.desc_nulls_last("win_pct"), F.desc("w"), F.asc("abbreviation"))
    return df.select(
        "season", "abbreviation", "w", "l", "win_pct", F.row_number().over(w).cast("int").alias("rank"), "playoffs"
    )


def team_scoring_trend(gold_team: DataFrame, n: int = 10) -> DataFrame:
    """Points per game of every team over the last ``n`` seasons present.

    The season list is at most ``n`` rows, so it is broadcast for the
    semi-join.
    """
    last = gold_team.select("season").distinct().orderBy(F.desc("season")).limit(n)
    return gold_team.join(F.broadcast(last), "season", "left_semi").select("abbreviation", "season", "pts_per_game")


def league_pace_trend(gold_team: DataFrame) -> DataFrame:
    """League pace and scoring per season: means of team values weighted by games played.

    Pace was not kept in early seasons, so those seasons have a NULL pace.
    """
    def weighted(c: str):
        ok = F.col(c).isNotNull() & F.col("g").isNotNull()
        return ratio(F.sum(F.when(ok, F.col(c) * F.col("g"))), F.sum(F.when(ok, F.col("g"))))

    return gold_team.groupBy("season").agg(
        F.count(F.lit(1)).alias("teams"),
        weighted("pace").alias("pace"),
        weighted("pts_per_game").alias("pts_per_game"),
        weighted("o_rtg").alias("o_rtg"),
    )
