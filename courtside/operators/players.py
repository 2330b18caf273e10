"""Player analytics over the gold player table.

Every ratio is a ratio of sums (see :func:`courtside.functions.ratio`), so a
traded player's stints merge into one season line without averaging stored
percentages. Distinct counts are computed in two explicit levels (first per
player-season, then per group) so that each level is an ordinary partial
aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.codes import SUMMARY_ROW_PATTERN
from courtside.functions.ratios import ratio


def _ids_filter(df: DataFrame, col: str, values: Iterable | DataFrame | None) -> DataFrame:
    if values is None:
        return df
    if isinstance(values, DataFrame):
        return df.join(values.select(F.col(values.columns[0]).alias(col)).distinct(), col, "left_semi")
    return df.filter(F.col(col).isin(list(values)))


def player_seasons(gold: DataFrame) -> DataFrame:
    """Gold rows merged per ``(player_id, season)``: summed g and pts, and pts per game."""
    return (
        gold.groupBy("player_id", "season")
        .agg(F.sum("g").alias("g"), F.sum("pts").alias("pts"), F.count(F.lit(1)).alias("n_teams"))
        .withColumn("pts_pg", ratio("pts", "g"))
    )


def player_season_averages(gold: DataFrame) -> DataFrame:
    """Per-game averages per player and season, stints merged."""
    measures = ["pts", "trb", "ast", "stl", "blk", "tov", "mp"]
    agg = gold.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).cast("int").alias("n_teams"),
        F.sum("g").cast("bigint").alias("g"),
        *[F.sum(m).alias(f"_{m}") for m in measures],
    )
    return agg.select(
        "player_id",
        "season",
        "n_teams",
        "g",
        *[ratio(f"_{m}", "g").alias(f"{m}_pg") for m in measures],
    )


def player_career_stats(gold: DataFrame) -> DataFrame:
    """Career totals, seasons played, and per-game and per-season averages."""
    per_season = gold.groupBy("player_id", "season").agg(
        F.sum("g").alias("g"), F.sum("pts").alias("pts"), F.sum("trb").alias("trb"), F.sum("ast").alias("ast")
    )
    career = per_season.groupBy("player_id").agg(
        F.count(F.lit(1)).cast("int").alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.sum("g").cast("bigint").alias("g"),
        F.sum("pts").alias("pts"),
        F.sum("trb").alias("trb"),
        F.sum("ast").alias("ast"),
    )
    return career.select(
        "player_id",
        "seasons",
        "first_season",
        "last_season",
        "g",
        "pts",
        "trb",
        "ast",
        ratio("pts", "g").alias("pts_pg"),
        ratio("pts", "seasons").alias("pts_per_season"),
    )


def shooting_percentages(gold: DataFrame, by: Sequence[str] = ("player_id", "season")) -> DataFrame:
    """FG, 2P, 3P, FT and effective FG percentages as ratios of sums over ``by``."""
    s = gold.groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in ["fg", "fga", "x2p", "x2pa", "x3p", "x3pa", "ft", "fta"]]
    )
    return s.select(
        *by,
        "fga",
        "x3pa",
        "fta",
        ratio("fg", "fga").alias("fg_pct"),
        ratio("x2p", "x2pa").alias("x2p_pct"),
        ratio("x3p", "x3pa").alias("x3p_pct"),
        ratio("ft", "fta").alias("ft_pct"),
        ratio(F.col("fg") + F.lit(0.5) * F.col("x3p"), "fga").alias("e_fg_pct"),
    )


def true_shooting(gold: DataFrame, by: Sequence[str] = ("player_id", "season")) -> DataFrame:
    """True shooting percentage, points per shooting possession: pts / (2 * (fga + 0.44 * fta)).

    Sums over ``by`` first; NULL when there were no shots.
    """
    s = gold.groupBy(*by).agg(F.sum("pts").alias("pts"), F.sum("fga").alias("fga"), F.sum("fta").alias("fta"))
    return s.select(
        *by, "pts", "fga", "fta", ratio("pts", F.lit(2.0) * (F.col("fga") + F.lit(0.44) * F.col("fta"))).alias("ts_pct")
    )


def _ranked(df: DataFrame, order: Sequence, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a top-k (each task keeps k rows); the rank
    window then runs over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_scorers(gold: DataFrame, since: int = 2016, k: int = 10) -> DataFrame:
    """Players with the most total points since a season."""
    totals = (
        gold.filter(F.col("season") >= since)
        .groupBy("player_id")
        .agg(F.sum("pts").alias("total_pts"), F.max_by(F.trim("player"), "season").alias("player"))
        .filter(F.col("total_pts").isNotNull())
    )
    ranked = _ranked(totals, [F.desc("total_pts"), F.asc("player_id")], k)
    return ranked.select("rank", "player_id", "player", "total_pts")


def top_three_point(gold: DataFrame, k: int = 10, min_attempts: float = 1) -> DataFrame:
    """Players with the best career three-point percentage (ratio of sums)."""
    s = (
        gold.groupBy("player_id")
        .agg(F.sum("x3p").alias("x3p"), F.sum("x3pa").alias("x3pa"))
        .filter(F.col("x3pa") >= min_attempts)
        .withColumn("x3p_pct", ratio("x3p", "x3pa"))
    )
    ranked = _ranked(s, [F.desc_nulls_last("x3p_pct"), F.desc("x3pa"), F.asc("player_id")], k)
    return ranked.select("rank", "player_id", "x3p", "x3pa", "x3p_pct")


def compare_players(
    gold: DataFrame,
    ids: Iterable[str] | DataFrame,
    seasons: Iterable[int] | None = None,
    teams: Iterable[str] | None = None,
) -> DataFrame:
    """Side-by-side season lines for chosen players under optional filters.

    ``ids`` may be a list or a one-column DataFrame of player ids (applied as
    a semi-join, so the list can be as large as the data).
    """
    df = _ids_filter(gold, "player_id", ids)
    if seasons is not None:
        df = df.filter(F.col("season").isin([int(s) for s in seasons]))
    if teams is not None:
        df = df.filter(F.col("team").isin(list(teams)))
    s = df.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).cast("int").alias("n_teams"),
        F.sum("g").cast("bigint").alias("g"),
        *[F.sum(c).alias(f"_{c}") for c in ["pts", "trb", "ast", "fg", "fga", "x3p", "x3pa", "ft", "fta"]],
    )
    return s.select(
        "player_id",
        "season",
        "n_teams",
        "g",
        ratio("_pts", "g").alias("pts_pg"),
        ratio("_trb", "g").alias("trb_pg"),
        ratio("_ast", "g").alias("ast_pg"),
        ratio("_fg", "_fga").alias("fg_pct"),
        ratio("_x3p", "_x3pa").alias("x3p_pct"),
        ratio("_ft", "_fta").alias("ft_pct"),
    )


def preview(df: DataFrame, order: Sequence[str] = ("season", "team", "player_id"), n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order, so the look is repeatable."""
    return df.orderBy(*order).limit(n)


def player_team_history(gold: DataFrame) -> DataFrame:
    """Each team a player played for, with first and last season and the order of stops."""
    per = gold.groupBy("player_id", "team").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("season").cast("int").alias("seasons"),
        F.sum("g").cast("bigint").alias("g"),
    )
    w = Window.partitionBy("player_id").orderBy("first_season", "team")
    return per.withColumn("stop_no", F.row_number().over(w).cast("int"))


def season_stat_leaders(
    gold: DataFrame, k: int = 10, stats: Sequence[str] = ("pts", "trb", "ast", "stl", "blk")
) -> DataFrame:
    """Top ``k`` players of each season in each stat, stints merged.

    The rank filter lets Spark insert a map-side group limit before the
    shuffle, so a crowded season sends at most ``k`` rows per task and stat.
    """
    totals = gold.groupBy("season", "player_id").agg(*[F.sum(s).alias(s) for s in stats])
    long = totals.select(
        "season",
        "player_id",
        F.inline(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).alias("value")) for s in stats])),
    ).filter(F.col("value").isNotNull())
    w = Window.partitionBy("season", "stat").orderBy(F.desc("value"), F.asc("player_id"))
    ranked = long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("season", "stat", F.col("rank").cast("int"), "player_id", "value")


def player_year_over_year(gold: DataFrame) -> DataFrame:
    """Change in points per game from each season to the immediately next one."""
    ps = player_seasons(gold)
    w = Window.partitionBy("player_id").orderBy("season")
    with_prev = ps.select(
        "player_id",
        "season",
        "pts_pg",
        F.lag("season").over(w).alias("_prev_season"),
        F.lag("pts_pg").over(w).alias("prev_pts_pg"),
    )
    return with_prev.filter(F.col("_prev_season") == F.col("season") - 1).select(
        "player_id", "season", "pts_pg", "prev_pts_pg", (F.col("pts_pg") - F.col("prev_pts_pg")).alias("change")
    )


def career_points_milestones(gold: DataFrame, milestones: Sequence[int] = (5000, 10000, 20000)) -> DataFrame:
    """The season each player's cumulative points first reached each milestone."""
    ps = player_seasons(gold)
    w = Window.partitionBy("player_id").orderBy("season").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = ps.select("player_id", "season", F.sum(F.coalesce("pts", F.lit(0.0))).over(w).alias("cumulative_pts"))
    reached = cum.withColumn("milestone", F.explode(F.array(*[F.lit(int(m)) for m in milestones]))).filter(
        F.col("cumulative_pts") >= F.col("milestone")
    )
    first = reached.groupBy("player_id", "milestone").agg(F.min(F.struct("season", "cumulative_pts")).alias("_f"))
    return first.select(
        "player_id", F.col("milestone").cast("int"), F.col("_f.season").alias("season"), F.col("_f.cumulative_pts").alias("cumulative_pts")
    )


def roster_continuity(gold: DataFrame) -> DataFrame:
    """Share of each team-season's players who played for that team the season before."""
    pairs = gold.select("team", "season", "player_id").distinct()
    w = Window.partitionBy("team", "player_id").orderBy("season")
    flagged = pairs.withColumn("_returning", (F.lag("season").over(w) == F.col("season") - 1).cast("int"))
    agg = flagged.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("players"), F.coalesce(F.sum("_returning"), F.lit(0)).cast("bigint").alias("returning")
    )
    return agg.select("team", "season", "players", "returning", ratio("returning", "players").alias("share"))


def league_era_averages(gold: DataFrame) -> DataFrame:
    """League-wide scoring and shooting per season, from the player totals."""
    def both(a: str, b: str):
        return F.col(a).isNotNull() & F.col(b).isNotNull()

    per_player = gold.groupBy("season", "player_id").agg(
        F.sum(F.when(both("pts", "mp"), F.col("pts"))).alias("pts36_pts"),
        F.sum(F.when(both("pts", "mp"), F.col("mp"))).alias("pts36_mp"),
        F.sum(F.when(both("x3pa", "fga"), F.col("x3pa"))).alias("rate_x3pa"),
        F.sum(F.when(both("x3pa", "fga"), F.col("fga"))).alias("rate_fga"),
        F.sum("fg").alias("fg"),
        F.sum("fga").alias("fga"),
        F.sum("ft").alias("ft"),
        F.sum("fta").alias("fta"),
    )
    s = per_player.groupBy("season").agg(
        F.count(F.lit(1)).alias("players"),
        *[F.sum(c).alias(c) for c in ["pts36_pts", "pts36_mp", "rate_x3pa", "rate_fga", "fg", "fga", "ft", "fta"]],
    )
    return s.select(
        "season",
        "players",
        ratio(F.lit(36.0) * F.col("pts36_pts"), "pts36_mp").alias("pts_per_36"),
        ratio("rate_x3pa", "rate_fga").alias("x3pa_rate"),
        ratio("fg", "fga").alias("fg_pct"),
        ratio("ft", "fta").alias("ft_pct"),
    )


def age_curve(gold: DataFrame) -> DataFrame:
    """Scoring by whole age across all seasons."""
    per = (
        gold.filter(F.col("age").isNotNull())
        .withColumn("age", F.floor("age").cast("int"))
        .groupBy("age", "player_id", "season")
        .agg(F.sum("g").alias("g"), F.sum("pts").alias("pts"))
    )
    s = per.groupBy("age").agg(
        F.count(F.lit(1)).alias("player_seasons"), F.sum("g").cast("bigint").alias("g"), F.sum("pts").alias("pts")
    )
    return s.select("age", "player_seasons", "g", ratio("pts", "g").alias("pts_pg"))


def position_scoring_shares(gold: DataFrame, unknown: str = "UNK") -> DataFrame:
    """Share of each season's points by listed position (``G-F`` counts as ``G``)."""
    pos = F.split(F.upper(F.trim("pos")), "-", 2).getItem(0)
    pos = F.when(pos.isNull() | (pos == ""), F.lit(unknown)).otherwise(pos)
    per = gold.withColumn("position", pos).groupBy("season", "position").agg(F.sum("pts").alias("pts"))
    total = F.sum("pts").over(Window.partitionBy("season"))
    return per.select("season", "position", "pts", ratio("pts", total).alias("share"))


def debut_cohorts(gold: DataFrame, later: int = 5) -> DataFrame:
    """Cohorts by debut season: size, mean career span, and how many played ``later`` seasons on."""
    ps = gold.select("player_id", "season").distinct()
    w = Window.partitionBy("player_id")
    flagged = ps.withColumn("_debut", F.min("season").over(w))
    per_player = flagged.groupBy("player_id").agg(
        F.min("_debut").alias("debut"),
        F.max("season").alias("last"),
        F.max((F.col("season") == F.col("_debut") + later).cast("int")).alias("_active"),
    )
    return per_player.groupBy("debut").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg(F.col("last") - F.col("debut") + 1).alias("avg_span"),
        F.sum("_active").cast("bigint").alias("still_active_5"),
    )


def gold_partition_inventory(gold: DataFrame) -> DataFrame:
    """Rows, players and traded players per ``(season, team)`` partition."""
    return gold.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("player_id").alias("n_players"),
        F.count_if(F.col("changed_team") == 1).alias("n_changed"),
    )


def stints_per_player_season(silver: DataFrame, summary_pattern: str = SUMMARY_ROW_PATTERN) -> DataFrame:
    """How many player-seasons had 1, 2, 3... stints, per season (marker rows excluded)."""
    per = (
        silver.filter(~F.col("team").rlike(summary_pattern))
        .groupBy("season", "player_id")
        .agg(F.count(F.lit(1)).cast("int").alias("n_stints"))
    )
    return per.groupBy("season", "n_stints").agg(F.count(F.lit(1)).alias("players"))


def trade_stint_reconciliation(silver: DataFrame) -> DataFrame:
    """Compare each marker row with the sums of that player-season's stint rows.

    One aggregation per player-season: the marker with the most teams is
    picked with a ``max`` over a struct led by its team count, and the stints
    are summed conditionally in the same pass.
    """
    is_marker = F.col("team").rlike(r"^[2-9]TM$")
    n = F.regexp_extract("team", r"^([2-9])TM$", 1).try_cast("int")
    agg = silver.groupBy("season", "player_id").agg(
        F.max(F.when(is_marker, F.struct(n.alias("n"), F.col("g").alias("g"), F.col("pts").alias("pts")))).alias("_m"),
        F.count_if(~is_marker).cast("int").alias("n_stints"),
        F.sum(F.when(~is_marker, F.col("g"))).cast("bigint").alias("g_stints"),
        F.sum(F.when(~is_marker, F.col("pts"))).alias("pts_stints"),
    )
    out = agg.filter(F.col("_m").isNotNull()).select(
        "season",
        "player_id",
        F.col("_m.n").alias("n_declared"),
        "n_stints",
        F.col("_m.g").cast("bigint").alias("g_marker"),
        "g_stints",
        F.col("_m.pts").alias("pts_marker"),
        "pts_stints",
    )
    consistent = (
        (F.col("n_declared") == F.col("n_stints"))
        & (F.col("g_marker") == F.col("g_stints"))
        & (F.col("pts_marker") == F.col("pts_stints"))
    )
    return out.withColumn("consistent", F.coalesce(consistent, F.lit(False)))


def approx_distinct_players(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per season (HyperLogLog++, relative error ``rsd``)."""
    return raw.groupBy("season").agg(F.approx_count_distinct("player_id", rsd).cast("double").alias("n_players_approx"))


def approx_points_quantiles(gold: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of season points per player."""
    ps = player_seasons(gold).filter(F.col("pts").isNotNull())
    q = ps.groupBy("season").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("pts", [0.1, 0.5, 0.9], accuracy).alias("_q")
    )
    return q.select("season", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["p10", "p50", "p90"])])
