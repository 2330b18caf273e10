"""Game-log analytics: one row per team per game ("side").

The raw log is append-only: rows arrive hours after play, some days late,
some re-sent with a corrected score, and about 1% repeated exactly. Every
analysis starts from :func:`game_sides`, the newest arrival of each side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.contracts import GAME_SIDE, names
from courtside.functions.casts import clean_code
from courtside.functions.ratios import ratio
from courtside.operators.cleanse import latest_per_key

SIDE_KEY = ["game_id", "is_home"]
SIDE_ORDER = ["game_date", "game_id"]


def clean_sides(games: DataFrame) -> DataFrame:
    """The game-side columns of every row, codes trimmed and upper-cased."""
    codes = ("abbreviation", "opp_abbreviation")
    return games.select(*[clean_code(c).alias(c) if c in codes else F.col(c) for c in names(GAME_SIDE)])


def current_sides(games: DataFrame) -> DataFrame:
    """Newest arrival per ``(game_id, is_home)``, codes trimmed and upper-cased.

    Re-sent rows replace earlier ones; exact repeats collapse. Scores may be
    NULL.
    """
    return clean_sides(latest_per_key(games.select(*names(GAME_SIDE)), SIDE_KEY, ["loaded_at"]))


def game_sides(games: DataFrame) -> DataFrame:
    """Current sides with both scores known: the input of every game analysis."""
    return current_sides(games).filter(F.col("pts").isNotNull() & F.col("opp_pts").isNotNull())


def _won() -> F.Column:
    return F.col("pts") > F.col("opp_pts")


def ratings_from_games(sides: DataFrame) -> DataFrame:
    """Record and per-100-possession ratings per team and season."""
    has_poss = F.col("poss").isNotNull()
    agg = sides.groupBy("season", "abbreviation").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(_won()).alias("wins"),
        F.count_if(~_won()).alias("losses"),
        F.sum(F.when(has_poss, F.col("pts"))).alias("_pts"),
        F.sum(F.when(has_poss, F.col("opp_pts"))).alias("_opp"),
        F.sum("poss").alias("_poss"),
    )
    o = ratio(F.lit(100.0) * F.col("_pts"), "_poss")
    d = ratio(F.lit(100.0) * F.col("_opp"), "_poss")
    return agg.select(
        "season",
        "abbreviation",
        "games",
        "wins",
        "losses",
        ratio("wins", "games").alias("win_pct"),
        o.alias("o_rtg"),
        d.alias("d_rtg"),
        (o - d).alias("n_rtg"),
    )


def streaks(sides: DataFrame) -> DataFrame:
    """Maximal runs of wins or losses per team and season (gaps and islands).

    A team-season's games are split by game date so that no single task has
    to hold a whole team-season in order:

    1. inside each ``(team, season, day)`` the day's games are numbered into
       local runs (a run starts where the outcome changes);
    2. one small row per team-season-day (first and last outcome, number of
       local runs) is ordered per team-season - at most one row per calendar
       day - to find where a day's first run continues the previous day's
       last run, and to offset the local run numbers into season-wide ones;
    3. the runs are aggregated by their season-wide number, which Spark
       reduces map-side.
    """
    day = ["abbreviation", "season", "game_date"]
    outcome = F.when(_won(), "W").otherwise("L")
    w_day = Window.partitionBy(*day).orderBy("game_id")
    local = sides.select(*day, "game_id", outcome.alias("outcome")).withColumn(
        "_start", F.coalesce((F.lag("outcome").over(w_day) != F.col("outcome")).cast("int"), F.lit(1))
    ).withColumn("_local_no", F.sum("_start").over(w_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    days = local.groupBy(*day).agg(
        F.min_by("outcome", "game_id").alias("_first"),
        F.max_by("outcome", "game_id").alias("_last"),
        F.max("_local_no").alias("_runs"),
    )
    w_season = Window.partitionBy("abbreviation", "season").orderBy("game_date")
    merged = F.coalesce((F.lag("_last").over(w_season) == F.col("_first")).cast("int"), F.lit(0))
    before = F.coalesce(
        F.sum("_runs").over(w_season.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    offsets = days.withColumn("_merged", merged).select(
        *day,
        (before - F.sum("_merged").over(w_season.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias(
            "_offset"
        ),
    )
    numbered = local.join(offsets, day).withColumn("streak_no", (F.col("_offset") + F.col("_local_no")).cast("int"))
    return numbered.groupBy("abbreviation", "season", "streak_no").agg(
        F.first("outcome").alias("outcome"),
        F.min("game_date").alias("start_date"),
        F.max("game_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("length"),
    )


def longest_streaks(streak_rows: DataFrame) -> DataFrame:
    """Longest win and loss run per team and season, with games counted."""
    return streak_rows.groupBy("abbreviation", "season").agg(
        F.sum("length").cast("int").alias("games"),
        F.coalesce(F.max(F.when(F.col("outcome") == "W", F.col("length"))), F.lit(0)).alias("longest_win"),
        F.coalesce(F.max(F.when(F.col("outcome") == "L", F.col("length"))), F.lit(0)).alias("longest_loss"),
    )


def home_away_splits(sides: DataFrame) -> DataFrame:
    """Home and away record and scoring per team and season."""
    return sides.groupBy("season", "abbreviation", "is_home").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(_won()).alias("wins"),
        F.avg("pts").alias("avg_pts"),
        F.avg("opp_pts").alias("avg_opp_pts"),
        F.avg(F.col("pts") - F.col("opp_pts")).alias("avg_margin"),
    )


def rolling_total(sides: DataFrame, value: Column, window: int) -> DataFrame:
    """Per team-season game: its number, its ``value`` and the ``total`` over it and up to ``window - 1`` games before it.

    The rolling sum is the running total minus the running total
    ``window`` games earlier. Game numbers and running totals are built from
    per-day offsets (one row per team-season-day, ordered per team-season),
    and "``window`` games earlier" is an equi-join on ``(team, season,
    game_no)``, whose keys are unique - so no task ever holds a whole
    team-season. Values are integers, so the sums are exact.
    """
    day = ["abbreviation", "season", "game_date"]
    w_day = Window.partitionBy(*day).orderBy("game_id", "is_home")
    base = sides.select(*day, "game_id", "is_home", value.cast("int").alias("value")).withColumn(
        "_pos", F.row_number().over(w_day)
    ).withColumn(
        "_day_sum", F.sum(F.col("value").cast("bigint")).over(w_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    days = base.groupBy(*day).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("value").cast("bigint")).alias("_total"))
    earlier = Window.partitionBy("abbreviation", "season").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(
        *day,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_games_before"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_total_before"),
    )
    numbered = base.join(offsets, day).select(
        "abbreviation",
        "season",
        "game_id",
        "is_home",
        "game_date",
        (F.col("_games_before") + F.col("_pos")).cast("int").alias("game_no"),
        "value",
        (F.col("_total_before") + F.col("_day_sum")).alias("_prefix"),
    )
    back = numbered.select(
        "abbreviation", "season", (F.col("game_no") + window).alias("game_no"), F.col("_prefix").alias("_prefix_back")
    )
    rolled = numbered.join(back, ["abbreviation", "season", "game_no"], "left")
    return rolled.withColumn("total", F.col("_prefix") - F.coalesce("_prefix_back", F.lit(0))).drop("_prefix", "_prefix_back")


def rolling_margin(sides: DataFrame, window: int = 10) -> DataFrame:
    """Mean margin of each game and up to ``window - 1`` games before it, per team-season."""
    return rolling_total(sides, F.col("pts") - F.col("opp_pts"), window).select(
        "abbreviation",
        "season",
        "game_id",
        "game_date",
        "game_no",
        F.col("value").alias("margin"),
        (F.col("total").cast("double") / F.least(F.col("game_no"), F.lit(window))).alias("rolling_margin"),
    )


def rolling_form(sides: DataFrame, gold_teams: DataFrame, window: int = 10) -> DataFrame:
    """Share of wins in each game and up to ``window - 1`` games before it, beside the team's net rating of the season."""
    games = F.least(F.col("game_no"), F.lit(window))
    rated = rolling_total(sides, _won(), window).join(gold_teams.select("season", "abbreviation", "n_rtg"), ["season", "abbreviation"], "left")
    return rated.select(
        "season", "abbreviation", "game_id", "is_home", "game_date", "game_no", (F.col("value") == 1).alias("won"),
        games.alias("form_games"), (F.col("total") / games).alias("form_win_pct"), "n_rtg",
    )


def head_to_head(sides: DataFrame) -> DataFrame:
    """Record and points of every team against every opponent, per season."""
    return sides.groupBy("season", "abbreviation", "opp_abbreviation").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(_won()).alias("wins"),
        F.count_if(~_won()).alias("losses"),
        F.sum("pts").cast("bigint").alias("points_for"),
        F.sum("opp_pts").cast("bigint").alias("points_against"),
    )


def back_to_back(sides: DataFrame) -> DataFrame:
    """Results in the second game of back-to-back days versus all other games.

    Only a day's first game can follow a game on the previous day (a later
    game the same day follows one on the same day), so the work is one
    aggregation per team-season-day and a lag over those day rows - at most
    one per calendar day per team-season - never a window over every game.
    """
    day = ["abbreviation", "season", "game_date"]
    per_day = sides.groupBy(*day).agg(
        F.min_by(_won(), "game_id").alias("_first_won"),
        F.count(F.lit(1)).alias("_games"),
        F.count_if(_won()).alias("_wins"),
    )
    w = Window.partitionBy("abbreviation", "season").orderBy("game_date")
    b2b = F.coalesce(F.datediff("game_date", F.lag("game_date").over(w)) == 1, F.lit(False))
    flagged = per_day.withColumn("_b2b", b2b)
    first_win = F.col("_first_won").cast("int")
    agg = flagged.groupBy("season", "abbreviation").agg(
        F.count_if(F.col("_b2b")).alias("b2b_games"),
        F.sum(F.when(F.col("_b2b"), first_win).otherwise(0)).cast("bigint").alias("b2b_wins"),
        F.sum(F.col("_games") - F.col("_b2b").cast("int")).cast("bigint").alias("other_games"),
        F.sum(F.col("_wins") - F.when(F.col("_b2b"), first_win).otherwise(0)).cast("bigint").alias("other_wins"),
    )
    return agg.withColumn("b2b_win_pct", ratio("b2b_wins", "b2b_games")).withColumn(
        "other_win_pct", ratio("other_wins", "other_games")
    )


def game_pair_problems(current: DataFrame) -> DataFrame:
    """Games whose two sides are missing or disagree, with the first problem found.

    Both sides of a game meet in one grouped aggregation (home and away picked
    with conditional ``max``), so no self-join is needed.
    """
    side = F.struct("abbreviation", "opp_abbreviation", "game_date", "season", "pts", "opp_pts")
    pairs = current.groupBy("game_id").agg(
        F.max(F.when(F.col("is_home"), side)).alias("h"), F.max(F.when(~F.col("is_home"), side)).alias("a")
    )
    h, a = F.col("h"), F.col("a")
    team_mismatch = (
        (h["abbreviation"] != a["opp_abbreviation"])
        | (h["opp_abbreviation"] != a["abbreviation"])
        | (h["game_date"] != a["game_date"])
        | (h["season"] != a["season"])
    )
    score_mismatch = ~h["pts"].eqNullSafe(a["opp_pts"]) | ~h["opp_pts"].eqNullSafe(a["pts"])
    problem = (
        F.when(h.isNull() | a.isNull(), "one_side")
        .when(F.coalesce(team_mismatch, F.lit(True)), "team_mismatch")
        .when(score_mismatch, "score_mismatch")
        .when(F.coalesce(h["pts"] == a["pts"], F.lit(False)), "tie")
    )
    return pairs.select("game_id", problem.alias("problem")).filter(F.col("problem").isNotNull())


def split_game_log(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean game log and the quarantined sides of problem games."""
    problems = game_pair_problems(current)
    clean = current.join(problems, "game_id", "left_anti")
    quarantined = current.join(problems, "game_id", "inner")
    return clean, quarantined


def score_quantiles(sides: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of team points per season."""
    q = sides.groupBy("season").agg(
        F.count(F.lit(1)).alias("sides"), F.percentile_approx("pts", [0.5, 0.9], accuracy).alias("_q")
    )
    return q.select("season", "sides", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"))


def daily_points(sides: DataFrame) -> DataFrame:
    """League totals per game date: sides, distinct games and points."""
    per_game = sides.groupBy("game_date", "game_id").agg(
        F.count(F.lit(1)).alias("sides"), F.sum("pts").alias("points")
    )
    return per_game.groupBy("game_date").agg(
        F.sum("sides").cast("bigint").alias("sides"),
        F.count(F.lit(1)).alias("games"),
        F.sum("points").cast("bigint").alias("points"),
    )


def standings_from_games(sides: DataFrame) -> DataFrame:
    """Wins, losses and winning percentage per team and season."""
    agg = sides.groupBy("season", "abbreviation").agg(
        F.count_if(_won()).alias("wins"), F.count_if(~_won()).alias("losses")
    )
    return agg.withColumn("win_pct", ratio("wins", F.col("wins") + F.col("losses")))


# ---------------------------------------------------------------- SRS ------

_SRS_SCHEMA = "season int, abbreviation string, games bigint, mov double, sos double, rating double"


def _solve_srs(pdf: pd.DataFrame) -> pd.DataFrame:
    """Solve one season: r_t - mean(r over t's opponents) = mov_t for every team t with a side.

    A team seen only as an opponent has a rating but no equation. Contradicting
    equations get the least-squares solution; of several solutions the one with the least sum of
    squares is taken, so ratings sum to 0 within each connected group of teams.
    Input rows are (team, opponent, games between them, the team's games and
    mean margin), so the size is bounded by teams squared, not by games.
    """
    teams = sorted(set(pdf["abbreviation"]) | set(pdf["opp_abbreviation"]))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    system = np.eye(n)
    mov = np.zeros(n)
    games = np.zeros(n)
    for row in pdf.itertuples(index=False):
        i, j = idx[row.abbreviation], idx[row.opp_abbreviation]
        system[i, j] -= row.n_pair / row.games
        games[i] = row.games
        mov[i] = row.mov
    known = games > 0
    ratings = np.linalg.lstsq(system[known], mov[known], rcond=1e-10)[0]
    out = pd.DataFrame({"abbreviation": teams, "rating": ratings, "games": games, "mov": mov})
    out = out[out["games"] > 0]
    out.insert(0, "season", int(pdf["season"].iloc[0]))
    out["sos"] = out["rating"] - out["mov"]
    out["games"] = out["games"].astype("int64")
    return out[["season", "abbreviation", "games", "mov", "sos", "rating"]]


def srs_ratings(sides: DataFrame) -> DataFrame:
    """Schedule-adjusted ratings (simple rating system) per team and season.

    Spark reduces the game log to per-team margins and per-pair game counts;
    each season's small linear system (teams x teams) is then solved with
    numpy in a grouped map.
    """
    margin = F.col("pts") - F.col("opp_pts")
    team = sides.groupBy("season", "abbreviation").agg(
        F.count(F.lit(1)).alias("games"), F.avg(margin).alias("mov")
    )
    pairs = sides.groupBy("season", "abbreviation", "opp_abbreviation").agg(F.count(F.lit(1)).alias("n_pair"))
    rows = pairs.join(team, ["season", "abbreviation"], "inner")
    return rows.groupBy("season").applyInPandas(_solve_srs, _SRS_SCHEMA)


# ---------------------------------------------------------------- Elo ------

_ELO_SCHEMA = "season int, abbreviation string, games bigint, rating double, peak double"


def _elo_partition(
    batches: Iterator[pd.DataFrame], start: float, k: float, home_edge: float
) -> Iterator[pd.DataFrame]:
    """Walk one partition's games in order, carrying only the current season's ratings."""
    season = None
    rating: dict[str, float] = {}
    peak: dict[str, float] = {}
    games: dict[str, int] = {}

    def flush() -> pd.DataFrame:
        teams = sorted(rating)
        return pd.DataFrame(
            {
                "season": [season] * len(teams),
                "abbreviation": teams,
                "games": [games[t] for t in teams],
                "rating": [rating[t] for t in teams],
                "peak": [peak[t] for t in teams],
            }
        )

    for pdf in batches:
        for s, h, a, won in zip(pdf["season"], pdf["abbreviation"], pdf["opp_abbreviation"], pdf["won"]):
            if s != season:
                if season is not None and rating:
                    yield flush()
                season, rating, peak, games = int(s), {}, {}, {}
            rh, ra = rating.get(h, start), rating.get(a, start)
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh - home_edge) / 400.0))
            delta = k * ((1.0 if won else 0.0) - expected)
            rh, ra = rh + delta, ra - delta
            rating[h], rating[a] = rh, ra
            peak[h] = max(peak.get(h, rh), rh)
            peak[a] = max(peak.get(a, ra), ra)
            games[h] = games.get(h, 0) + 1
            games[a] = games.get(a, 0) + 1
    if season is not None and rating:
        yield flush()


def elo_ratings(current: DataFrame, start: float = 1500.0, k: float = 20.0, home_edge: float = 100.0) -> DataFrame:
    """Elo ratings per team and season, updated game by game in date order.

    Elo is sequential within a season, so each season is hash-partitioned to
    one task and its games sorted there; the task streams its sorted Arrow
    batches and keeps only the ratings of the season in progress, never the
    season's games, in memory.
    """
    home = current.filter(
        F.col("is_home") & F.col("pts").isNotNull() & F.col("opp_pts").isNotNull()
    ).select("season", "game_date", "game_id", "abbreviation", "opp_abbreviation", _won().alias("won"))
    ordered = home.repartition("season").sortWithinPartitions("season", *SIDE_ORDER)
    return ordered.mapInPandas(lambda it: _elo_partition(it, start, k, home_edge), _ELO_SCHEMA)
