"""Silver cleansing: typing, newest-version selection and imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.contracts import (
    PLAYER_CASTS,
    SILVER_PLAYER,
    SILVER_TEAM,
    STINT_KEY,
    TEAM_CASTS,
    TEAM_PER_GAME_MEASURES,
    TEAM_SUMMARY_MEASURES,
)
from courtside.contracts import names
from courtside.functions.casts import clean_code, text_to_bool, typed

_ALIASES = {"integer": "int", "long": "bigint"}


def type_columns(df: DataFrame, contract: Sequence[tuple[str, str]], keep_extra: bool = False) -> DataFrame:
    """Apply a typed contract in one projection.

    Text columns are converted leniently (see ``courtside.functions.casts``);
    columns already of the declared type pass through untouched; other numeric
    columns use ``try_cast``. A listed column that is missing fails, as the
    contract is required. With ``keep_extra`` unlisted columns follow, in their
    original order.
    """
    current = {f.name: _ALIASES.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in df.schema.fields}
    missing = [n for n, _ in contract if n not in current]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    cols = []
    for name, dtype in contract:
        src = current[name]
        if src == dtype:
            cols.append(F.col(name))
        elif src == "string":
            cols.append(typed(name, dtype))
        else:
            cols.append(F.col(name).try_cast(dtype).alias(name))
    listed = {n for n, _ in contract}
    if keep_extra:
        cols += [F.col(c) for c in df.columns if c not in listed]
    return df.select(*cols)


def cast_in_place(df: DataFrame, contract: Sequence[tuple[str, str]]) -> DataFrame:
    """Cast the listed columns where they stand; unlisted columns pass through unchanged.

    The open form of a contract: column order is preserved and a missing
    listed column fails. Text converts leniently, as in :func:`type_columns`.
    """
    wanted = dict(contract)
    missing = [n for n in wanted if n not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    current = {f.name: _ALIASES.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in df.schema.fields}
    cols = []
    for name in df.columns:
        dtype = wanted.get(name)
        if dtype is None or current[name] == dtype:
            cols.append(F.col(name))
        elif current[name] == "string":
            cols.append(typed(name, dtype))
        else:
            cols.append(F.col(name).try_cast(dtype).alias(name))
    return df.select(*cols)


def cast_player(df: DataFrame) -> DataFrame:
    """The gold job's 30 player casts, applied in place."""
    return cast_in_place(df, PLAYER_CASTS)


def cast_team(df: DataFrame) -> DataFrame:
    """The gold job's 45 team casts, applied in place."""
    return cast_in_place(df, TEAM_CASTS)


def enforce_schema(df: DataFrame, contract: Sequence[tuple[str, str]]) -> DataFrame:
    """Raw text to declared types (dates included); bad values become NULL."""
    return type_columns(df, contract, keep_extra=True)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys``: the one with the greatest ``order`` columns.

    Written as ``row_number() == 1`` over a window, which gives Spark two
    things: columns that later steps do not use are pruned from the scan
    (the window only needs the keys and ``order``), and the rank filter lets
    Spark keep only the best row per key in each map task before the shuffle,
    so a key repeated across many loads or copied many times ships one row
    per task. Rows tied on ``order`` must be exact copies (as the sources
    promise); one of them is kept.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def deduplicate(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key, the greatest in ``order`` (see :func:`latest_per_key`)."""
    return latest_per_key(df, keys, order)


def silver_players(raw: DataFrame, month: str | None = None, by_player: bool = False) -> DataFrame:
    """Cleansed player stints as of ``month``.

    Rows of loads after ``month`` are ignored (``None`` keeps every load).
    Rows missing a season, player or team are dropped. For each stint
    ``(season, player_id, team)`` the row of the newest load wins, then the
    largest source row id. Measures are typed; text columns are kept exactly
    as given, and marker rows stay because the gold job needs them.

    With ``by_player``, rows are typed first, which makes them smaller, and all stints of a player's season are brought
    together, so that gold can be made of whole rows without shuffling them again. Reports that use few columns do better without.
    """
    df = raw if month is None else raw.filter(F.col("ingest_date") <= F.lit(month))
    df = df.filter(F.col("season").isNotNull() & F.col("player_id").isNotNull() & F.col("team").isNotNull())
    if by_player:
        df = type_columns(df, SILVER_PLAYER).repartition("season", "player_id")
    newest = latest_per_key(df, STINT_KEY, ["ingest_date", "seas_id"])
    return newest if by_player else type_columns(newest, SILVER_PLAYER)


def update_silver_players(previous: DataFrame, loads: DataFrame) -> DataFrame:
    """Silver with the ``loads`` that arrived after the snapshot ``previous``.

    A snapshot holds the newest version of every stint, so the earlier loads are not needed again.
    """
    return latest_per_key(previous.unionByName(silver_players(loads)), STINT_KEY, ["ingest_date", "seas_id"])


def _newest_team_rows(df: DataFrame, month: str | None) -> DataFrame:
    df = df.withColumn("abbreviation", clean_code("abbreviation"))
    if month is not None:
        df = df.filter(F.col("ingest_date") <= F.lit(month))
    return latest_per_key(df, ["season", "abbreviation"], ["ingest_date"])


def merge_team_stats(summary: DataFrame, per_game: DataFrame) -> DataFrame:
    """The wide team row: every summary row with the per-game columns of the same team season."""
    extra = [c for c in per_game.columns if c not in summary.columns]
    return summary.join(per_game.select("season", "abbreviation", *extra), ["season", "abbreviation"], "left")


def silver_teams(summaries: DataFrame, per_game: DataFrame, month: str | None = None) -> DataFrame:
    """One wide, typed row per team and season as of ``month``.

    Codes are trimmed and upper-cased in both inputs; each keeps the row of
    its newest load per ``(season, abbreviation)``. Every summary row is kept
    and joined to the per-game row of the same key (NULL per-game measures
    when there is none). Both sides are already clustered by the join key from
    their own de-duplication, so the join adds no shuffle.
    """
    s = _newest_team_rows(summaries, month)
    p = _newest_team_rows(per_game, month)
    s_cols = [F.col(f"s.{n}") for n in ["w", "l"]] + [F.col(f"s.{n}") for n, _ in TEAM_SUMMARY_MEASURES]
    p_cols = [F.col("p.g")] + [F.col(f"p.{n}") for n, _ in TEAM_PER_GAME_MEASURES]
    joined = s.alias("s").join(p.alias("p"), ["season", "abbreviation"], "left").select(
        F.col("season").cast("int").alias("season"),
        F.col("abbreviation"),
        F.trim(F.col("s.team")).alias("team"),
        F.trim(F.col("s.arena")).alias("arena"),
        text_to_bool(F.col("s.playoffs")).alias("playoffs"),
        *s_cols,
        *p_cols,
        F.col("s.ingest_date").alias("ingest_date"),
    )
    contract = (
        [("w", "int"), ("l", "int"), ("g", "int")] + TEAM_SUMMARY_MEASURES + TEAM_PER_GAME_MEASURES
    )
    typed_df = type_columns(
        joined,
        [("season", "int"), ("abbreviation", "string"), ("team", "string"), ("arena", "string")]
        + contract
        + [("playoffs", "boolean"), ("ingest_date", "string")],
    )
    return typed_df.select(*names(SILVER_TEAM))


def dedupe_player_rows(raw: DataFrame) -> DataFrame:
    """Which source row wins for each stint, and how many versions were seen.

    One row per ``(season, player_id, team)`` with the ``seas_id`` and
    ``ingest_date`` of the newest version and ``n_versions``, the number of
    distinct ``(seas_id, ingest_date)`` pairs; exact copies count once.
    """
    df = raw.filter(F.col("season").isNotNull() & F.col("player_id").isNotNull() & F.col("team").isNotNull())
    versions = df.select(*STINT_KEY, "ingest_date", "seas_id").distinct()
    out = versions.groupBy(*STINT_KEY).agg(
        F.max(F.struct("ingest_date", "seas_id")).alias("_newest"),
        F.count(F.lit(1)).cast("int").alias("n_versions"),
    )
    return out.select(
        F.col("season").cast("int").alias("season"),
        "player_id",
        "team",
        F.col("_newest.seas_id").cast("bigint").alias("seas_id"),
        F.col("_newest.ingest_date").alias("ingest_date"),
        "n_versions",
    )


def impute_missing(
    silver: DataFrame,
    by: str = "season",
    summary_pattern: str = r"^[2-5]TM$",
    position_default: str = "UNK",
) -> DataFrame:
    """Fill missing ages with the season mean and missing positions with a constant.

    The mean is taken over the season's stint rows (marker rows would count a
    traded player twice). It is computed with a grouped aggregate - one row per
    season, partially aggregated map-side - and joined back; a window over a
    whole season would put the season's rows in one task. A season without any
    known age leaves its ages NULL. Percentages are never filled.
    """
    means = (
        silver.filter(~F.col("team").rlike(summary_pattern))
        .groupBy(by)
        .agg(F.avg("age").alias("_mean_age"))
    )
    # One row per season: the number of seasons is bounded by the calendar.
    joined = silver.join(F.broadcast(means), by, "left")
    pos = F.trim(F.col("pos"))
    pos = F.when(pos != "", pos)
    return joined.select(
        F.col(by),
        "player_id",
        "team",
        F.coalesce(F.col("age"), F.col("_mean_age")).alias("age"),
        F.coalesce(pos, F.lit(position_default)).alias("pos"),
        (F.col("age").isNull() & F.col("_mean_age").isNotNull()).alias("age_filled"),
        pos.isNull().alias("pos_filled"),
    )


def impute(
    df: DataFrame,
    constants: dict[str, object] | None = None,
    means: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Fill NULLs with constants, or with the mean of the column within ``by`` groups.

    Group means come from one grouped aggregation (partial aggregation
    map-side) joined back on ``by``; a group whose values are all NULL stays
    NULL. Do not use it on percentages with zero attempts, which are NULL on
    purpose.
    """
    out = df
    if means and by:
        stats = df.groupBy(*by).agg(*[F.avg(c).alias(f"_mean_{c}") for c in means])
        out = out.join(stats, list(by), "left").select(
            *[F.coalesce(F.col(c), F.col(f"_mean_{c}")).alias(c) if c in means else F.col(c) for c in df.columns]
        )
    elif means:
        # Without groups the means are one row of len(means) values.
        row = df.agg(*[F.avg(c).alias(c) for c in means]).first()
        out = out.select(
            *[F.coalesce(F.col(c), F.lit(row[c])).alias(c) if c in means else F.col(c) for c in df.columns]
        )
    if constants:
        out = out.na.fill(constants)
    return out


def drop_missing(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows with every ``required`` column present."""
    return df.na.drop(how="any", subset=list(required))
