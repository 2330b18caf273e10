"""Audits of the raw loads: team codes, load snapshots, corrections and changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.contracts import SILVER_PLAYER, STINT_KEY, names
from courtside.operators.cleanse import type_columns


def newest_month(raw: DataFrame) -> str | None:
    """The greatest ``ingest_date`` (text order is time order)."""
    return raw.agg(F.max("ingest_date")).first()[0]


def load_snapshot(raw: DataFrame, month: str | None = None) -> DataFrame:
    """The rows of one load exactly as landed, repeats kept; the newest by default."""
    month = month if month is not None else newest_month(raw)
    return raw.filter(F.col("ingest_date") == F.lit(month))


def team_code_profile(raw: DataFrame, valid: Sequence[str], markers: Sequence[str]) -> DataFrame:
    """Each distinct team text (NULL included) with its row count and classification."""
    return raw.groupBy("team").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "team",
        "n_rows",
        F.coalesce(F.col("team").isin(list(valid)), F.lit(False)).alias("is_valid"),
        F.coalesce(F.col("team").isin(list(markers)), F.lit(False)).alias("is_marker"),
    )


def snapshot_changes(before: DataFrame, after: DataFrame, ignore: Sequence[str] = ("ingest_date", "seas_id")) -> DataFrame:
    """Stints added, removed or changed between two silver states.

    Both states are tagged, unioned and grouped by stint key, so each key's two
    versions meet in one partial aggregation instead of a full outer join.
    Columns in ``ignore`` do not count as changes; NULLs equal each other.
    """
    compared = [c for c in before.columns if c not in STINT_KEY and c not in ignore]
    payload = F.struct(*[F.col(c) for c in compared])
    tagged = before.select(*STINT_KEY, payload.alias("_v"), F.lit(0).alias("_side")).unionByName(
        after.select(*STINT_KEY, payload.alias("_v"), F.lit(1).alias("_side"))
    )
    both = tagged.groupBy(*STINT_KEY).agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("a"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("b"),
    )
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    change = (
        F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed").when(differs, "changed")
    )
    return both.select(
        *STINT_KEY, change.alias("change_type"), F.col("a.pts").alias("pts_before"), F.col("b.pts").alias("pts_after")
    ).filter(F.col("change_type").isNotNull())


def load_changes(raw: DataFrame, before: str, after: str, ignore: Sequence[str] = ("ingest_date", "seas_id")) -> DataFrame:
    """Stints added, removed or changed between silver as of ``before`` and as of ``after``.

    Equivalent to :func:`snapshot_changes` of the two silver states, computed
    in one grouped aggregation over the raw loads up to ``after``: per stint,
    the newest version overall is the ``after`` state and the newest version
    loaded by ``before`` is the ``before`` state. One shuffle, partially
    aggregated map-side, instead of two de-duplications and a third grouping.
    """
    df = raw.filter(
        (F.col("ingest_date") <= F.lit(after))
        & F.col("season").isNotNull()
        & F.col("player_id").isNotNull()
        & F.col("team").isNotNull()
    )
    typed = type_columns(df, SILVER_PLAYER)
    compared = [c for c in names(SILVER_PLAYER) if c not in STINT_KEY and c not in ignore]
    version = F.struct(F.col("ingest_date"), F.col("seas_id"), *[F.col(c) for c in compared])
    both = typed.groupBy(*STINT_KEY).agg(
        F.max(F.when(F.col("ingest_date") <= F.lit(before), version)).alias("a"), F.max(version).alias("b")
    )
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    change = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed").when(differs, "changed")
    return both.select(
        *STINT_KEY, change.alias("change_type"), F.col("a.pts").alias("pts_before"), F.col("b.pts").alias("pts_after")
    ).filter(F.col("change_type").isNotNull())


def late_corrections(raw: DataFrame) -> DataFrame:
    """Versions of finished-season rows re-sent in a later load, with the changed columns.

    A version is a distinct ``(seas_id, ingest_date)``; each version after the
    first is compared column by column (as text, NULL-safe) with the previous
    one through ``lag`` over that ``seas_id``'s few versions. Whole rows are only
    compared for ids that came more than once and in a finished season, which are few.
    """
    latest_season = raw.agg(F.max("season")).first()[0]
    seen = raw.groupBy(F.col("seas_id")).agg(F.count(F.lit(1)).alias("_n"), F.min("season").alias("_first"))
    again = seen.filter((F.col("_n") > 1) & (F.col("_first") < F.lit(latest_season))).select("seas_id")
    # The few ids are hashed, so that the many rows need not be sorted to find theirs.
    rows = raw.join(again.hint("shuffle_hash"), "seas_id", "left_semi").distinct()
    compared = sorted(c for c in rows.columns if c not in ("ingest_date",))
    w = Window.partitionBy("seas_id").orderBy("ingest_date")
    lagged = rows.select(
        "*",
        F.lag("ingest_date").over(w).alias("prev_ingest_date"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in compared],
    )
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in compared])
    )
    return lagged.filter(F.col("prev_ingest_date").isNotNull() & (F.col("season") < F.lit(latest_season))).select(
        F.col("seas_id").cast("bigint"),
        "ingest_date",
        F.col("season").cast("int"),
        "player_id",
        "team",
        "prev_ingest_date",
        F.concat_ws(",", F.array_sort(changed)).alias("changed_columns"),
    )
