"""Checks that guard every write."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.casts import typed

_ALIASES = {"integer": "int", "long": "bigint"}
_NUMERIC = {"int", "bigint", "double", "float", "smallint", "tinyint"}


def require_rows(df: DataFrame, seasons: Iterable[int] | None = None, what: str = "rows") -> dict[int, int]:
    """Raise ``ValueError`` unless every requested season has rows.

    One aggregation counts rows per season for all requested seasons at once,
    so a multi-season job is checked before anything is written. With
    ``seasons=None`` the frame as a whole must be non-empty. Returns the counts.
    """
    if seasons is None:
        if df.limit(1).count() == 0:
            raise ValueError(f"no {what}")
        return {}
    wanted = sorted({int(s) for s in seasons})
    counts = {
        r["season"]: r["n"]
        for r in df.filter(F.col("season").isin(wanted)).groupBy("season").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    empty = [s for s in wanted if counts.get(s, 0) == 0]
    if empty:
        raise ValueError(f"no {what} for seasons {empty}")
    return counts


def check_schema(df: DataFrame, contract: Sequence[tuple[str, str]]) -> tuple[list[str], list[str]]:
    """Missing columns and columns of a type that cannot hold the contract type.

    Text is accepted for every type, since silver casts it; numbers are
    accepted for numeric types.
    """
    current = {f.name: _ALIASES.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in df.schema.fields}
    missing = [n for n, _ in contract if n not in current]
    wrong = []
    for n, t in contract:
        src = current.get(n)
        if src is None or src == t or src == "string":
            continue
        if t in _NUMERIC and src in _NUMERIC:
            continue
        wrong.append(f"{n}: {src} (expected {t})")
    return missing, wrong


def assert_schema(df: DataFrame, contract: Sequence[tuple[str, str]]) -> None:
    """Block a write when a required column is missing or has the wrong type."""
    missing, wrong = check_schema(df, contract)
    if missing or wrong:
        raise ValueError(f"schema check failed; missing: {missing}; wrong types: {wrong}")


def schema_check_report(df: DataFrame, contract: Sequence[tuple[str, str]]) -> DataFrame:
    """Per contract column: presence, rows, NULL-like values and uncastable values.

    A value counts as NULL when it is NULL, empty after trimming, or ``NA``.
    Any other value that does not parse as the expected type after trimming is
    uncastable; integers accept decimals such as ``82.0``; text never fails.
    All counts come from a single aggregation pass over the load.
    """
    current = {f.name: _ALIASES.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (n, t) in enumerate(contract):
        if n not in current:
            continue
        c = F.col(n)
        if current[n] == "string":
            txt = F.trim(c)
            nullish = c.isNull() | (txt == "") | (txt == "NA")
            bad = ~nullish & typed(n, t).isNull() if t != "string" else F.lit(False)
        else:
            nullish = c.isNull()
            bad = F.lit(False)
        aggs.append(F.count_if(nullish).alias(f"_n{i}"))
        aggs.append(F.count_if(bad).alias(f"_b{i}"))
    row = df.agg(*aggs)
    entries = []
    for i, (n, t) in enumerate(contract):
        present = n in current
        entries.append(
            F.struct(
                F.lit(n).alias("column_name"),
                F.lit(t).alias("expected_type"),
                F.lit(present).alias("present"),
                F.col("_rows").cast("bigint").alias("n_rows"),
                (F.col(f"_n{i}") if present else F.lit(None)).cast("bigint").alias("n_null"),
                (F.col(f"_b{i}") if present else F.lit(None)).cast("bigint").alias("n_uncastable"),
            )
        )
    return row.select(F.inline(F.array(*entries)))
