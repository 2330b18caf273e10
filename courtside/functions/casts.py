"""Lenient typing of text measures.

Source measures arrive as text: padded with spaces, written ``12.0``, empty,
or ``NA`` for statistics that were not kept. Typing must never fail a job,
so every cast is a ``try_cast``: a value that does not parse becomes NULL.
Integer columns parse through double first so that ``'82.0'`` keeps its whole
part (82) instead of becoming NULL. Only decimal digits, signs, a point and an
exponent make a number; type suffixes and hexadecimal forms that a cast would accept (``12d``,
``0x1p3``) do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_double(c: str | Column) -> Column:
    """Trimmed text as a double; 'NA', empty or unparsable text gives NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(~t.rlike("[^0-9.eE+-]"), t.try_cast("double"))


def text_to_int(c: str | Column) -> Column:
    """Trimmed text as an integer, keeping the whole part of a decimal."""
    return text_to_double(c).try_cast("int")


def text_to_bool(c: str | Column) -> Column:
    """'TRUE' is true, 'FALSE' is false, anything else (such as 'NA') is NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t == "TRUE", F.lit(True)).when(t == "FALSE", F.lit(False))


def text_to_date(c: str | Column, fmt: str | None = None) -> Column:
    """Trimmed text as a date (ISO by default, or ``fmt``); unparsable text gives NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.try_to_date(t, F.lit(fmt)) if fmt else F.try_to_date(t)


def clean_code(c: str | Column) -> Column:
    """A team code with surrounding spaces removed, upper-cased."""
    return F.upper(F.trim(_col(c)))


def typed(c: str, dtype: str) -> Column:
    """Column ``c`` converted leniently to ``dtype``, keeping its name."""
    if dtype in ("double",):
        expr = text_to_double(c)
    elif dtype in ("int", "integer"):
        expr = text_to_int(c)
    elif dtype in ("bigint", "long"):
        expr = text_to_double(c).try_cast("bigint")
    elif dtype == "boolean":
        expr = text_to_bool(c)
    elif dtype == "string":
        expr = F.col(c).cast("string")
    elif dtype == "date":
        expr = text_to_date(c)
    else:
        raise ValueError(f"unsupported type {dtype!r} for column {c!r}")
    return expr.alias(c)
