"""Ratios that never divide by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0.

    Percentages are always built as a ratio of sums with this function, never
    as a mean of stored percentages.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), F.when(d != 0, d.cast("double")))
