"""Give every row the values of its group, also where one group holds much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups up to this number are broadcast (their rows must be short); of more, only the large ones are.
MOST_BROADCAST_GROUPS = 300_000
#: A group with more rows than this is large. A table has at most one such group for as many of its rows.
LARGE_GROUP = 100_000


def join_group_values(rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row for each value of ``key``, null included.

    ``size`` names the column of ``groups`` that counts a group's rows; it is left out. Rows without a group go, or
    get nulls if ``how`` is ``left``. Few groups are broadcast. Of many, the large ones are, and their rows are dealt by
    ``spread_by`` while the others are shuffled to their groups, so no task gets all rows of a large group.
    ``groups`` is read several times, so it should be a stored table.
    """
    values = [c for c in groups.columns if c not in (key, size)]
    packed = groups.select(F.col(key).alias("_key"), F.col(size).alias("_size"), F.struct(*values).alias("_values"))
    same_key = F.col(key).eqNullSafe(F.col("_key"))
    if groups.count() <= MOST_BROADCAST_GROUPS:
        joined = rows.join(F.broadcast(packed), same_key, "left")
    else:
        large = F.broadcast(packed.where(F.col("_size") > LARGE_GROUP).select("_key", F.col("_values").alias("_large")))
        dealt = F.when(F.col("_large").isNotNull(), F.xxhash64(spread_by).bitwiseOR(F.lit(1).cast("long"))).otherwise(0)
        known = rows.join(large, same_key, "left").drop("_key").withColumn("_dealt", dealt)
        small = packed.where(F.col("_size") <= LARGE_GROUP).withColumn("_none", F.lit(0).cast("long"))
        joined = known.join(small, same_key & (F.col("_dealt") == F.col("_none")), "left").withColumn("_values", F.coalesce("_large", "_values"))
    if how == "inner":
        joined = joined.where(F.col("_values").isNotNull())
    return joined.select(*rows.columns, *(F.col("_values")[c].alias(c) for c in values))
