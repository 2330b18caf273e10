"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links(a, b)``; the smallest id names the component.

    Each round links every node's larger neighbours to its smallest neighbour,
    then does the same for its smaller neighbours, until only stars around the
    smallest ids are left. Rounds grow with the logarithm of the longest chain.
    Rounds are checkpointed, so lost executors cost no more than one round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
        links = both.where("near > node").join(lowest, "node").select(F.col("near").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (
            links.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
            .select("l.a", "l.b").where("a > b").distinct().checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(links.select("b", "b").distinct())
