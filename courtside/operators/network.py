"""Teammate networks: connected components of the player-team-season graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import ensure_checkpoint_dir


def teammate_components(gold: DataFrame, checkpoint_every: int = 3, max_rounds: int = 200) -> DataFrame:
    """Label every player with the smallest player id reachable through shared rosters.

    The graph is bipartite: players on one side, ``(season, team)`` rosters on
    the other, so no player pairs are ever built (a roster of n players is n
    edges, not n^2). Each round is two grouped ``min`` aggregations - rosters
    take the smallest label of their players, players the smallest label of
    their rosters - followed by pointer jumping (a player adopts the label of
    its label), which shortens long chains geometrically. Rounds stop when no
    label changes; lineage is cut with a reliable ``checkpoint`` every few
    rounds, so a lost executor recomputes at most those rounds.
    """
    spark = gold.sparkSession
    ensure_checkpoint_dir(spark)
    edges = gold.select("player_id", F.concat_ws("|", F.col("season").cast("string"), "team").alias("roster")).distinct()
    edges = edges.checkpoint()
    labels = edges.select("player_id").distinct().withColumn("label", F.col("player_id"))
    kept = None
    for round_no in range(1, max_rounds + 1):
        with_old = edges.join(labels, "player_id")
        roster_label = with_old.groupBy("roster").agg(F.min("label").alias("rl"))
        # A player belongs to each of its rosters, so the roster minimum never
        # exceeds the player's own label: it is the new label directly.
        step = (
            with_old.join(roster_label, "roster")
            .groupBy("player_id")
            .agg(F.min("rl").alias("label"), F.min("label").alias("old"))
        )
        # Pointer jumping: follow the label to that player's own label.
        hop = step.select(F.col("player_id").alias("label"), F.col("label").alias("hop"))
        jumped = step.join(hop, "label", "left").select(
            "player_id", F.least("label", F.coalesce("hop", "label")).alias("label"), "old"
        )
        jumped = jumped.checkpoint() if round_no % checkpoint_every == 0 else jumped.persist()
        changed = jumped.filter(F.col("label") != F.col("old")).limit(1).count()
        if kept is not None:
            kept.unpersist()
        kept = jumped
        labels = jumped.select("player_id", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"teammate components did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("player_id", F.col("label").alias("component"), "size")
