"""Taking back a faulty monthly load from everything that was made of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.contracts import SILVER_PLAYER, SILVER_TEAM
from courtside.operators.checks import assert_schema
from courtside.operators.cleanse import silver_players, silver_teams
from courtside.plans.publish import TEAM_PER_GAME_INPUT, TEAM_SUMMARY_INPUT, publish_all_gold
from courtside.plans.refresh import Lake
from courtside.sources import lake
from courtside.sources.staging import staged


def withdraw_load(
    spark: SparkSession, players: DataFrame, summaries: DataFrame, per_game: DataFrame, where: Lake, month: str
) -> dict[str, int]:
    """Put stored silver and both gold tables into the state they would have without the load of ``month``.

    The first three tables hold every load as landed; they are only read, so the load can be published again. The silver
    snapshots of that month and later ones are worked out without it, then gold from the newest of them. Columns and
    row counts are checked before each write, and only partitions whose rows differ are written; those
    without rows left are emptied. Later loads keep their effect, and withdrawing a load twice changes nothing.
    ``ValueError`` is raised, with the failing table left as it was, if no other load holds rows.
    Returns how many partitions were written, for ``silver`` and ``gold``.
    """
    loads = []
    for table, contract in ((players, SILVER_PLAYER), (summaries, TEAM_SUMMARY_INPUT), (per_game, TEAM_PER_GAME_INPUT)):
        assert_schema(table, contract)
        loads.append(table.filter(F.col("ingest_date") != month))
    written = {"silver": 0, "gold": 0}
    months = lake.snapshot_months(spark, where.silver)
    for snapshot in (m for m in months if m >= month):
        for dataset, rows, contract, partition_cols in (
            ("playerdata", silver_players(loads[0], snapshot, by_player=True), SILVER_PLAYER, ["season", "team"]),
            ("teamdata", silver_teams(loads[1], loads[2], snapshot), SILVER_TEAM, ["season"]),
        ):
            path = lake.silver_path(where.silver, dataset, snapshot)
            if lake.path_exists(spark, path):
                with staged(rows, what=f"{dataset} rows without the load of {month}") as rows:
                    written["silver"] += lake.write_changed(rows, path, contract, partition_cols)
    if months and months[-1] >= month:
        left = lake.read_silver_players(spark, where.silver, months[-1]), lake.read_silver_teams(spark, where.silver, months[-1])
        written["gold"] = publish_all_gold(*left, where.gold_players, where.gold_teams)
    return written
