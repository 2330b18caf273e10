"""Hand-built raw rows for edge-case tests.

All names, ids and numbers here are made up for the tests.
"""

from __future__ import annotations

from courtside.contracts import SILVER_PLAYER, names

RAW_PLAYER_COLUMNS = names(SILVER_PLAYER)


def player_row(season, player_id, team, ingest_date="2025-11", seas_id=1, **measures):
    """One raw player row: ids typed, every measure as text ('NA' unless given)."""
    row = {c: "NA" for c in RAW_PLAYER_COLUMNS}
    row.update(seas_id=seas_id, season=season, lg="PRO", player=f"Player {player_id}", player_id=player_id,
               pos="SG", team=team, ingest_date=ingest_date, g="10", pts="100")
    row.update({k: v for k, v in measures.items()})
    return row


def raw_players(spark, rows):
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField(c, T.LongType() if c == "seas_id" else T.IntegerType() if c == "season" else T.StringType())
            for c in RAW_PLAYER_COLUMNS
        ]
    )
    return spark.createDataFrame([tuple(r[c] for c in RAW_PLAYER_COLUMNS) for r in rows], schema)
