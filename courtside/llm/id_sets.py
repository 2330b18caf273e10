"""Joins of long texts with sets of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import ensure_checkpoint_dir

#: Ids up to this number are broadcast (about 50 MB); larger sets are shuffled with the texts.
MOST_BROADCAST_IDS = 1_000_000


def counted_ids(ids: DataFrame) -> DataFrame:
    """The distinct ids, computed once, and marked for broadcast if their number allows it."""
    ensure_checkpoint_dir(ids.sparkSession)
    ids = ids.distinct().checkpoint()
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids
