"""Broadcast a join side only after counting it.

Spark's run-time conversion of a shuffled join into a broadcast join happens
after both sides have been shuffled, so a large fact side (observations, page
bodies) would still cross the network.  Sides that are usually small (species,
places, lists of repeated ids) are therefore counted first and hinted for
broadcast only when the count is within a bound; otherwise the join is left to
the planner, which shuffles both sides and splits skewed keys.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROWS_CONF = "faunaflow.broadcast.maxRows"
DEFAULT_MAX_ROWS = 500_000


def broadcast_limit(df: DataFrame) -> int:
    """The row bound of broadcast sides (session setting ``faunaflow.broadcast.maxRows``)."""
    return int(df.sparkSession.conf.get(MAX_ROWS_CONF, str(DEFAULT_MAX_ROWS)))


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The side is persisted while it is counted, so a small side is computed
    once and broadcast from the cache (a lost executor's blocks are rebuilt
    from the plan).  Counting computes every partition of the side once; a
    side over the bound is dropped from the cache and joined with a shuffle.
    """
    limit = broadcast_limit(df) if max_rows is None else max_rows
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = kept.limit(limit + 1).count()
    if n <= limit:
        return F.broadcast(kept)
    kept.unpersist()
    return df
