"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlake.session import checkpoint_root

# Rows of two or three numbers that may be sent to every executor: about 16 MB.
BROADCAST_ROWS = 400_000


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and return the stored rows."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(stored: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast when its counted rows are at most ``limit``.

    A larger table is returned as it is, so Spark shuffles both sides of the join and
    splits skewed partitions.
    """
    return F.broadcast(stored) if stored.limit(limit + 1).count() <= limit else stored
