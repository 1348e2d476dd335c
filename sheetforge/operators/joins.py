"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast without asking Spark's adaptive planner.
LOOKUP_BROADCAST_ROWS = 200_000


def sized_broadcast(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the table
    is returned unchanged and the join falls back to a shuffle join, which
    adaptive execution may still turn into a broadcast from runtime sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
