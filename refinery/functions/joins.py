"""Join helpers that keep the large side of a join from being shuffled.

A lookup table (the zone list, a small aggregate) is broadcast only after
its row count has been checked against a bound. Beyond the bound the join is
left to the planner, which picks a sort-merge join and lets adaptive query
execution split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may hold and still be shipped to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    Meant for lookup tables read from storage (a zone list): the count is
    one cheap job over the lookup side only, and ``limit`` stops it as soon
    as the bound is exceeded, so an unexpectedly large table costs at most
    ``max_rows + 1`` rows of work before falling back to a shuffle join. On
    a frame derived from a large table the count would compute it once more,
    so such frames are left to the planner, whose adaptive execution
    broadcasts them from their measured size.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
