"""Join helpers: broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (stations, municipalities, parameters, small manifests) stay
# well below this; anything larger is left to the planner's shuffle joins.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check runs a bounded count (``limit(max_rows + 1)``), so it never scans
    more than ``max_rows + 1`` rows.  A larger side is returned unchanged and
    the planner picks a shuffle join (or AQE converts it at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
