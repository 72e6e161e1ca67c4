"""Join helpers: broadcast a side only after checking it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a dimension-like side is joined with a shuffle instead of a
# broadcast.  Dimensions here are bounded by the currency list (hundreds of
# rows) and the calendar (tens of thousands of days), far below this.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a
    large input; above the limit the frame is returned unchanged and the
    planner picks a shuffle join (and adaptive execution may still convert it).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
