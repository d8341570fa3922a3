"""Broadcast only what is proven small.

``bounded_broadcast`` counts at most ``max_rows + 1`` rows of a side table.
When the side fits it is marked for a broadcast join; otherwise it is left
as is and the join shuffles both sides on the key (adaptive execution may
still pick a broadcast at run time from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default row bound for control and dimension tables sent to every task.
DEFAULT_MAX_ROWS = 200_000


def fits(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if fits(df, max_rows) else df
