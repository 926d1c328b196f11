"""Broadcast decisions backed by a measured row count.

A lookup is broadcast only when its row count is known to be small; otherwise the join is left
to the planner, which shuffles both sides (and, with adaptive execution, splits skewed keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int, rows: int | None = None) -> DataFrame:
    """Return ``broadcast(df)`` when ``rows`` (counted if not given) is at most ``max_rows``.

    Pass ``rows`` when the count is already known (for example from a written table); counting
    a lazily built frame runs its whole lineage, so callers should count only materialized,
    small-lineage frames.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
