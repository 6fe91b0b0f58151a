"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension is broadcast. Above it the join shuffles.
BROADCAST_MAX_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``bounded_broadcast`` would broadcast ``df``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows; otherwise leave it to a shuffle join.

    The count is an extra job on a small dimension; it proves the size bound that a
    broadcast needs instead of trusting an estimate.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
