"""Small helpers for joins against tables whose size is only known at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few dozen bytes that every task can hold.
FEW_ROWS = 500_000


def broadcast_if_few(df: DataFrame, most: int = FEW_ROWS) -> DataFrame:
    """Ask for a broadcast of a stored table of narrow rows if it has at most ``most``; else leave it to a shuffle."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
