"""Broadcast a side only behind a check of its size, with a shuffle join beyond it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The count runs on the small side only, before the join is planned, so the large
    side is never shuffled by the join key when the small side fits.  AQE's own
    switch happens too late for that: by then the large side's shuffle has run.
    """
    n = df.limit(int(max_rows) + 1).count()
    return F.broadcast(df) if n <= max_rows else df
