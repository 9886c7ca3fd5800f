"""Joins against small tables, broadcast only when their size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The largest side that may be copied to every executor.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes as text.

    Looks at no more than ``max_rows + 1`` rows. A larger side is returned unmarked,
    so the join falls back to a shuffle join (and adaptive execution may still
    broadcast it if its runtime size turns out small).
    """
    row = F.octet_length(F.to_json(F.struct("*")))
    size = df.limit(max_rows + 1).select(row.alias("size")).agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).first()
    return F.broadcast(df) if size.rows <= max_rows and (size.bytes or 0) <= max_bytes else df
