"""Processing-time windows and sessions on a stream, closed by Spark's watermark.

Every row carries the time at which it was taken in. Later micro-batches never carry earlier times, so a
watermark without delay follows the clock: it closes what has ended and drops nothing, however slow the
micro-batches are. Only rows move the clock. A row without a key counts nowhere but moves it too, so
:func:`with_ticks` adds one every second to a live stream, and windows close while no data comes. A replay of
stored times needs no ticks: it ends with one row without a key, later than all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.windows import session_bounds, session_column


def with_ticks(rows: DataFrame, ts: str) -> DataFrame:
    """The live stream ``rows``, stamped in ``ts`` with ``current_timestamp()``, and a row with nothing but ``ts`` every second."""
    ticks = rows.sparkSession.readStream.format("rate").option("rowsPerSecond", "1").load()
    return rows.unionByName(ticks.select(F.current_timestamp().alias(ts)), allowMissingColumns=True)


def _sums(rows: DataFrame, key: str, ts: str, value: str | None, period: Column, out: str) -> DataFrame:
    # Rows without a key are left out after the sums: a filter on the key alone would move below the watermark.
    total = F.coalesce(F.sum(value), F.lit(0)).cast("bigint") if value else F.count(key)
    return (rows.withWatermark(ts, "0 seconds").groupBy(key, period.alias("_kf_w"))
            .agg(total.alias(out), F.count(key).alias("records")).where("records > 0"))


def clocked_windows(rows: DataFrame, key: str, ts: str, value: str | None, size_s: float, slide_s: float | None = None,
                    out: str = "window_sum") -> DataFrame:
    """Sums of ``value`` (or counts) per key and tumbling or sliding window of ``ts``, each emitted once, after its end.

    Returns ``key, window_start, window_end, out, records``.
    """
    size, slide = (f"{round(s * 1_000_000)} microseconds" for s in (size_s, slide_s or size_s))
    sums = _sums(rows, key, ts, value, F.window(ts, size, slide), out)
    return sums.select(key, F.col("_kf_w.start").alias("window_start"), F.col("_kf_w.end").alias("window_end"), out, "records")


def clocked_sessions(rows: DataFrame, key: str, ts: str, value: str | None, gap_s: float, out: str = "weight_sum") -> DataFrame:
    """Sums of ``value`` (or counts) per key and session of ``ts``, each emitted once, when more than ``gap_s`` passed without a row.

    Returns ``key, session_start, session_end, out, records``.
    """
    sums = _sums(rows, key, ts, value, session_column(ts, gap_s), out)
    return sums.select(key, *session_bounds("_kf_w"), out, "records")
