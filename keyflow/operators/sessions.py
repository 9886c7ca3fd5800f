"""Whole sessions handed to user functions, in order and however long they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START, END = "session_start", "session_end"
BATCH = 10_000  # rows that go back to Spark at once


def with_session(rows: DataFrame, keys: list[str], ts: str, gap_s: float) -> DataFrame:
    """``rows`` with the bounds of their session as ``session_start`` and ``session_end``.

    A row more than the gap after its key's previous one starts a new session. Rows of a key that share a tumbling
    window of one gap always share a session, so sessions are worked out from one row for each of these windows, however
    frequent the key is.
    """
    gap = round(gap_s * 1_000_000)
    tiled = rows.withColumn("_kf_us", F.unix_micros(ts)).withColumn("_kf_tile", F.floor(F.col("_kf_us") / gap))
    tiles = tiled.groupBy(*keys, "_kf_tile").agg(F.min("_kf_us").alias("first"), F.max("_kf_us").alias("last"))
    along = Window.partitionBy(*keys).orderBy("_kf_tile")
    opens = F.coalesce(F.col("first") - F.lag("last").over(along) > gap, F.lit(True))
    numbered = tiles.withColumn("opens", opens).withColumn("session", F.count_if("opens").over(along))
    whole = Window.partitionBy(*keys, "session")
    bounds = numbered.select(*keys, "_kf_tile", F.timestamp_micros(F.min("first").over(whole)).alias(START),
                             F.timestamp_micros(F.max("last").over(whole) + gap).alias(END))
    return tiled.join(bounds, [*keys, "_kf_tile"]).drop("_kf_us", "_kf_tile")


def apply_to_sessions(rows: DataFrame, keys: list[str], ts: str, order: list[str], gap_s: float,
                      function: Callable[[dict, Iterator[dict]], Iterator[tuple]], schema: str) -> DataFrame:
    """Call ``function(session, rows)`` for every session; returns all rows that the calls give, with type ``schema``.

    ``session`` has the keys and, in microseconds since 1970, ``start`` and ``end``. ``rows`` gives the session's rows in
    ``order``, one after another, so a session of any length takes little memory; sorting spills to disk. A session is
    one call's and so one task's work, since what a function makes of a row may depend on all rows before it. Different
    sessions of a key run apart.
    """
    types = StructType.fromDDL(schema)
    bounds = [START, END]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(types)

        def packed(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*found), kinds)], kinds.names)

        sessions = groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: [row[c] for c in (*keys, *bounds)])
        found = []
        for session, own in sessions:
            for values in function(dict(zip([*keys, "start", "end"], session)), own):
                found.append(values)
                if len(found) == BATCH:
                    yield packed(found)
                    found = []
        if found:
            yield packed(found)

    cut = with_session(rows, keys, ts, gap_s).withColumns({c: F.unix_micros(c) for c in bounds})
    return cut.repartition(*keys, START).sortWithinPartitions(*keys, START, *order).mapInArrow(run, schema)
