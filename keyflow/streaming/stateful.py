"""Keyed state for streams: running totals, count windows, time windows, sessions and user window functions.

Every key has a state entry of its own (``transformWithState``), so a micro-batch writes the state of the keys it
touches and no other. State lives in RocksDB below Spark's checkpoint: a stopped query goes on where it left off,
and keys at rest take disk, not memory.

A key's rows of one micro-batch arrive unordered and are sorted first; across micro-batches the order is that of
arrival. A key's rows of one micro-batch are handled by one task, so limit what a source reads at once
(``maxFilesPerTrigger``, ``maxOffsetsPerTrigger``) where one key can hold much of it.

The processors are defined inside functions, so that Spark ships them by value and workers need only PySpark.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def state_on_disk(spark: SparkSession) -> None:
    """Let streams that start from now on keep their state in RocksDB, the only store that has state by key for Python."""
    if spark.conf.get(PROVIDER, None) != ROCKSDB:
        spark.conf.set(PROVIDER, ROCKSDB)


def _with_state(stream: DataFrame, key: str, processor: StatefulProcessor, schema: str, time_mode: str = "None") -> DataFrame:
    state_on_disk(stream.sparkSession)
    return stream.groupBy(key).transformWithState(processor, schema, "Append", time_mode)


def _types(df: DataFrame, columns: list[str]) -> list[str]:
    kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [f"`{c}` {kinds[c]}" for c in columns]


def _order_key(order: str | list[str]) -> Callable:
    columns = [order] if isinstance(order, str) else list(order)
    return lambda row: [row[c] for c in columns]


def with_totals(stream: DataFrame, key: str, value: str | None, total: str) -> DataFrame:
    """``stream`` and, for each key in a micro-batch, one more row that has only the key and its ``total`` so far.

    The totals are a streaming aggregate, so Spark updates its state without Python. Start the query in update mode and
    give each micro-batch to :func:`running_totals`.
    """
    state_on_disk(stream.sparkSession)
    return stream.unionByName(stream.groupBy(key).agg(F.sum(_amount(value)).alias(total)), allowMissingColumns=True)


def _amount(value: str | None) -> Column:
    return (F.lit(1) if value is None else F.coalesce(value, F.lit(0))).cast("long")


def running_totals(stream: DataFrame, key: str, order: str | list[str], value: str | None, out: str = "running_sum",
                   keep: list[str] | None = None, total: str | None = None) -> DataFrame:
    """For every row, its key's total of ``value`` so far (nulls add nothing), or its number of rows without one.

    One output row per input row, with the columns ``keep``. A key's total never expires.

    Without ``total``, each row of a stream goes through Python. Where a query handles whole micro-batches, pass those of
    :func:`with_totals` with the name of their ``total``: Spark then counts back from it.
    """
    keep = keep or [c for c in stream.columns if c not in (value, total)]
    if total:
        newest_first = [F.desc(c) for c in ([order] if isinstance(order, str) else order)]
        above = Window.partitionBy(key).orderBy(F.desc_nulls_last(total), *newest_first).rowsBetween(Window.unboundedPreceding, -1)
        counted = stream.withColumn(out, F.sum(F.coalesce(total, -_amount(value))).over(above))
        return counted.where(F.col(total).isNull()).select(*keep, out)
    position, result = _order_key(order), Row(*keep, out)

    class Totals(StatefulProcessor):
        def init(self, handle):
            self.total = handle.getValueState("total", "total long")

        def handleInputRows(self, key, rows, timerValues):
            stored = self.total.get()
            total = stored[0] if stored else 0
            for row in sorted(rows, key=position):
                total += 1 if value is None else row[value] or 0
                yield result(*[row[c] for c in keep], total)
            self.total.update((total,))

        def close(self):
            pass

    return _with_state(stream, key, Totals(), ", ".join([*_types(stream, keep), f"`{out}` long"]))


def running_counts(stream: DataFrame, key: str, order: list[str], keep: list[str], out: str = "running_cnt") -> DataFrame:
    """For every row, the number of rows of its key so far along ``order``."""
    return running_totals(stream, key, order, None, out, keep)


def count_windows(stream: DataFrame, key: str, order: str | list[str], value: str, size: int,
                  slide: int | None = None, out: str = "window_sum") -> DataFrame:
    """Count windows per key: at every n divisible by ``slide``, the sum of the
    key's last ``size`` values at most (rows numbered n = 1, 2, ... along
    ``order``, one column or several).

    Each key's counter and last ``size - 1`` values are kept in state, so an
    open window survives a stop and restart.
    """
    slide = slide or size
    position, result = _order_key(order), Row(key, "n", out)

    class CountWindows(StatefulProcessor):
        def init(self, handle):
            self.last = handle.getValueState("last", "n long, recent array<long>")

        def handleInputRows(self, key, rows, timerValues):
            stored = self.last.get()
            n, recent = (stored[0], list(stored[1])) if stored else (0, [])
            for row in sorted(rows, key=position):
                n, recent = n + 1, [*recent, row[value] or 0][-size:]
                if n % slide == 0:
                    yield result(key[0], n, sum(recent))
            self.last.update((n, recent))

        def close(self):
            pass

    return _with_state(stream, key, CountWindows(), ", ".join([*_types(stream, [key]), "n long", f"`{out}` long"]))


class Shape(NamedTuple):
    """A kind of window: ``by`` is ``time``, ``session`` or ``count``.

    ``size`` is in seconds or rows, for a session the gap; ``slide`` is as long as ``size`` unless given.
    """

    kind: str
    by: str
    size: float
    slide: float | None = None


def keyed_windows(stream: DataFrame, key: str, ts: str, order: str | list[str], value: str | None, shapes: list[Shape],
                  function: Callable | None = None, fields: list[str] | None = None, schema: str | None = None) -> DataFrame:
    """Several kinds of windows per key over one pass of a stream, each handed on once, when it has ended.

    ``ts`` is the time at which a row was taken in; it never decreases along ``order``. A window ends when the clock,
    the latest ``ts`` of any row, has passed its end. Rows without a key only move the clock (see
    :func:`keyflow.streaming.clocked.with_ticks`). Count windows fire at every row whose number is divisible by the slide.

    Without ``function``, gives the sums of ``value``: ``kind, key, window_start, window_end, n, window_sum``. Time windows
    have no ``n``, count windows no bounds.

    With ``function``, the windows' rows are kept in state, and ``function(window, rows)`` is called for each window
    that ends. ``window`` is a dict of ``kind``, ``key``, ``start``, ``end`` (microseconds since 1970) and ``n``; ``rows``
    is a list of dicts of ``fields`` in order. It returns any number of tuples, the output rows of type ``schema``.
    """
    us = 1_000_000
    timed = [(i, round(s.size * us), round((s.slide or s.size) * us)) for i, s in enumerate(shapes) if s.by == "time"]
    gaps = [(i, round(s.size * us)) for i, s in enumerate(shapes) if s.by == "session"]
    counted = [(i, int(s.size), int(s.slide or s.size)) for i, s in enumerate(shapes) if s.by == "count"]
    kinds, most = [s.kind for s in shapes], max([int(s.size) for s in shapes if s.by == "count"], default=0)
    position, kept = _order_key(order), list(fields or [])
    record = ", ".join(["_at long", "_n long", *_types(stream, kept)])
    schema = schema or f"kind string, {_types(stream, [key])[0]}, start long, until long, n long, window_sum long"
    result, shapes_by = Row(*StructType.fromDDL(schema).names), [s.by for s in shapes]

    class Windows(StatefulProcessor):
        def init(self, handle):
            self.handle = handle
            self.open = handle.getValueState("open", "n long, timer long, recent array<long>, shape array<int>, start array<long>, "
                                                     "until array<long>, total array<long>")
            self.records = handle.getListState("records", record) if function else None

        def load(self):
            n, timer, recent, *windows = self.open.get() or (0, 0, [], [], [], [], [])
            self.n, self.timer, self.recent = n, timer, list(recent)
            self.windows = {(shape, start): [until, total] for shape, start, until, total in zip(*windows)}
            self.rows = [tuple(r) for r in self.records.get()] if function else []

        def save(self):
            """Keep what open windows need, and wake up when the first of them ends."""
            if self.windows:
                ends = min(until // 1000 + 1 for until, _ in self.windows.values())
                if not self.timer:
                    self.handle.registerTimer(ends)
                    self.timer = ends
            shape, start = zip(*self.windows) if self.windows else ((), ())
            until, total = zip(*self.windows.values()) if self.windows else ((), ())
            self.open.update((self.n, self.timer, self.recent, list(shape), list(start), list(until), list(total)))
            if function:
                first = min(start, default=None)
                needed = [r for r in self.rows if r[1] > self.n - most + 1 or first is not None and r[0] >= first]
                self.records.put(needed) if needed else self.records.clear()

        def give(self, key, shape, start, end, n, total, rows):
            if not function:
                yield result(kinds[shape], key, start, end, n, total)
                return
            window = {"kind": kinds[shape], "key": key, "start": start, "end": end, "n": n}
            for values in function(window, [dict(zip(kept, r[2:])) for r in rows]):
                yield result(*values)

        def ended(self, key, now):
            """Hand on the windows whose last moment lies before ``now``."""
            for (shape, start), (until, total) in sorted(self.windows.items()):
                if until < now:
                    del self.windows[shape, start]
                    yield from self.give(key, shape, start, until + (shapes_by[shape] == "time"), None, total,
                                         [r for r in self.rows if start <= r[0] <= until])

        def handleInputRows(self, key, rows, timerValues):
            if key[0] is None:
                return
            self.load()
            for row in sorted(rows, key=position):
                now, amount = row["_at"], (row[value] or 0) if value else 0
                yield from self.ended(key[0], now)
                self.n += 1
                if function:
                    self.rows.append((now, self.n, *[row[c] for c in kept]))
                # A window's last moment is the one before its end; that of a session lies a whole gap after its last row.
                for shape, size, slide in timed:
                    for start in range(now // slide * slide, now - size, -slide):
                        self.windows.setdefault((shape, start), [start + size - 1, 0])[1] += amount
                for shape, gap in gaps:
                    start = next((s for i, s in self.windows if i == shape), now)
                    session = self.windows.setdefault((shape, start), [now + gap, 0])
                    session[0], session[1] = now + gap, session[1] + amount
                if most:
                    self.recent = [*self.recent, amount][-most:]
                for shape, size, slide in counted:
                    if self.n % slide == 0:
                        yield from self.give(key[0], shape, None, None, self.n, sum(self.recent[-size:]), self.rows[-size:])
            self.save()

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            self.load()
            self.timer = 0
            yield from self.ended(key[0], timerValues.getCurrentWatermarkInMs() * 1000)
            self.save()

        def close(self):
            pass

    # The watermark goes by the whole clock. State gets the time as a number, so rows as old as the watermark still count.
    clocked = stream.withWatermark(ts, "0 seconds").withColumn("_at", F.unix_micros(ts))
    columns = list(dict.fromkeys([key, "_at", *([order] if isinstance(order, str) else order), *([value] if value else []), *kept]))
    found = _with_state(clocked.select(*columns), key, Windows(), schema, "EventTime")
    return found if function else found.select("kind", key, _time("start").alias("window_start"), _time("until").alias("window_end"), "n", "window_sum")


def _time(micros: str) -> Column:
    return F.timestamp_micros(F.col(micros))
