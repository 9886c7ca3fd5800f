"""Pushing values onto the head of named lists in a key-value store.

Lists are rows ``(list_key, position, value)`` with position 0 at the head. Three forms are offered:

* :func:`list_contents` computes what the lists hold after pushing a table of values.
* :class:`ListTable` keeps lists as a table. Streams push to it in parallel, and it remembers the record that each
  element came from, so a record is in a list once, however often its micro-batch is delivered.
* :func:`push_lists` is a ``foreachBatch`` sink that pushes to a key-value store.
  Each list is written by one task, in push order, in chunks; every chunk is
  pushed together with a progress marker by an atomic client call, and
  chunks whose marker is already present are skipped. A retried task or a
  replayed micro-batch therefore leaves the lists unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.ordering import number_by_range
from keyflow.sinks.tables import MergedTable

CHUNK = 500


class ListClient(Protocol):
    def push_chunk(self, list_key: str, values: list[str], marker: str) -> bool:
        """Push ``values`` in order onto the head of ``list_key`` unless ``marker``
        was recorded; record it in the same atomic step. True if pushed."""


def list_contents(snapshot: DataFrame, pushes: DataFrame, order: list[str]) -> DataFrame:
    """The lists of ``snapshot`` after pushing the values of ``pushes`` (``list_key, value``) onto their heads in ``order``.

    The last value pushed ends at position 0, old elements follow the new ones, and lists without pushes are unchanged.
    ``order`` must tell all pushes to a list apart. Pushes are numbered in ranges of the order, so a long list is no
    task's alone.
    """
    new, pushed = number_by_range(pushes.select("list_key", "value", *order), ["list_key"], order, sizes=True)
    old = snapshot.select("list_key", "position", "value").distinct().join(pushed, "list_key", "left")
    return new.select("list_key", (F.col("size") - 1 - F.col("pos")).alias("position"), "value").unionByName(
        old.select("list_key", (F.col("position") + F.coalesce("size", F.lit(0))).alias("position"), "value"))


@dataclass(frozen=True)
class ListTable:
    """Lists kept in the folder ``path``, with the record that each element came from (columns ``record``)."""

    path: str
    record: tuple[str, ...] = ("topic", "partition", "offset")
    order: tuple[str, ...] = ("timestamp", "partition", "offset")

    @property
    def _pushes(self) -> MergedTable:
        return MergedTable(self.path, ("list_key", *self.record), "batch")

    def push(self, batch: DataFrame, batch_id: int) -> None:
        """Push ``list_key, value`` of a micro-batch in order; a ``foreachBatch`` function.

        Pushing a batch again, after a push in part or in full, changes nothing. A record that an earlier batch
        brought keeps its place.
        """
        columns = dict.fromkeys(["list_key", "value", *self.record, *self.order])
        rows = batch.select(*columns, F.lit(batch_id).cast("long").alias("batch"))
        self._pushes.merge(self._pushes.without_known(rows))  # what a push in part has brought is not stored again

    def read(self, spark: SparkSession, snapshot: DataFrame) -> DataFrame:
        """All lists: the elements of ``snapshot``, there before the first push, and those pushed since."""
        return list_contents(snapshot, self._pushes.read(spark), ["batch", *self.order])


def push_lists(client_factory: Callable[[], ListClient], query_name: str, order: list[str],
               list_key: str = "list_key", value: str = "value", chunk: int = CHUNK):
    """A ``foreachBatch`` function pushing each batch's values onto their lists.

    Rows are hash-partitioned by list, so every list has a single writer, and
    sorted by ``order`` inside each task. The marker of a chunk is
    ``<query_name>:<batch_id>:<list>:<chunk number>``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        ordered = (batch.select(list_key, value, *order).repartition(list_key)
                   .sortWithinPartitions(list_key, *order))

        def push_partition(rows) -> None:
            client = client_factory()
            current, buf, n = None, [], 0
            for row in rows:
                if row[list_key] != current:
                    if buf:
                        client.push_chunk(current, buf, f"{query_name}:{batch_id}:{current}:{n}")
                    current, buf, n = row[list_key], [], 0
                buf.append(row[value])
                if len(buf) >= chunk:
                    client.push_chunk(current, buf, f"{query_name}:{batch_id}:{current}:{n}")
                    buf, n = [], n + 1
            if buf:
                client.push_chunk(current, buf, f"{query_name}:{batch_id}:{current}:{n}")

        ordered.foreachPartition(push_partition)

    return write


class RedisListClient:
    """:class:`ListClient` over a Redis server, imported lazily.

    A Lua script checks the marker, pushes the chunk with ``LPUSH`` and sets
    the marker in one atomic step.
    """

    _SCRIPT = ("if redis.call('SETNX', KEYS[2], '1') == 1 then "
               "redis.call('LPUSH', KEYS[1], unpack(ARGV)) return 1 end return 0")

    def __init__(self, host: str = "localhost", port: int = 6379, **kwargs):
        import redis
        self._r = redis.Redis(host=host, port=port, **kwargs)
        self._push = self._r.register_script(self._SCRIPT)

    def push_chunk(self, list_key: str, values: list[str], marker: str) -> bool:
        return bool(self._push(keys=[list_key, f"keyflow:marker:{marker}"], args=values))
