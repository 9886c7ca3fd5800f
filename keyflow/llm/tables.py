"""Tables of counts with a fixed number of slots, filled by tasks and added up by Spark."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "name string, salt int, counts binary"
SALTS = 64


def table_row(name: str, counts: np.ndarray, salt: int | None = None) -> pa.RecordBatch:
    """One task's counts for the table ``name``, as a row of ``SCHEMA``."""
    salt = TaskContext.get().partitionId() % SALTS if salt is None else salt
    packed = zlib.compress(counts.astype(np.uint64).tobytes(), 1)
    return pa.RecordBatch.from_arrays(
        [pa.array([name], pa.string()), pa.array([salt], pa.int32()), pa.array([packed], pa.binary())],
        ["name", "salt", "counts"])


def _unpack(counts: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(counts), np.uint64)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for name, salt, counts in zip(*(c.to_pylist() for c in batch.columns)):
            total[name, salt] = total.get((name, salt), np.uint64(0)) + _unpack(counts)
    for (name, salt), counts in total.items():
        yield table_row(name, counts, salt)


def add_tables(rows: DataFrame) -> dict[str, np.ndarray]:
    """The sum of all tasks' counts by table name. Tasks are added in two steps, so no task gets them all."""
    parts = rows.repartition(SALTS, "name", "salt").mapInArrow(_add, SCHEMA)
    whole = parts.withColumn("salt", F.lit(0)).repartition(16, "name").mapInArrow(_add, SCHEMA)
    found: dict[str, np.ndarray] = {}
    for row in whole.collect():
        found[row.name] = found.get(row.name, np.uint64(0)) + _unpack(row.counts)
    return found
