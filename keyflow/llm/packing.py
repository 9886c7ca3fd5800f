"""Cut token streams into pieces and pack them into fixed windows with the least slack.

Pieces are described by their lengths alone, of which there are at most as many as a window has
places. A plan made from the counts of lengths therefore covers any number of pieces. It is carried
out by numbering the pieces of each length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from keyflow.session import materialize

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_encoding(content: str):
    """An encoder with the ids of a byte-level BPE file whose ids follow its merges."""
    import tiktoken

    tokenizer = json.loads(content)
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"] if t["special"]}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in tokenizer["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 window: int = 2048, end_id: int = 1) -> DataFrame:
    """Token ids of whole texts, each followed by ``end_id``, cut into pieces of ``window`` at most.

    ``tokenizer`` is the content of a byte-level BPE file of the ``tokenizers`` library whose ids follow
    its merges. Returns ``id_col, start, length, ids, doc_tokens``; ``ids`` holds unsigned 32-bit
    little-endian numbers. Null and empty texts give one piece with the end alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows = []
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    ids = np.array([*encoding.encode(text or "", allowed_special="all"), end_id], "<u4")
                    for start in range(0, len(ids), window):
                        part = ids[start:start + window]
                        rows.append((key, start, len(part), part.tobytes(), len(ids)))
                columns = zip(*rows)
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["id", "start", "length", "ids", "doc_tokens"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
            .mapInArrow(cut, "id long, start long, length long, ids binary, doc_tokens long")
            .withColumnRenamed("id", id_col))


def fill_plan(counts: dict[int, int], window: int) -> list[tuple[int, dict[int, int]]]:
    """How to pack ``counts[length]`` pieces of each length: fillings and how often each is used.

    Every filling holds the largest piece left and, of the rest, the lengths whose sum comes closest to
    the window. Reachable sums are the set bits of one integer: adding ``n`` pieces of a length shifts it
    in doubling steps. The filling is read back from the sums known before each length. It is used as
    often as the counts allow, so each step uses up a length and the plan is short.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    if any(length < 1 or length > window for length in left):
        raise ValueError("a piece must have 1 to window tokens")
    plan = []
    while left:
        largest = max(left)
        room, sums, steps = window - largest, 1, []
        whole = (1 << (room + 1)) - 1
        for length in sorted(left, reverse=True):
            n = left[length] - (length == largest)
            if length > room or not n:
                continue
            n, chunk = min(n, room // length), 1
            steps.append((length, n, sums))
            while n:
                take = min(chunk, n)
                sums |= (sums << (take * length)) & whole
                n, chunk = n - take, chunk * 2
            if sums >> room & 1:
                break
        filled = sums.bit_length() - 1
        filling = {largest: 1}
        for length, n, before in reversed(steps):
            used = next(k for k in range(n + 1) if filled >= k * length and before >> (filled - k * length) & 1)
            if used:
                filling[length] = filling.get(length, 0) + used
                filled -= used * length
        times = min(left[length] // n for length, n in filling.items())
        plan.append((times, filling))
        for length, n in filling.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def _plan_table(plan: list[tuple[int, dict[int, int]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length: first piece number, first window, pieces a window, and offset, of each filling."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    window = 0
    for times, filling in plan:
        offset = 0
        for length, n in sorted(filling.items(), reverse=True):
            rows.setdefault(length, []).append((used.get(length, 0), window, n, offset))
            used[length] = used.get(length, 0) + n * times
            offset += n * length
        window += times
    return {length: tuple(np.array(c, np.int64) for c in zip(*found)) for length, found in rows.items()}


def pack_pieces(pieces: DataFrame, window: int = 2048, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; windows are filled without gaps from 0.

    Lengths must lie between 1 and ``window``. Equal pieces are told apart by their place in the written
    table, so repeated rows are fine. An empty table stays empty.
    """
    stored = materialize(pieces, "pieces")
    parts = max(stored.rdd.getNumPartitions(), 32)
    order = [c for c, kind in stored.dtypes if not kind.startswith(("map", "variant"))]
    dealt = materialize(stored.withColumn("_deal", F.pmod(F.xxhash64(*order), F.lit(parts))), "dealt")
    sizes = dealt.groupBy(F.col(length_col).alias("_length"), "_deal").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("_length").orderBy("_deal").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.withColumn("_before", F.coalesce(before, F.lit(0)))
    counts = {r["_length"]: r["n"] for r in sizes.groupBy("_length").agg(F.sum("_rows").alias("n")).collect()}
    shared = stored.sparkSession.sparkContext.broadcast(_plan_table(fill_plan(counts, window)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        sizes, numbers = length.to_numpy(), number.to_numpy()
        for size in np.unique(sizes):
            first, window_at, each, offset_at = shared.value[int(size)]
            rows = np.flatnonzero(sizes == size)
            use = np.searchsorted(first, numbers[rows], "right") - 1
            turn = numbers[rows] - first[use]
            sequence[rows] = window_at[use] + turn // each[use]
            offset[rows] = offset_at[use] + turn % each[use] * size
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    number = F.row_number().over(Window.partitionBy(length_col, "_deal").orderBy(*order)) - 1
    numbered = dealt.withColumn("_number", number).join(
        starts.select(F.col("_length").alias(length_col), "_deal", "_before"), [length_col, "_deal"])
    placed = numbered.withColumn("_place", place(F.col(length_col), F.col("_before") + F.col("_number")))
    return placed.select(*stored.columns, "_place.sequence_id", "_place.offset")
