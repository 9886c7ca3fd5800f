"""Find test items in texts, allowing for edits.

An item is cut into one more piece than it may have errors, so at least one piece must occur unchanged.
Pieces are found exactly, and the item is then compared around each find.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 4_000_000  # of items searched in one pass over the texts


def least_errors(pattern: str, text: str) -> int:
    """The least edit distance between ``pattern`` and any part of ``text`` (Myers' bit vectors)."""
    size, masks = len(pattern), {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    full, last = (1 << size) - 1, 1 << (size - 1)
    plus, minus, errors, best = full, 0, size, size
    for char in text:
        match = masks.get(char, 0)
        vertical = match | minus
        same = (((match & plus) + plus) ^ plus) | match
        up = minus | ~(same | plus) & full
        down = plus & same
        errors += bool(up & last) - bool(down & last)
        best = min(best, errors)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(vertical | up) & full
        minus = up & vertical
    return best


def plain(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


@lru_cache(maxsize=1)
def _finder(items: tuple[tuple[int, str], ...], percent: int):
    """An automaton over the pieces of all items: for each, the items and places it comes from."""
    import ahocorasick

    pieces: dict[str, list[tuple[int, int]]] = {}
    for index, (_, item) in enumerate(items):
        count = len(item) * percent // 100 + 1
        edges = [len(item) * i // count for i in range(count + 1)]
        for start, end in zip(edges, edges[1:]):
            pieces.setdefault(item[start:end], []).append((index, end))
    finder = ahocorasick.Automaton()
    for piece, places in pieces.items():
        finder.add_word(piece, places)
    finder.make_automaton()
    return finder


def item_errors(text: str, items: tuple[tuple[int, str], ...], percent: int) -> dict[int, int]:
    """The items found in ``text``, by index, with the errors of the first close enough match."""
    found: dict[int, int] = {}
    tried: dict[int, int] = {}
    for at, places in _finder(items, percent).iter(text):
        for index, end in places:
            if index in found:
                continue
            item = items[index][1]
            start, most = at + 1 - end, len(item) * percent // 100
            if start >= 0 and text.startswith(item, start):
                found[index] = 0
            elif tried.get(index) != start:
                tried[index] = start
                errors = least_errors(item, text[max(0, start - most):start + len(item) + most])
                if errors <= most:
                    found[index] = errors
    return found


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", percent: int = 7) -> DataFrame:
    """One row per text and test item found in it: ``id_col, item_col, errors``.

    An item is found where a part of the text differs from it by at most ``percent`` edits per 100
    characters, once both are lower-cased and runs of white space count as one space. Null and blank items
    and texts match nothing. Items may repeat; each is reported. Ids of both must be integers.

    Items reach the tasks in blocks of at most ``BLOCK_CHARS`` characters or one item, each with a pass of its
    own over the texts. Texts are not shuffled.
    """
    texts = F.coalesce(F.length(item_text_col), F.lit(0))
    blocks = (items.agg(F.sum(texts)).first()[0] or 0) // BLOCK_CHARS + 1
    wanted = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    result = None
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        known = tuple(sorted((r.item, plain(r.text)) for r in part if r.item is not None and r.text and r.text.strip()))
        shared = docs.sparkSession.sparkContext.broadcast(known)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(key, shared.value[index][0], errors)
                        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)) if text.is_valid
                        for index, errors in item_errors(plain(text.as_py()), shared.value, percent).items()]
                columns = list(zip(*rows)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "item", "errors"])

        found = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
            search, "id long, item long, errors long")
        result = found if result is None else result.union(found)
    return result.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "errors")
