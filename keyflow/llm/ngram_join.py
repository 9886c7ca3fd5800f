"""Similarity join of texts on their word shingles, with prefixes of adaptive length.

Shingles are ordered from rare to frequent. Two sets of similarity ``s`` or more must share a
shingle among the first ``n - ceil(s * n) + 1`` of each, and ``k`` shingles if both prefixes are
``k - 1`` longer. A text whose prefix promises many partners gets a longer one, and its partners must
then share more before their whole sets are compared. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components
from keyflow.llm.shingles import shingle_hashes
from keyflow.llm.tables import SCHEMA, add_tables, table_row
from keyflow.operators.sizing import broadcast_if_small
from keyflow.session import materialize

SLOT_BITS = 22  # of the table that estimates how often a shingle occurs
BLOCKS = 16
MOST_EXTRA = 3  # shingles that a prefix may be lengthened by


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, text_col: str, words: int) -> np.ndarray:
    """How many shingles of all texts fall into each of ``2 ** SLOT_BITS`` slots.

    The table has a fixed size whatever the input, so it may be sent to every task. It only steers
    the order of shingles; the join is exact for any order.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.uint32)
        for batch in batches:
            for _, hashes, (starts, ends) in shingle_hashes(batch.column(0), words):
                marks = np.zeros(len(hashes) + 1, np.int8)
                np.add.at(marks, starts[ends > starts], 1)
                np.add.at(marks, ends[ends > starts], -1)
                inside = np.cumsum(marks[:-1]).astype(bool)
                total += np.bincount(_slots(hashes[inside]), minlength=1 << SLOT_BITS).astype(np.uint32)
        for block, part in enumerate(total.reshape(BLOCKS, -1)):
            yield table_row(str(block), part)

    parts = add_tables(docs.select(text_col).mapInArrow(count, SCHEMA))
    empty = np.zeros((1 << SLOT_BITS) // BLOCKS, np.uint64)
    whole = np.concatenate([parts.get(str(block), empty) for block in range(BLOCKS)])
    return np.minimum(whole, 65535).astype(np.uint16)


def _prefixes(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Per text: its id, set size ``n``, ``node`` (a hash of the set), prefix and matches needed."""
    table = shingle_frequencies(docs, text_col, words)
    usual = float(table.mean())
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        for batch in batches:
            sizes, nodes, needs, prefixes = [], [], [], []
            for _, hashes, bounds in shingle_hashes(batch.column(1), words):
                for start, end in bounds.T:
                    own = np.unique(hashes[start:end])
                    n = len(own)
                    sizes.append(n)
                    if not n:
                        nodes.append(None)
                        needs.append(0)
                        prefixes.append(own.view(np.int64))
                        continue
                    weights = own * (own >> np.uint64(7) | np.uint64(1))
                    nodes.append(int(np.sum(weights, dtype=np.uint64).astype(np.int64)))
                    counts = often[_slots(own)]
                    order = np.argsort(counts, kind="stable")
                    least = -(-percent * n // 100)
                    base = n - least + 1
                    partners = int(np.maximum(counts[order[:base]] - 4 * usual - 1, 0).sum())
                    need = min(1 + min(partners.bit_length() // 2, MOST_EXTRA), least)
                    needs.append(need)
                    prefixes.append(own[order[:base + need - 1]].view(np.int64))
            lengths = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            values = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(needs, pa.int32()), pa.ListArray.from_arrays(lengths, values)],
                ["id", "n", "node", "need", "prefix"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(
        sign, "id long, n long, node long, need int, prefix array<long>")


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose whole sets are similar enough.

    ``texts`` has ``node`` and ``text`` of one text for each set.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(hashes[start:end]).view(np.int64)
                     for _, hashes, bounds in shingle_hashes(batch.column(1), words) for start, end in bounds.T]
            lengths = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(lengths, np.concatenate([np.zeros(0, np.int64), *found]))],
                ["node", "items"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = materialize(texts(wanted).mapInArrow(sets, "node long, items array<long>"), "sets")
    both = (pairs.join(found.select(F.col("node").alias("a"), F.col("items").alias("x")), "a")
            .join(found.select(F.col("node").alias("b"), F.col("items").alias("y")), "b"))
    shared = both.select("a", "b", F.size(F.array_intersect("x", "y")).cast("long").alias("same"),
                         (F.size("x") + F.size("y")).cast("long").alias("total"))
    return shared.where(100 * F.col("same") >= percent * (F.col("total") - F.col("same"))).select("a", "b")


def _worth_comparing(pairs: DataFrame, about: DataFrame, percent: int, hits: Column) -> DataFrame:
    """The pairs ``(a, b)`` that share enough of their prefixes to be similar.

    Similar sets have ``percent * (n_a + n_b) / (100 + percent)`` shingles in common. Beyond the prefixes
    there are at most as many as the larger rest of a set, so the prefixes must share the others.
    """
    def side(name: str) -> DataFrame:
        rest = F.ceil(F.col("n") * percent / 100) - F.col("need")
        return about.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), rest.alias(f"rest_{name}"))

    sized = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent) - 1e-6)
    fits = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return sized.where(fits & (hits >= common - F.greatest("rest_a", "rest_b"))).select("a", "b")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                  percent: int = 80) -> DataFrame:
    """Group texts linked by a Jaccard similarity of ``percent`` or more of their word shingles.

    Returns one row per text: ``id_col``, ``n_shingles`` (distinct shingles), ``component_id`` (the
    least id reachable over links, its own included) and ``is_kept`` (whether it is that id). Ids must
    be integers and unique. Null, empty and blank texts have no shingles and link with nothing; a text of
    fewer than ``words`` words has its whole sequence as its one shingle. Equal texts always link. Other
    columns of ``docs`` are ignored. An empty table gives an empty result.

    Sets are collapsed to distinct ones first. Each is then compared with two partners that share much of its
    prefix, which joins large groups of near copies with few comparisons. Only sets still in
    different groups are compared pair by pair.
    """
    signed = materialize(_prefixes(docs, id_col, text_col, words, percent), "prefixes")
    first = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    nodes = signed.select("id", "n", "need", "prefix").join(first, "id")
    about = nodes.select("node", "n", "need")
    entries = nodes.select("node", F.explode("prefix").alias("token"))
    heads = entries.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = materialize(entries.join(heads.select("token"), "token"), "shared")

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def texts(wanted: DataFrame) -> DataFrame:
        ids = first.join(wanted, "node")
        return source.join(broadcast_if_small(materialize(ids, "wanted")), "id").select("node", "text")

    close, tried, labelled = None, None, shared.withColumn("part", F.col("node"))
    for pick in (F.min, F.max):
        heads = labelled.groupBy("token").agg(pick(F.struct("node", "part")).alias("head"))
        nearest = (labelled.join(heads, "token").where("part <> head.part")
                   .groupBy("node", F.col("head.node").alias("head")).agg(F.count("*").alias("hits"))
                   .groupBy("node").agg(F.max(F.struct("hits", "head")).alias("best")))
        stars = nearest.select(F.least("best.head", "node").alias("a"), F.greatest("best.head", "node").alias("b"), "best.hits")
        likely = materialize(_worth_comparing(stars, about, percent, F.col("hits") * 8).distinct(), "tried")
        found = materialize(_links(likely, texts, words, percent), "links")
        tried, close = (likely, found) if tried is None else (tried.union(likely), close.union(found))
        groups = connected_components(close)
        labelled = shared.join(groups, "node", "left").select("token", "node", F.coalesce("component", "node").alias("part"))

    open_tokens = labelled.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
    left = materialize(labelled.join(open_tokens.select("token"), "token"), "open")
    x, y = left.alias("x"), left.alias("y")
    pairs = (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.node") < F.col("y.node"))
                    & (F.col("x.part") != F.col("y.part")))
             .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).agg(F.count("*").alias("hits")))
    rest = _worth_comparing(pairs, about, percent, F.col("hits")).join(tried, ["a", "b"], "left_anti")
    more = _links(materialize(rest, "pairs"), texts, words, percent)
    linked = connected_components(close.union(more))

    least = (first.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")))
    names = least.groupBy("component").agg(F.min("id").alias("component_id"))
    named = least.join(names, "component").select("node", "component_id")
    out = signed.select("id", "n", "node").join(named, "node", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                      (component == F.col("id")).alias("is_kept"))
