"""Ranked search: for each query, the texts that score highest for its terms.

1. All texts are indexed as blocks of bit-sliced signatures (:mod:`keyflow.llm.signatures`).
2. The signatures give an upper bound of every text's score, as the weighted sum of its terms' slices.
3. The texts with the highest bounds are scored exactly. The lowest score among a query's best is one that at least
   as many texts reach as are wanted.
4. Every text whose bound is not below that score is scored exactly, and the best are returned.

No text is left out unless its bound proves that it can't be among the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm import signatures
from keyflow.llm.terms import text_terms
from keyflow.session import materialize

BLOCK_TERMS = 4_000  # different terms of the queries that are searched in one pass
BROADCAST_ROWS = 100_000  # of an id and a short list of queries each


def index_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The signatures of all texts that have terms: ``keys, lengths, width, slices`` for each block. Ids must be integers."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = signatures.BlockWriter()
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if terms := text_terms(text.as_py()):
                    yield from map(record, writer.add(key, terms))
        yield from map(record, writer.rest())

    def record(block: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([block], schema=kind)

    kind = pa.schema([("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("width", pa.int32()), ("slices", pa.binary())])
    return _texts(docs, id_col, text_col).mapInArrow(write, "keys array<long>, lengths array<long>, width int, slices binary")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))


def _figures(texts: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """The number of texts with terms, of all their terms, and of the texts that hold each wanted term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        rows = words = 0
        for batch in batches:
            for text in batch.column(0):
                if terms := text_terms(text.as_py()):
                    rows, words = rows + 1, words + len(terms)
                    held.update(wanted.intersection(terms))
        yield pa.RecordBatch.from_arrays([pa.array([None, *held], pa.binary()), pa.array([rows, *held.values()], pa.int64()),
                                          pa.array([words] + [0] * len(held), pa.int64())], ["term", "texts", "words"])

    rows = texts.select("text").mapInArrow(count, "term binary, texts long, words long").groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("words").alias("words")).collect()
    whole = next((r for r in rows if r.term is None), None)
    return (whole.texts, whole.words, {bytes(r.term): r.texts for r in rows if r.term is not None}) if whole else (0, 0, {})


class Scorer:
    """Scores of texts for a block of queries, in whole numbers.

    A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``. It counts more the more often a text holds it,
    with less and less gain, and less in long texts.
    """

    def __init__(self, queries: list[list[bytes]], texts: int, words: int, held: dict[bytes, int]):
        self.terms = sorted({t for query in queries for t in query if held.get(t)})
        self.number = {term: i for i, term in enumerate(self.terms)}
        self.weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1))) for t in self.terms], np.int64)
        self.hashes = signatures.term_hashes(self.terms)
        self.texts, self.words = texts, words
        self.queries = []
        for query in queries:
            counts = Counter(self.number[t] for t in query if t in self.number)
            self.queries.append((np.fromiter(counts, np.int64, len(counts)), np.fromiter(counts.values(), np.int64, len(counts))))

    def gain(self, times, length):
        """What a term counts that a text of ``length`` terms holds so many ``times``, before its weight."""
        return 1_000_000_000 * times // (1000 * times + 12 * (75 + 25 * length * self.texts // self.words))

    def exact(self, terms: list[bytes], wanted: list[int]) -> list[int]:
        """The text's score for each of the ``wanted`` queries."""
        times = np.zeros(len(self.terms), np.int64)
        for term, count in Counter(terms).items():
            if (number := self.number.get(term)) is not None:
                times[number] = count
        values = self.weights * self.gain(times, len(terms))
        return [int(values[self.queries[q][0]] @ self.queries[q][1]) for q in wanted]

    def bounds(self, block: dict) -> np.ndarray:
        """At least the score of each text of a signature block, by query and text."""
        lengths = np.array(block["lengths"], np.int64)
        values, before = np.zeros((len(self.terms), len(lengths)), np.int64), 0
        for number, terms, held in signatures.reached(block["slices"], block["width"], len(lengths), self.hashes):
            last = number + 1 == len(signatures.STEPS)
            gain = self.gain(lengths if last else np.minimum(lengths, signatures.STEPS[number + 1] - 1), lengths)
            values[terms] += np.where(held, (gain - before) * self.weights[terms, None], 0)
            before = gain
        return np.stack([times @ values[terms] for terms, times in self.queries]) if self.queries else np.zeros((0, len(lengths)), np.int64)


def _highest_bounds(index: DataFrame, scorer, k: int) -> DataFrame:
    """``query, id``: for each query the ``k`` texts with the highest bounds."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((2, 0), np.int64) for _ in scorer.value.queries]
        for batch in batches:
            for block in batch.to_pylist():
                for query, bounds in enumerate(scorer.value.bounds(block)):
                    at = np.flatnonzero(bounds > (best[query][0].min() if best[query].shape[1] >= k else 0))
                    if len(at):
                        both = np.concatenate([best[query], [bounds[at], np.array(block["keys"])[at]]], axis=1)
                        best[query] = both[:, np.argsort(-both[0], kind="stable")[:k]]
        queries = np.repeat(np.arange(len(best)), [b.shape[1] for b in best])
        both = np.concatenate(best, axis=1) if best else np.zeros((2, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(queries, pa.int64()), pa.array(both[0]), pa.array(both[1])], ["query", "bound", "id"])

    found = index.mapInArrow(search, "query long, bound long, id long")
    return _best(found, "bound", k).select("query", "id")


def _best(rows: DataFrame, value: str, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(value), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _above(index: DataFrame, scorer, least: list[int]) -> DataFrame:
    """``id, queries``: each text with the queries for which its bound is not below ``least``."""
    floor = np.maximum(np.array(least, np.int64), 1)[:, None]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                texts, queries = np.nonzero((scorer.value.bounds(block) >= floor).T)
                ids, starts = np.unique(texts, return_index=True)
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(texts)), pa.int32()), pa.array(queries, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(np.array(block["keys"], np.int64)[ids]), lists], ["id", "queries"])

    return index.mapInArrow(search, "id long, queries array<long>")


def _scored(texts: DataFrame, candidates: DataFrame, scorer) -> DataFrame:
    """``query, id, score`` of the ``candidates`` (``id, queries``, one row per id), from their whole texts."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, queries in zip(*batch.columns):
                wanted = queries.as_py()
                found = scorer.value.exact(text_terms(text.as_py()), wanted)
                yield pa.RecordBatch.from_arrays([pa.array(wanted, pa.int64()), pa.array([key.as_py()] * len(wanted), pa.int64()), pa.array(found, pa.int64())],
                                                 ["query", "id", "score"])

    few = candidates.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    joined = texts.join(F.broadcast(candidates) if few else candidates, "id")
    return joined.select("id", "text", "queries").mapInArrow(score, "query long, id long, score long")


def _query_blocks(items: list[tuple]) -> Iterator[list[tuple]]:
    block, terms = [], set()
    for item in items:
        if block and len(terms | set(item[1])) > BLOCK_TERMS:
            yield block
            block, terms = [], set()
        block.append(item)
        terms |= set(item[1])
    if block:
        yield block


def search_texts(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                 query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring texts for each query: ``query_col, rank, id_col, score``.

    Scores add up over the query's terms, repeats included (see :class:`Scorer`). Ranks count from 1; equal scores
    are ordered by id. Texts that score 0 are not returned, so a query may have fewer rows, or none.

    Null and empty texts have no terms. Rows of texts with equal ids are texts of their own, and so are queries with
    equal ids but different texts; exact copies of a query count once. Empty tables give no rows. Other columns are
    not read. Queries are taken in blocks of at most ``BLOCK_TERMS`` different terms (or one query); each block is
    compared with all texts.
    """
    texts = _texts(docs, id_col, text_col)
    kind = queries.schema[query_col].dataType.simpleString()
    asked = queries.select(F.col(query_col).alias("id"), F.col(query_text_col).cast("string").cast("binary").alias("text")).distinct()
    items = sorted(((r.id, text_terms(bytes(r.text or b""))) for r in asked.toLocalIterator()), key=lambda x: (x[0] is not None, x))
    size, words, held = _figures(texts, {t for _, terms in items for t in terms})
    index = materialize(index_texts(docs, id_col, text_col), "text-index")
    spark, results = docs.sparkSession, []
    for block in _query_blocks(items):
        scorer = spark.sparkContext.broadcast(Scorer([terms for _, terms in block], size, words, held))
        first = _highest_bounds(index, scorer, k).groupBy("id").agg(F.collect_set("query").alias("queries"))
        known = _best(_scored(texts, materialize(first, "search-first"), scorer), "score", k)
        least = {r.query: r.least for r in known.groupBy("query").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k).collect()}
        rest = _above(index, scorer, [least.get(q, 0) for q in range(len(block))])
        rest = materialize(rest.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("queries"))).alias("queries")), "search-rest")
        best = _best(_scored(texts, rest, scorer).where("score > 0"), "score", k)
        names = spark.createDataFrame([(q, item) for q, (item, _) in enumerate(block)], f"query long, item {kind}")
        results.append(best.join(F.broadcast(names), "query").select(F.col("item").alias(query_col), "rank", F.col("id").alias(id_col), "score"))
    return reduce(DataFrame.union, results) if results else spark.createDataFrame([], f"`{query_col}` {kind}, rank int, `{id_col}` long, score long")
