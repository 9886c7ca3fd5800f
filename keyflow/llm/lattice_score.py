"""Score texts by all the ways in which subword pieces can spell them.

The pieces are those of an existing tokenizer, weighted by how many words of the training texts use them.
A word seen in training is a piece of its own as well, weighted by its count. A text's probability is the sum
over its segmentations. Pieces don't span white space, so that sum is a product over words, and each distinct
word is worked out once for the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.packing import byte_encoding
from keyflow.llm.segments import LOWER, hash_segments, row_slices, split_words, text_buffer
from keyflow.llm.tables import SCHEMA, add_tables, table_row
from keyflow.session import materialize

MOST_FREQUENT = 1 << 22  # a word is sent to all tasks if it makes up this fraction of all words or more


def _hashed_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    data, bounds = text_buffer(column)
    for first, last in row_slices(bounds):
        part = LOWER[data[bounds[first]:bounds[last]]]
        starts, ends, rows = split_words(part, bounds[first:last + 1] - bounds[first])
        yield first, part, starts, ends, rows, hash_segments(part, starts, ends)


def count_words(docs: DataFrame, text_col: str, trains_col: str) -> DataFrame:
    """``hash, word, uses, trained`` of all distinct words; ``trained`` counts training texts alone."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trains = np.array(batch.column(1).to_pylist(), dtype=bool)
            for first, part, starts, ends, rows, hashes in _hashed_words(batch.column(0)):
                of_word = np.repeat(trains[first:first + len(rows) - 1], np.diff(rows))
                found, at, inverse, uses = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                trained = np.bincount(inverse, weights=of_word, minlength=len(found)).astype(np.int64)
                sizes = (ends - starts)[at]
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                places = np.arange(offsets[-1]) + np.repeat(starts[at] - offsets[:-1], sizes)
                words = pa.Array.from_buffers(pa.string(), len(found), [
                    None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(part[places])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), words, pa.array(uses.astype(np.int64)), pa.array(trained)],
                    ["hash", "word", "uses", "trained"])

    rows = docs.select(F.col(text_col).cast("string"), trains_col).mapInArrow(
        count, "hash long, word string, uses long, trained long")
    return rows.groupBy("hash", "word").agg(F.sum("uses").alias("uses"), F.sum("trained").alias("trained"))


def spellings_log10(word: bytes, pieces: dict[bytes, float], longest: int) -> float:
    """Log10 of the summed probability of all segmentations of ``word`` into ``pieces`` (natural logs)."""
    sums = [0.0]
    for end in range(1, len(word) + 1):
        ways = [sums[start] + pieces[word[start:end]] for start in range(max(0, end - longest), end) if word[start:end] in pieces]
        most = max(ways, default=-math.inf)
        sums.append(most if len(ways) < 2 else most + math.log(sum(math.exp(way - most) for way in ways)))
    return sums[-1] / math.log(10)


@lru_cache(maxsize=1)
def _piece_scores(tokenizer: str, scores: bytes) -> tuple[dict[bytes, float], int]:
    logs = np.frombuffer(scores, np.float64)
    encoding = byte_encoding(tokenizer)
    known = {piece: float(logs[encoding.encode_single_token(piece)]) for piece in encoding.token_byte_values()}
    return known, max(map(len, known))


def piece_counts(words: DataFrame, tokenizer: str) -> np.ndarray:
    """How often each piece of the tokenizer occurs in the distinct words of the training texts, by its id."""
    shared = words.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(shared.value)
        total = np.zeros(encoding.n_vocab, np.int64)
        for batch in batches:
            ids = [encoding.encode_ordinary(" " + word) for word in batch.column(0).to_pylist()]
            if ids:
                total += np.bincount(np.concatenate(ids).astype(np.int64), minlength=len(total))
        yield table_row("pieces", total)

    found = add_tables(words.where("trained > 0").select("word").mapInArrow(count, SCHEMA))
    return found.get("pieces", np.zeros(byte_encoding(tokenizer).n_vocab, np.uint64))


def score_texts(docs: DataFrame, trains_col: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts under a subword lattice and under plain word counts.

    ``trains_col`` marks the texts to learn from; ``tokenizer`` is the content of a byte-level BPE file.
    ``A-Z`` is lower-cased. Tokens are the words between ASCII white space and one end of text. Returns
    ``id_col, n_tokens, n_known, train_tokens, base_score, score``. ``base_score`` adds up
    ``log10((c + 1) / (N + V + 1))`` with a token's count ``c`` in training, all ``N`` tokens and ``V``
    distinct ones there; ``n_known`` counts tokens seen in training. ``score`` is the lattice's. Null and empty
    texts have the end alone. Ids must be integers and unique. A null mark counts as false.

    Words above a fixed share of the corpus go to every task; ``MOST_FREQUENT`` bounds their number. The
    others are joined by hash, where none of them is frequent enough to skew the join.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(F.col(trains_col), F.lit(False)).alias("trains"))
    words = materialize(count_words(rows, "text", "trains"), "words")
    sums = words.agg(F.sum("uses"), F.sum("trained"), F.count_if(F.col("trained") > 0), F.count_if(F.col("trained") == 1)).first()
    uses, ends = sums[0] or 0, rows.where("trains").count()
    tokens, distinct = (sums[1] or 0) + ends, (sums[2] or 0) + (ends > 0)

    new = (sums[3] + 1) / (tokens + 1)  # the share of words to come that were never seen, judged by those seen once
    counts = np.append(piece_counts(words, tokenizer).astype(np.float64), distinct) + 0.5
    logs = np.log(counts / counts.sum())  # the last is the end of a word
    shared = spark.sparkContext.broadcast((tokenizer, logs.tobytes()))

    def either(seen: np.ndarray, spelt: np.ndarray) -> np.ndarray:
        """Log10 of the chance of a token as a whole or piece by piece."""
        whole = np.log10(np.maximum((1 - new) * seen / max(tokens, 1), 1e-300))
        pieces = spelt + math.log10(new) + float(logs[-1]) / math.log(10)
        return np.logaddexp2(whole * math.log2(10), pieces * math.log2(10)) / math.log2(10)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, longest = _piece_scores(*shared.value)
        for batch in batches:
            found = [spellings_log10(b" " + word.encode(), pieces, longest) for word in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array(either(batch.column(3).to_numpy(), np.array(found, np.float64)))],
                ["hash", "uses", "trained", "spelt"])

    spelt = materialize(words.mapInArrow(spell, "hash long, uses long, trained long, spelt double"), "spelt")
    frequent = F.col("uses") * MOST_FREQUENT >= uses
    table = spelt.where(frequent).toPandas()
    table = table.assign(hash=table["hash"].to_numpy().view(np.uint64)).sort_values("hash")
    known = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("hash", "trained", "spelt")))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, trained, spellings = known.value
        values = np.stack([np.ones(len(keys)), trained > 0, np.log10(trained + 1.0), spellings], axis=1)
        values = np.concatenate([values, np.zeros((1, 4))])
        for batch in batches:
            for first, _, _, _, bounds, hashes in _hashed_words(batch.column(1)):
                at = np.searchsorted(keys, hashes)
                at[at == len(keys)] = 0
                rare = keys[at] != hashes if len(keys) else np.ones(len(hashes), bool)
                at[rare] = len(keys)
                running = np.concatenate([np.zeros((1, 4)), np.cumsum(values[at], axis=0)])
                found = running[bounds[1:]] - running[bounds[:-1]]
                offsets = np.concatenate([[0], np.cumsum(rare)])[bounds].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(found)), pa.array(np.diff(bounds)), pa.array(found[:, 1].round().astype(np.int64)),
                     pa.array(found[:, 2]), pa.array(found[:, 3]), pa.ListArray.from_arrays(offsets, hashes[rare].view(np.int64))],
                    ["id", "words", "known", "counted", "spelt", "rare"])

    added = materialize(rows.select("id", "text").mapInArrow(
        add, "id long, words long, known long, counted double, spelt double, rare array<long>"), "added")
    rare = added.select("id", F.explode("rare").alias("hash")).join(spelt.where(~frequent), "hash").groupBy("id").agg(
        F.count_if(F.col("trained") > 0).alias("more_known"), F.sum(F.log10(F.col("trained") + 1)).alias("more_counted"),
        F.sum("spelt").alias("more_spelt"))
    end = float(either(np.array([ends]), np.zeros(1))[0])
    whole = added.drop("rare").join(rare, "id", "left").na.fill(0)
    n_tokens = F.col("words") + 1
    base = F.col("counted") + F.col("more_counted") + math.log10(ends + 1) - n_tokens * math.log10(tokens + distinct + 1)
    return whole.select(
        F.col("id").alias(id_col), n_tokens.alias("n_tokens"),
        (F.col("known") + F.col("more_known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (F.col("spelt") + F.col("more_spelt") + end).alias("score"))
