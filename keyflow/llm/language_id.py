"""Which languages a text is written in, as a mixture fitted by expectation maximisation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from keyflow.llm.segments import row_slices, text_buffer
from keyflow.llm.tables import SCHEMA, add_tables, table_row

SLOT_BITS = 18  # of the table of letter trigrams
SLICE_BYTES = 250_000  # of text handled at once
STEPS = 8
FARTHEST = 20.0  # natural log by which one word may speak against a language

# Bytes of words: a-z, with A-Z folded to them, and all bytes of letters beyond ASCII. The rest separates.
LETTERS = np.full(256, 32, np.uint32)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A slot for each letter and its neighbours, where words start among them, and rows' first words."""
    letters = np.full(len(data) + 2, 32, np.uint32)
    letters[1:-1] = LETTERS[data]
    inside = letters[1:-1] != 32
    grams = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
    slots = ((grams * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS))[inside]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] |= inside[edges]
    places = np.flatnonzero(begins)
    order = np.cumsum(inside) - 1
    return slots, order[places], np.searchsorted(places, bounds)


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """How often each trigram slot occurs per language, over all labelled texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            data, bounds = text_buffer(batch.column(0))
            for first, last in row_slices(bounds, SLICE_BYTES):
                part = data[bounds[first]:bounds[last]]
                slots, words, rows = _trigrams(part, bounds[first:last + 1] - bounds[first])
                ends = np.append(words, len(slots))[rows]
                of_row = np.repeat(names[first:last], np.diff(ends))
                for name in set(names[first:last]):
                    own = np.bincount(slots[of_row == name], minlength=1 << SLOT_BITS)
                    total[name] = total.get(name, 0) + own
        for name, counts in total.items():
            yield table_row(name, counts)

    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    return add_tables(labelled.select(F.col(text_col).cast("string"), F.col(lang_col).cast("string")).mapInArrow(count, SCHEMA))


def _fit(likely: np.ndarray, starts: np.ndarray, sizes: np.ndarray, shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Language shares after some steps, and each text's log likelihood before the last one."""
    for _ in range(steps):
        parts = likely * np.repeat(shares, sizes, axis=0)
        whole = parts.sum(axis=1)
        parts /= whole[:, None]
        shares = np.add.reduceat(parts, starts, axis=0) / sizes[:, None]
    return shares, np.add.reduceat(np.log(whole), starts)


def language_shares(likely: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The share of each language in each text; languages that don't pay for themselves get 0.

    ``likely`` has the likelihood of each word in each language, ``starts`` each text's first word. All
    languages are fitted first. The likeliest one, two and so on up to all are then fitted anew, and the set with the
    best likelihood less ``log(words) / 2`` for each further language and share is chosen.
    """
    sizes = np.diff(np.append(starts, len(likely)))
    count = likely.shape[1]
    shares, _ = _fit(likely, starts, sizes, np.full((len(starts), count), 1 / count), STEPS)
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, chosen = np.full(len(starts), -np.inf), shares
    for most in range(1, count + 1):
        some = np.where(rank < most, shares + 1e-6, 0)
        some, fit = _fit(likely, starts, sizes, some / some.sum(axis=1, keepdims=True), 1 if most == 1 else 3)
        fit -= (most - 1) * np.log(sizes + 1.0)
        chosen = np.where((fit > best)[:, None], some, chosen)
        best = np.maximum(fit, best)
    return chosen


def _languages_of(column: pa.Array, names: list[str], table: np.ndarray) -> tuple[list, list, list]:
    """The language, score and list of languages of each text, by the ``table`` of trigrams of ``names``.

    Memory beyond the texts themselves is that for one slice of them, however many texts come at once.
    """
    data, bounds = text_buffer(column)
    shares = np.zeros((len(column), len(names)))
    plain = np.zeros(len(column), bool)
    for first, last in row_slices(bounds, SLICE_BYTES):
        part, edges = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        plain[first:last] = _no_ascii_letter(part, edges)
        slots, words, rows = _trigrams(part, edges)
        filled = np.flatnonzero(np.diff(rows))
        if names and len(filled):
            against = np.stack([np.add.reduceat(logs[slots], words) for logs in table], axis=1).astype(np.float64)
            against -= against.max(axis=1, keepdims=True)
            likely = np.exp(np.maximum(against, -FARTHEST))
            shares[first + filled] = language_shares(likely, rows[filled])
    best = shares.argmax(axis=1) if names else np.zeros(len(column), int)
    score = np.minimum(shares.max(axis=1, initial=0), 1)
    found = [names[i] if s > 0 else "und" for i, s in zip(best, score)]
    for row in np.flatnonzero(plain & (score > 0)):
        if not any(map(str.isalpha, column[int(row)].as_py())):
            found[row], score[row], shares[row] = "und", 0, 0
    lists = [[names[i] for i in np.argsort(-row, kind="stable") if row[i] > 0] for row in shares]
    return found, score.tolist(), lists


def identify_languages(docs: DataFrame, known: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` other than its text, with ``lang_pred``, ``score`` and ``languages`` added.

    ``known`` comes from ``train_languages``. ``lang_pred`` is the language with the largest share in the
    text, ``score`` that share, and ``languages`` all that were selected, largest first. A text that is null or
    has no letter is ``und`` with a score of 0 and no languages, and so is every text if nothing is known.

    Texts go to Python once and don't come back, so join the result to them by id where both are needed. A column of
    ``docs`` that has the name of an added one is left out.
    """
    names = sorted(known)
    counts = np.array([known[n] for n in names], dtype=np.float64).reshape(len(names), 1 << SLOT_BITS)
    table = np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, score, lists = _languages_of(batch.column("_text"), names, shared.value)
            columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "_text"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found, pa.string()), pa.array(score, pa.float64()), pa.array(lists, pa.list_(pa.string()))],
                [*(n for n in batch.schema.names if n != "_text"), *ADDED])

    rest = docs.drop(*ADDED, text_col)
    kinds = StringType(), DoubleType(), ArrayType(StringType())
    schema = StructType([*rest.schema.fields, *map(StructField, ADDED, kinds)])
    return docs.select(*rest.columns, F.col(text_col).cast("string").alias("_text")).mapInArrow(run, schema)


ADDED = ("lang_pred", "score", "languages")


def _no_ascii_letter(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    ascii_letter = (LETTERS[data] != 32) & (data < 128)
    seen = np.concatenate([[0], np.cumsum(ascii_letter)])
    return seen[bounds[1:]] == seen[bounds[:-1]]


def in_share(id_col: str, parts: int, part: int) -> Column:
    """Whether a row falls into one of ``parts`` equal shares, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part
