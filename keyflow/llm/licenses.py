"""Find license notices and license names in texts.

A notice is found by the words it shares with a stretch of text as long as itself, so wrapped, reworded or
slightly changed notices count. The search is an exact set-similarity join between such stretches and the notices:

* words are ordered by how many texts hold them, rarest first;
* *prefix*: a stretch that holds enough of a notice holds at least one of its rarest words, so only stretches
  around those are looked at;
* *length*: a text with fewer words than needed is passed over;
* *position*: so is a rare word that has too few words of the notice within reach.

The notices are few and go to every task. Texts are never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.terms import text_terms

# License names and the label each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of public license notices, by label.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("creative-commons", "Licensed under CC BY-NC 4.0"),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

MOST_WORDS = 1_000_000  # of all notices and names together: what every task may have to hold

PLACE = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64()), ("name", pa.bool_())])


def count_texts(texts: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many rows of ``texts`` (one binary column) each of ``words`` occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(words.intersection(text_terms(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "texts"])

    rows = texts.mapInArrow(count, "word binary, texts long").groupBy("word").agg(F.sum("texts").alias("texts")).collect()
    return {bytes(r.word): r.texts for r in rows}


class Finder:
    """The notices and names, prepared for the search in texts."""

    def __init__(self, notices: list[tuple[str, str]], phrases: dict[str, str], counts: dict[bytes, int], share: float):
        sets = [(label, words) for label, text in notices if (words := text_terms(text.encode()))]
        names = [(label, words) for text, label in phrases.items() if (words := text_terms(text.encode()))]
        vocabulary = sorted({w for _, words in sets + names for w in words}, key=lambda w: (counts.get(w, 0), w))
        self.ids = {word: i for i, word in enumerate(vocabulary, 1)}  # 0 is any other word; rarer words come first
        self.sets, self.names = [], []
        rare = np.zeros(len(vocabulary) + 1, bool)
        for label, words in sets:
            own = sorted({self.ids[w] for w in words})
            needed = math.ceil(share * len(own))
            member, prefix = np.zeros(len(rare), bool), np.zeros(len(rare), bool)
            member[own] = prefix[own[:len(own) - needed + 1]] = True
            rare |= prefix
            self.sets.append((label, len(words), len(own), needed, member, prefix))
        for label, words in names:
            rarest = min(words, key=self.ids.__getitem__)
            rare[self.ids[rarest]] = True
            self.names.append((label, words, self.ids[rarest], words.index(rarest)))
        self.rare = rare

    def places(self, words: list[bytes]) -> list[tuple[str, int, int, float, bool]]:
        """All places of names and notices among ``words``."""
        ids = np.fromiter(map(self.ids.get, words, repeat(0)), np.int32, len(words))
        at = np.flatnonzero(self.rare[ids])
        if not len(at):
            return []
        found = [(label, int(p) - offset, int(p) - offset + len(name), 1.0, True)
                 for label, name, rarest, offset in self.names for p in at[ids[at] == rarest]
                 if p >= offset and words[p - offset:p - offset + len(name)] == name]
        for label, length, size, needed, member, prefix in self.sets:
            hits = at[prefix[ids[at]]]
            if not len(hits) or len(words) < needed:
                continue
            before = np.concatenate([[0], np.cumsum(member[ids])])
            reach = before[np.minimum(hits + length, len(words))] - before[np.maximum(hits - length + 1, 0)]
            if reach.max() >= needed:
                found += [(label, start, end, shared / size, False) for start, end, shared in stretches(ids, member, length, needed)]
        return sorted(found, key=lambda x: (x[1], x[2], x[0]))


def stretches(ids: np.ndarray, member: np.ndarray, length: int, needed: int) -> list[tuple[int, int, int]]:
    """The stretches of ``length`` words with at least ``needed`` different members: start, end and their number.

    From the front on, the first with the most members stands for those that overlap it.
    """
    starts = max(1, len(ids) - length + 1)
    at = np.flatnonzero(member[ids])
    order = np.lexsort((at, ids[at]))
    last = np.full(len(at), -1)
    same = ids[at[order]][1:] == ids[at[order]][:-1]
    last[order[1:][same]] = at[order[:-1][same]]
    # A member counts in the stretches that begin after its last occurrence and reach it.
    first = np.minimum(np.maximum(last + 1, at - length + 1), starts)
    stop = np.maximum(np.minimum(at + 1, starts), first)
    shared = np.cumsum(np.bincount(first, minlength=starts + 1) - np.bincount(stop, minlength=starts + 1))[:starts]
    good = np.flatnonzero(shared >= needed)
    found = []
    while len(good):
        near = good[:np.searchsorted(good, good[0] + length)]
        best = int(near[np.argmax(shared[near])])
        found.append((best, min(best + length, len(ids)), int(shared[best])))
        good = good[np.searchsorted(good, best + length):]
    return found


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: list[tuple[str, str]] | None = None,
                  phrases: dict[str, str] | None = None, share: float = 0.8) -> DataFrame:
    """For each text its number of words and the places of license notices and names: ``id_col, n_words, places``.

    A place has ``label``, ``start`` and ``end`` (in words from 0, end exclusive), ``share`` (of the notice's
    different words that it holds) and ``name`` (true for a license name, whose words stand in order). A notice is
    found wherever a stretch of its own length holds at least ``share`` of its words; overlapping finds are one place.

    A null text counts as empty and has no places. Repeated rows each give a row, an empty table gives none, and
    columns other than the two named are not read.
    """
    notices = NOTICES if notices is None else notices
    phrases = PHRASES if phrases is None else phrases
    wanted = {w for text in [*phrases, *(text for _, text in notices)] for w in text_terms(text.encode())}
    if sum(len(text_terms(text.encode())) for text in [*phrases, *(text for _, text in notices)]) > MOST_WORDS:
        raise ValueError(f"notices and names may have {MOST_WORDS} words together")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    finder = docs.sparkSession.sparkContext.broadcast(Finder(notices, phrases, count_texts(rows.select("text"), wanted), share))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.name for f in PLACE]
        for batch in batches:
            counts, places = [], []
            for text in batch.column(1):
                words = text_terms(text.as_py())
                counts.append(len(words))
                places.append([dict(zip(names, p)) for p in finder.value.places(words)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(PLACE))],
                                             ["id", "n_words", "places"])

    kind = rows.schema["id"].dataType.simpleString()
    place = "struct<label: string, start: long, end: long, share: double, name: boolean>"
    return rows.mapInArrow(search, f"id {kind}, n_words long, places array<{place}>").withColumnRenamed("id", id_col)
