"""Bit-sliced signatures: which terms a block of texts may hold, and how often.

Each text sets a few bits for every term it holds, and further ones for terms it holds twice, three times and so on.
The bits of a block are stored by position: one row of bits per position, one column per text. Reading the rows of a
term's positions shows all texts of the block that may hold it. Other terms can set the same bits, so a term may
seem present, or more frequent, where it isn't, but never the other way round.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np

# Occurrences from which a term sets its next bits.
STEPS = (1, 2, 3, 4, 6, 10, 20)
PROBES = 4  # bits per term and step
BITS_PER_ENTRY = 12
MOST_BITS = 1 << 22  # positions of a block; texts with more entries fill them up
BLOCK_BITS = 1 << 23
MOST_TEXTS = 1024
_MIX = np.uint64(0x9E3779B97F4A7C15)


def term_hashes(terms: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, terms), np.uint64, len(terms))


def _positions(hashes: np.ndarray, step: int, width: int) -> np.ndarray:
    """The ``PROBES`` bit positions of each term at a step."""
    mixed = (hashes + np.uint64(step << 32)) * _MIX
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX
    first, stride = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
    return ((first[:, None] + stride[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(width)).astype(np.int64)


class BlockWriter:
    """Gathers texts of similar size into blocks of signatures."""

    def __init__(self):
        self.waiting: dict[int, list] = {}

    def add(self, key: int, terms: list[bytes]) -> Iterator[dict]:
        """Take in a text; yields a block when one is full."""
        counts = Counter(terms)
        hashes, often = term_hashes(list(counts)), np.fromiter(counts.values(), np.int64, len(counts))
        entries = sum(int((often >= step).sum()) for step in STEPS)
        size = entries.bit_length()
        texts = self.waiting.setdefault(size, [])
        texts.append((key, len(terms), hashes, often))
        if len(texts) >= min(MOST_TEXTS, max(8, BLOCK_BITS // self._width(size))):
            yield self._block(size)

    def rest(self) -> Iterator[dict]:
        yield from map(self._block, list(self.waiting))

    @staticmethod
    def _width(size: int) -> int:
        return min(MOST_BITS, BITS_PER_ENTRY << size)

    def _block(self, size: int) -> dict:
        texts, width = self.waiting.pop(size), self._width(size)
        bits = np.zeros((width, -(-len(texts) // 8) * 8), bool)
        for column, (_, _, hashes, often) in enumerate(texts):
            for number, step in enumerate(STEPS):
                held = hashes[often >= step]
                if not len(held):
                    break
                bits[_positions(held, number, width), column] = True
        return {"keys": [t[0] for t in texts], "lengths": [t[1] for t in texts], "width": width, "slices": np.packbits(bits, axis=1).tobytes()}


def reached(slices: bytes, width: int, texts: int, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each step: its number, the terms that reach it in any text, and in which texts each of them may do so."""
    rows = np.frombuffer(slices, np.uint8).reshape(width, -1)
    terms, before = np.arange(len(hashes)), np.uint8(0xFF)
    for number in range(len(STEPS)):
        held = np.bitwise_and.reduce(rows[_positions(hashes[terms], number, width)], axis=1) & before
        some = held.any(axis=1)
        terms, before = terms[some], held[some]
        if not len(terms):
            return
        yield number, terms, np.unpackbits(before, axis=1, count=texts).view(bool)
