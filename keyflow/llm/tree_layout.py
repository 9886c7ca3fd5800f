"""A hash tree over up to 4,096 nodes, kept in one array in van Emde Boas order.

The tree is split at half its height: the upper half comes first, then each subtree below it, and every part is
laid out the same way. A walk from a leaf to the top so stays within few blocks of memory, whatever their size.
Where a node lies follows from its depth and number alone.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np

FANOUT = 8
HEIGHT = 4  # steps from a leaf to the top of a full tree
LEAVES = FANOUT ** HEIGHT
DIGEST = 32

Step = tuple[str, str]  # hex digests to the left and to the right of a node in its run


def parent(*digests: str) -> str:
    """The SHA-256 of hex digests, concatenated as text."""
    return sha256("".join(digests).encode()).hexdigest()


def _nodes(depths: int) -> int:
    return (FANOUT ** depths - 1) // (FANOUT - 1)


def _address(depth: int, number: np.ndarray, depths: int) -> np.ndarray:
    """Where the nodes ``number`` of a ``depth`` (0 is the top) lie in a tree with that many ``depths``."""
    if depths == 1:
        return np.zeros_like(number)
    upper = depths // 2
    if depth < upper:
        return _address(depth, number, upper)
    inside = FANOUT ** (depth - upper)
    return _nodes(upper) + number // inside * _nodes(depths - upper) + _address(depth - upper, number % inside, depths - upper)


@lru_cache(maxsize=None)
def addresses(depth: int, height: int) -> list[int]:
    """Where each node of ``depth`` lies in a tree of ``height`` steps."""
    return _address(depth, np.arange(FANOUT ** depth), height + 1).tolist()


def build(leaves: list[bytes], height: int) -> bytes:
    """The tree of ``height`` steps over ``leaves``: every run of eight nodes, the last maybe shorter, has a parent."""
    nodes = bytearray(_nodes(height + 1) * DIGEST)
    level, used = [leaf.hex() for leaf in leaves], 0
    for depth in range(height, -1, -1):
        places = addresses(depth, height)[:len(level)]
        for place, digest in zip(places, level):
            nodes[place * DIGEST:(place + 1) * DIGEST] = bytes.fromhex(digest)
        used = max(used, max(places) + 1)
        level = [parent(*level[i:i + FANOUT]) for i in range(0, len(level), FANOUT)]
    return bytes(nodes[:used * DIGEST])


def siblings(nodes: bytes, count: int, height: int) -> list[list[Step]]:
    """For each of ``count`` leaves, its siblings at every step to the top."""
    paths: list[list[Step]] = [[] for _ in range(count)]
    for step in range(height):
        places = addresses(height - step, height)
        wide = FANOUT ** step
        level = [nodes[p * DIGEST:(p + 1) * DIGEST].hex() for p in places[:-(-count // wide)]]
        beside = [("".join(level[i - i % FANOUT:i]), "".join(level[i + 1:i - i % FANOUT + FANOUT])) for i in range(len(level))]
        for leaf, path in enumerate(paths):
            path.append(beside[leaf // wide])
    return paths


def leaf_digests(nodes: bytes, count: int, height: int) -> list[bytes]:
    """The leaves that :func:`build` got."""
    return [nodes[p * DIGEST:(p + 1) * DIGEST] for p in addresses(height, height)[:count]]


def fold(leaf: str, path: list[Step]) -> str:
    """The top that follows from a leaf and its siblings."""
    for left, right in path:
        leaf = parent(left, leaf, right)
    return leaf
